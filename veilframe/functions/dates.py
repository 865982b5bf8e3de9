"""Shifting and truncation of dates and timestamps.

TIMESTAMP values are handled in UTC and TIMESTAMP_NTZ values as wall-clock time, so results do not
depend on the session time zone or daylight saving time.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    pmod,
    second,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from veilframe.functions.hashing import keyed_number
from veilframe.keys import Key

TimeUnit = Literal[
    "second", "minute", "hour", "day", "week", "month", "quarter", "year"
]

_MICROSECONDS_PER_UNIT = {
    "second": 10**6,
    "minute": 60 * 10**6,
    "hour": 3600 * 10**6,
    "day": 86400 * 10**6,
}


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a TIMESTAMP."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def derive_day_offset(
    context: Column, key: Key, min_days: int, max_days: int
) -> Column:
    """Derive a secret offset per context value, uniformly distributed over [min_days, max_days]."""
    hash_value = keyed_number(concat(lit("shift|"), context.cast("string")), key)
    return (hash_value % (max_days - min_days + 1) + min_days).cast("int")


def shift_days(value: Column, dtype: DataType, days: Column) -> Column:
    """Shift a date or timestamp by 24-hour days, preserving its type. Null `days` returns null."""
    if isinstance(dtype, DateType):
        return date_add(value, days)
    if isinstance(dtype, TimestampNTZType):
        return value + make_dt_interval(days)
    return timestamp_micros(unix_micros(value) + days * _MICROSECONDS_PER_UNIT["day"])


def truncate_time(value: Column, dtype: DataType, unit: TimeUnit) -> Column:
    """Truncate a date or timestamp to `unit`, preserving its type. Supports pre-1970 values."""
    if isinstance(dtype, DateType):
        return value if unit in _MICROSECONDS_PER_UNIT else trunc(value, unit)
    if isinstance(dtype, TimestampNTZType):
        start = truncate_time(value.cast("date"), DateType(), unit).cast(dtype)
        num_time_parts = {"hour": 1, "minute": 2, "second": 3}.get(unit, 0)
        time_parts = [
            extract(value) for extract in (hour, minute, second)[:num_time_parts]
        ]
        return start + make_dt_interval(lit(0), *time_parts)
    if unit in _MICROSECONDS_PER_UNIT:
        micros = unix_micros(value)
        return timestamp_micros(
            micros - pmod(micros, lit(_MICROSECONDS_PER_UNIT[unit]))
        )
    return timestamp_micros(
        unix_date(trunc(to_utc_date(value), unit)) * _MICROSECONDS_PER_UNIT["day"]
    )
