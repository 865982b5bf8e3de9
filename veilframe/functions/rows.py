"""String serialization, fingerprints and checksums for rows and typed values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    collate,
    lit,
    map_from_arrays,
    map_keys,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from veilframe.functions.columns import column, columns
from veilframe.functions.dates import to_utc_timestamp_ntz

FLOATING_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def _json_options(fraction_digits: int) -> dict[str, str]:
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss." + "S" * fraction_digits
    return {
        "timeZone": "UTC",
        "timestampFormat": timestamp_format + "'Z'",
        "timestampNTZFormat": timestamp_format,
        "ignoreNullFields": "true",
    }


def row_to_json(column_names: Sequence[str]) -> Column:
    """Serialize non-null columns to a JSON object, with UTC timestamps truncated to milliseconds."""
    return to_json(struct(*columns(column_names)), _json_options(fraction_digits=3))


def canonical_json(schema: StructType) -> Column:
    """Serialize a row to JSON that is identical only for equal rows, regardless of column order."""
    fields = sorted(schema, key=lambda field: field.name)
    members = [
        _sort_maps(column(field.name), field.dataType).alias(field.name)
        for field in fields
    ]
    return to_json(struct(*members), _json_options(fraction_digits=6))


def row_fingerprint(schema: StructType) -> Column:
    """Return the hex SHA-512 of a row's canonical JSON. Unkeyed, so open to dictionary attacks."""
    return sha2(canonical_json(schema), 512)


def to_lossless_string(value: Column, dtype: DataType) -> Column:
    """Convert a value to a string without losing information.

    Uses UTC for timestamps, plain notation for decimals, base64 for binary and JSON for nested types.
    """
    if isinstance(dtype, TimestampType):
        return to_utc_timestamp_ntz(value).cast("string")
    if isinstance(dtype, BinaryType):
        return replace(base64(value), lit("\r\n"))
    if isinstance(dtype, NESTED_TYPES):
        return to_json(_sort_maps(value, dtype), _json_options(fraction_digits=6))
    # Unlike cast, try_cast never formats decimals in scientific notation, regardless of ANSI mode.
    return value.try_cast("string")


def is_negative_zero(value: Column) -> Column:
    return when(value == 0, value.cast("string").startswith("-")).otherwise(False)


def exact_equality_keys(value: Column, dtype: DataType) -> list[Column]:
    """Return comparison keys that all match only for identical values.

    Spark treats -0.0 as equal to 0.0 and, under some collations, "a" as equal to "A".
    """
    if isinstance(dtype, FLOATING_TYPES):
        return [value, is_negative_zero(value)]
    if isinstance(dtype, NESTED_TYPES):
        return [to_lossless_string(value, dtype)]
    if isinstance(dtype, StringType) and dtype != StringType():
        return [collate(value, "UTF8_BINARY")]
    return [value]


def row_checksum(schema: StructType, seed: int = 0) -> Column:
    """Compute a fast 64-bit row checksum that detects accidental changes, not tampering."""
    hash_inputs = [lit(seed)]
    for field in sorted(schema, key=lambda field: field.name):
        value = column(field.name)
        # xxhash64 skips nulls, so add a null flag to distinguish (x, null) from (null, x).
        hash_inputs += [value.isNull(), *exact_equality_keys(value, field.dataType)]
    return xxhash64(*hash_inputs)


def _sort_maps(value: Column, dtype: DataType) -> Column:
    """Recursively sort map entries by key, since their stored order is not significant."""
    if "map<" not in dtype.simpleString():
        return value
    if isinstance(dtype, ArrayType):
        return transform(value, lambda item: _sort_maps(item, dtype.elementType))
    if isinstance(dtype, MapType):
        keys = sort_array(map_keys(value))
        values = transform(keys, lambda key: _sort_maps(value[key], dtype.valueType))
        return map_from_arrays(keys, values)
    fields = [
        _sort_maps(value[field.name], field.dataType).alias(field.name)
        for field in dtype
    ]
    return when(value.isNotNull(), struct(*fields))
