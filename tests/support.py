"""Shared test helpers: pure-Python reference implementations of the rules, and row comparison."""

import base64
import hmac
import math
import os
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from veilframe.sources.files import FileSystem


def get_data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def read_source_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with zone-aware timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, name: str) -> list:
    return df.toArrow()[name].to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality. Floats use a 1e-10 relative tolerance; signed zeros must match."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_at(method: str, call: int = 1):
    """Inject a failure on the nth call to a `FileSystem` method and expect the block to raise it."""
    call_counter = count(1)
    original = getattr(FileSystem, method)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise SimulatedFailure
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(FileSystem, method, fail_on_nth_call)
        yield


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def hashed(text: str | None, secret: str = "test-hash-key") -> str | None:
    if text is None:
        return None
    return base64.b64encode(
        hmac.digest(secret.encode(), text.encode(), "sha256")
    ).decode()


def expected_day_offset(person_id: str, secret: str = "test-shift-key") -> int:
    digest = hmac.digest(secret.encode(), f"shift|{person_id}".encode(), "sha256")
    return int(digest.hex()[:15], 16) % 100 - 100


def band(value, edges) -> int | None:
    in_range = value is not None and edges[0] <= value < edges[-1]
    return bisect_right(edges, value) if in_range else None


def truncate_to_seconds(timestamp: datetime | None) -> datetime | None:
    return timestamp and timestamp.replace(microsecond=0)


def is_tokenizable(text: str | None) -> bool:
    return (
        text is not None and text.isascii() and text.isdigit() and 2 <= len(text) <= 24
    )


def token(text: str | None, secret: str = "test-token-key") -> str | None:
    """Tokenize one digit string with a pure-Python reference implementation of the Feistel cipher."""
    if not is_tokenizable(text):
        return None
    key = hmac.digest(secret.encode(), b"\xffdigit tokens", "sha256")
    halves = [text[: len(text) // 2], text[len(text) // 2 :]]
    for round_index in range(10):
        target = halves[round_index % 2]
        source = halves[1 - round_index % 2]
        round_hash = siphash(int(source) << 16 | len(text) << 8 | round_index, key)
        halves[round_index % 2] = str(
            (int(target) + round_hash) % 10 ** len(target)
        ).zfill(len(target))
    return "".join(halves)


def siphash(word: int, key: bytes) -> int:
    def add_rotate_xor(total: int, operand: int, bits: int) -> tuple[int, int]:
        total = (total + operand) % 2**64
        return total, rotate_left(operand, bits) ^ total

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % 2**64

    init_constants = b"somepseudorandomlygeneratedbytes"
    a, b, c, d = (
        int.from_bytes(init_constants[8 * i : 8 * i + 8], "big")
        ^ int.from_bytes(key[i % 2 * 8 : i % 2 * 8 + 8], "little")
        for i in range(4)
    )
    for block, finalization_mask, num_rounds in [
        (word, 0, 2),
        (8 << 56, 0, 2),
        (0, 0xFF, 4),
    ]:
        d, c = d ^ block, c ^ finalization_mask
        for _ in range(num_rounds):
            a, b = add_rotate_xor(a, b, 13)
            c, d = add_rotate_xor(c, d, 16)
            a, d = add_rotate_xor(rotate_left(a, 32), d, 21)
            c, b = add_rotate_xor(c, b, 17)
            c = rotate_left(c, 32)
        a ^= block
    return a ^ b ^ c ^ d


def _normalize_type_name(dtype: pa.DataType) -> str:
    if pa.types.is_timestamp(dtype):
        return "instant" if dtype.tz else "clock"
    if pa.types.is_nested(dtype):
        return type(dtype).__name__
    return str(dtype).removeprefix("large_")


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return repr([_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).isoformat()
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        if actual == expected == 0 or math.isnan(actual):
            return repr(actual) == repr(expected)
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
