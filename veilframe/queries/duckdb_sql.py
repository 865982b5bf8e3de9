"""SQL fragments for the jobs' DuckDB reference queries. All are time zone independent."""

from collections.abc import Sequence

from veilframe.functions.hashing import derive_padded_keys
from veilframe.keys import Key


def hex_digest(expr: str, secret: str = "test-hash-key") -> str:
    inner, outer = (
        f"unhex('{block.hex()}')" for block in derive_padded_keys(Key(secret.encode()))
    )
    return f"sha256({outer} || unhex(sha256({inner} || encode({expr}))))"


def hashed(expr: str, secret: str = "test-hash-key") -> str:
    return f"to_base64(unhex({hex_digest(expr, secret)}))"


def keyed_number(expr: str, secret: str = "test-hash-key") -> str:
    return f"CAST('0x' || left({hex_digest(expr, secret)}, 15) AS BIGINT)"


def day_offset(person_id: str) -> str:
    hash_expr = keyed_number(f"'shift|' || {person_id}", "test-shift-key")
    return f"CAST({hash_expr} % 100 - 100 AS INTEGER)"


def is_digits(expr: str) -> str:
    return f"regexp_full_match({expr}, '[0-9]{{2,24}}')"


def double_as_text(expr: str) -> str:
    """Return SQL that casts a double to a string, so -0.0 differs from 0.0 and all NaNs match."""
    return f"if(isnan({expr}), 'nan', CAST({expr} AS VARCHAR))"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def band(
    expr: str, dtype: str, edges: Sequence[float], labels: Sequence[float] = ()
) -> str:
    branches = " ".join(
        f"WHEN {expr} >= '{lower}'::{dtype} AND {expr} < '{upper}'::{dtype} THEN {label}"
        for lower, upper, label in zip(edges, edges[1:], labels or range(1, len(edges)))
    )
    return f"CAST(CASE {branches} END AS {dtype})"


def age_band(age: str = "age") -> str:
    return band(age, "INTEGER", [0, 13, 18, 30, 50, 130])


def height_band(height: str = "height", dtype: str = "FLOAT") -> str:
    return f"CAST({band(height, 'FLOAT', [0, 180, 300])} AS {dtype})"


def decade(year: str = "birth_year") -> str:
    return f"CAST(floor({year} / 10) AS INTEGER)"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_date(timestamp: str) -> str:
    return f"CAST({utc(timestamp)} AS DATE)"


def truncated(timestamp: str, unit: str = "second") -> str:
    return f"make_timestamptz(epoch_us(date_trunc('{unit}', {utc(timestamp)})))"


def shifted(timestamp: str, days: str) -> str:
    return f"make_timestamptz(epoch_us({timestamp}) + {days} * 86400000000)"


def year_start(date: str) -> str:
    return f"make_date(year({date}), 1, 1)"


CURRENT_MEMBERS = """(
    SELECT * FROM users WHERE user_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id)
)"""
