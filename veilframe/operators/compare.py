"""Table comparison, from a cheap overlap estimate to an exact row-level diff.

Columns are matched by name and row order is ignored. Null equals null and NaN equals NaN.
Differences in case, whitespace, microseconds and the sign of zero are all significant.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    lpad,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import StructField

from veilframe.errors import raise_if_invalid
from veilframe.functions.columns import any_of, column, columns
from veilframe.functions.rows import (
    FLOATING_TYPES,
    NESTED_TYPES,
    exact_equality_keys,
    row_checksum,
)
from veilframe.operators.sketches import distinct_estimate, sketch_totals
from veilframe.operators.skew import repeat_rows
from veilframe.sources.files import FileSystem
from veilframe.sources.tables import write_table

SIDES = ("left", "right")


@dataclass(frozen=True)
class DiffReport:
    """The persisted diff rows and the unmatched row count for each side."""

    rows: DataFrame
    unmatched: dict[str, int]

    @property
    def is_equal(self) -> bool:
        return not any(self.unmatched.values())


def table_diff(
    left: DataFrame, right: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Return rows with no match in the other table, tagged with `side`. Duplicates are kept."""
    counts_df = _count_rows(left, right).where("_left = 0 OR _right = 0")
    side = when(col("_right") == 0, sides[0]).otherwise(sides[1])
    occurrences = col("_left") + col("_right")
    unmatched_df = counts_df.select(
        side.alias("side"), "_row.*", occurrences.alias("_times")
    )
    return repeat_rows(unmatched_df, "_times")


def write_diff(
    left: DataFrame,
    right: DataFrame,
    path: str,
    sides: Sequence[str] = SIDES,
    resume: bool = False,
) -> DiffReport:
    """Write the `table_diff` result to `path`, counting rows per side during the write."""
    if resume and FileSystem(left.sparkSession, path).exists(path):
        diff_df = left.sparkSession.read.parquet(path)
        return DiffReport(
            diff_df,
            {side: diff_df.where(col("side") == side).count() for side in sides},
        )
    observation = Observation()
    counts = (count_if(col("side") == side).alias(side) for side in sides)
    diff_df = write_table(
        table_diff(left, right, sides).observe(observation, *counts), path
    )
    return DiffReport(diff_df, {side: observation.get.get(side, 0) for side in sides})


def table_diff_multiset(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with the `side` that has more and its `surplus`."""
    count_diff = col("_left") - col("_right")
    side = when(count_diff > 0, SIDES[0]).otherwise(SIDES[1])
    mismatched_df = _count_rows(left, right).where(count_diff != 0)
    return mismatched_df.select(
        side.alias("side"), F.abs(count_diff).alias("surplus"), "_row.*"
    )


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row: unmatched counts `only_left` and `only_right`, and `is_equal` if both are 0."""

    def count_unmatched(side: str, other_side: str) -> Column:
        return coalesce(F.sum(when(col(other_side) == 0, col(side))), lit(0))

    counts_df = _count_rows(left, right).agg(
        count_unmatched("_left", "_right").alias("only_left"),
        count_unmatched("_right", "_left").alias("only_right"),
    )
    return counts_df.withColumn("is_equal", expr("only_left = 0 AND only_right = 0"))


def diff_by_column(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count changes per column for records present in both versions, without exposing values.

    Rows that share a key must be exact duplicates; they are deduplicated before the comparison.
    """
    _require_same_columns(old, new)
    fields = [field for field in old.schema if field.name not in key]

    def to_keyed_records(df: DataFrame, alias: str) -> DataFrame:
        values = struct(*columns(field.name for field in fields)).alias(alias)
        return df.select(*columns(key), values).dropDuplicates(list(key))

    def count_changes(field: StructField) -> Column:
        before = col("_old")[field.name]
        after = col("_new")[field.name]
        key_pairs = zip(
            exact_equality_keys(before, field.dataType),
            exact_equality_keys(after, field.dataType),
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("compared"),
            count_if(any_of(~a.eqNullSafe(b) for a, b in key_pairs)).alias("changed"),
            count_if(before.isNotNull() & after.isNull()).alias("became_null"),
            count_if(before.isNull() & after.isNotNull()).alias("became_filled"),
        )

    joined_df = to_keyed_records(old, "_old").join(
        to_keyed_records(new, "_new"), list(key)
    )
    return joined_df.agg(array(*map(count_changes, fields)).alias("tallies")).select(
        inline("tallies")
    )


def group_checksums(df: DataFrame, group: Column) -> DataFrame:
    """Return the row count (`rows`) and a 128-bit `checksum` for each `group`.

    The checksum ignores row and column order. Two sites can compute it independently and
    exchange only the result.
    """
    row_hashes = [
        row_checksum(df.schema, seed).cast("decimal(28,0)") for seed in (0, 1)
    ]
    sums = [pmod(F.sum(row_hash), lit(Decimal(2**64))) for row_hash in row_hashes]
    hex_parts = [lpad(conv(total.cast("string"), 10, 16), 16, "0") for total in sums]
    return df.groupBy(group.alias("group")).agg(
        count("*").alias("rows"), concat(*hex_parts).alias("checksum")
    )


def reconcile(
    left: DataFrame, right: DataFrame, group: Column, name: str = "group"
) -> DataFrame:
    """Check per group that both tables hold the same multiset of rows, shuffling only aggregates."""
    _require_same_columns(left, right)
    left_agg, right_agg = (
        group_checksums(df, group).alias(side) for df, side in zip((left, right), "lr")
    )
    return left_agg.join(right_agg, expr("l.group <=> r.group"), "full").select(
        coalesce("l.group", "r.group").alias(name),
        coalesce("l.rows", lit(0)).alias("left_rows"),
        coalesce("r.rows", lit(0)).alias("right_rows"),
        expr("l.rows <=> r.rows AND l.checksum <=> r.checksum").alias("is_equal"),
        col("l.checksum").alias("left_checksum"),
        col("r.checksum").alias("right_checksum"),
    )


def estimate_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of exact row counts and approximate distinct counts (standard error 0.4%)."""
    union_df = _union_sides(left, right).select(
        "_is_left", row_checksum(left.schema).alias("row")
    )
    is_left, row = col("_is_left"), col("row")
    values = {"left": when(is_left, row), "right": when(~is_left, row), "either": row}
    totals_df = sketch_totals(union_df, values, bits=16)

    n_left, n_right, n_union = (distinct_estimate(col(name)) for name in values)
    n_union = least(greatest(n_union, n_left, n_right), n_left + n_right)
    return totals_df.select(
        col("left.count").alias("left_rows"),
        col("right.count").alias("right_rows"),
        n_left.alias("left_distinct"),
        n_right.alias("right_distinct"),
        n_union.alias("either_distinct"),
        (n_left + n_right - n_union).alias("shared_distinct"),
    )


def _count_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct `_row` with its occurrence counts, `_left` and `_right`.

    Grouping by the values themselves is exact and needs one shuffle and no digests. Partial
    aggregation reduces heavily duplicated rows to one row per task before the shuffle.
    """
    group_keys, first_values, values = [], [], []
    for position, field in enumerate(left.schema):
        parts = exact_equality_keys(column(field.name), field.dataType)
        group_keys += [
            part.alias(f"_{position}_{index}") for index, part in enumerate(parts)
        ]
        value = col(f"_{position}_0")
        if isinstance(field.dataType, FLOATING_TYPES):
            # Grouping normalizes -0.0 to 0.0, so restore the sign from the second equality key.
            value = when(col(f"_{position}_1"), -F.abs(value)).otherwise(value)
        elif isinstance(field.dataType, NESTED_TYPES):
            first_values.append(first(column(field.name)).alias(f"_{position}"))
            value = col(f"_{position}")
        values.append(value.alias(field.name))

    is_left = col("_is_left")
    counts = [count_if(is_left).alias("_left"), count_if(~is_left).alias("_right")]
    counts_df = (
        _union_sides(left, right).groupBy(*group_keys).agg(*counts, *first_values)
    )
    return counts_df.select("_left", "_right", struct(*values).alias("_row"))


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    _require_same_columns(left, right)
    return left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )


def _require_same_columns(left: DataFrame, right: DataFrame) -> None:
    raise_if_invalid(
        "comparison", _column_differences(dict(left.dtypes), dict(right.dtypes))
    )


def _column_differences(left: dict[str, str], right: dict[str, str]) -> Iterator[str]:
    for name in left | right:
        left_type = left.get(name, "missing")
        right_type = right.get(name, "missing")
        if left_type != right_type:
            yield f"column '{name}' is {left_type} on the left and {right_type} on the right"
