"""Column profiling: find columns that need a rule and measure a template's effect on each."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when, xxhash64
from pyspark.sql.types import DataType

from veilframe.functions.columns import column
from veilframe.functions.hashing import keyed_hash
from veilframe.functions.rows import (
    FLOATING_TYPES,
    to_lossless_string,
    exact_equality_keys,
)
from veilframe.keys import Key, Keyring
from veilframe.operators.deidentify import filter_releasable_rows, build_release_columns
from veilframe.operators.sketches import distinct_estimate, sketch_totals
from veilframe.plans.template import Template
from veilframe.sources.tables import literal_rows


def release_profile(
    df: DataFrame, template: Template, keys: Keyring, column_names: Sequence[str]
) -> DataFrame:
    """Return exact null and distinct counts per column, before and after de-identification.

    More nulls indicate lost values and fewer distinct values indicate merged ones. `unchanged`
    counts rows that keep their value, which for a column with a rule means raw values are leaking.
    """
    release_cols = build_release_columns(df, template, keys)
    projections, observations = [], []
    for position, name in enumerate(column_names):
        dtype = df.schema[name].dataType
        before = f"raw_{position}"
        after = f"new_{position}"
        projections += [_to_comparable_string(column(name), dtype).alias(before)]
        projections += [_to_comparable_string(release_cols[name], dtype).alias(after)]
        observations += [
            _observation_struct(
                position, before, is_after=False, unchanged=f"{before} = {after}"
            ),
            _observation_struct(position, after, is_after=True, unchanged="false"),
        ]

    # Unpivot to (position, value) pairs so one aggregation covers all columns, before and after.
    stats_df = (
        filter_releasable_rows(df, template)
        .select(*projections)
        .select(inline(array(*observations)))
        .groupBy("position", "value")
        .agg(
            expr("count_if(NOT is_after) AS before"),
            expr("count_if(is_after) AS after"),
            expr("count_if(unchanged) AS unchanged"),
        )
        .groupBy("position")
        .agg(
            expr("sum(before) FILTER (WHERE value IS NULL) AS nulls_before"),
            expr("sum(after) FILTER (WHERE value IS NULL) AS nulls_after"),
            expr("count(value) FILTER (WHERE before > 0) AS distinct_before"),
            expr("count(value) FILTER (WHERE after > 0) AS distinct_after"),
            expr("sum(unchanged) AS unchanged"),
        )
    )
    names_df = literal_rows(
        df.sparkSession, enumerate(column_names), "position int, column_name string"
    )
    return names_df.join(stats_df, "position", "left").drop("position").fillna(0)


def scan_for_identifiers(df: DataFrame) -> DataFrame:
    """Return `filled`, `distinct_estimate` (0.8% standard error) and `near_unique` per column."""
    checksums = {
        f"_{position}": when(
            column(field.name).isNotNull(),
            xxhash64(*exact_equality_keys(column(field.name), field.dataType)),
        )
        for position, field in enumerate(df.schema)
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            col(total_col)["count"].alias("filled"),
            distinct_estimate(col(total_col)).alias("distinct_estimate"),
        )
        for name, total_col in zip(df.columns, checksums)
    ]
    stats_df = sketch_totals(df, checksums, bits=14).select(
        inline(array(*column_stats))
    )
    return stats_df.withColumn("near_unique", expr("2 * distinct_estimate > filled"))


def frequent_pseudonyms(
    df: DataFrame, column_names: Sequence[str], key: Key, min_share: float = 0.01
) -> DataFrame:
    """Return the `pseudonym` and exact `share` of strings in `min_share` or more of a column.

    The first pass builds a fixed-size Misra-Gries summary per column, which has no false
    negatives. The second pass counts only those candidates, and only the result is pseudonymised.
    """
    checksums = df.select(
        *(xxhash64(column(n)).alias(f"_{i}") for i, n in enumerate(column_names))
    )
    num_counters = math.ceil(1 / min_share) + 1
    candidates = checksums.freqItems(
        checksums.columns, support=1 / num_counters
    ).first()

    value_structs = [
        struct(
            lit(name).alias("column_name"),
            when(xxhash64(column(name)).isin(candidate_hashes), column(name)).alias(
                "value"
            ),
        )
        for name, candidate_hashes in zip(column_names, candidates)
    ]
    counts = (
        df.select(inline(array(*value_structs))).groupBy("column_name", "value").count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("column_name"))
    return (
        counts.withColumn("share", share)
        .where(col("value").isNotNull() & (col("share") >= min_share))
        .select(
            "column_name", keyed_hash(col("value"), key).alias("pseudonym"), "share"
        )
    )


def _to_comparable_string(value: Column, dtype: DataType) -> Column:
    """Convert a value of any type to a string. Adding zero normalises -0.0 to 0.0."""
    return to_lossless_string(
        value + lit(0).cast(dtype) if isinstance(dtype, FLOATING_TYPES) else value,
        dtype,
    )


def _observation_struct(
    position: int, value_col: str, is_after: bool, unchanged: str
) -> Column:
    return expr(
        f"struct({position} AS position, {value_col} AS value, {is_after} AS is_after, "
        f"{unchanged} AS unchanged)"
    )
