"""Approximate distinct counts with HyperLogLog, in one pass and without shuffling input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    spark_partition_id,
    struct,
)

_MERGE_TASKS = 256


def sketch_totals(df: DataFrame, exprs: Mapping[str, Column], bits: int) -> DataFrame:
    """Return one row with a struct of `count` and `sketch` for each named BIGINT expression.

    A sketch has 2^bits registers and a relative standard error of about 2^(-bits/2). Sketches are
    merged in two stages because a single task could not merge those of a million input partitions.
    """
    names = list(exprs)
    merge_bucket = (spark_partition_id() % _MERGE_TASKS).alias("_merger")
    bucketed_df = df.select(
        merge_bucket, *(expr.alias(name) for name, expr in exprs.items())
    )
    partial_aggs = bucketed_df.groupBy("_merger").agg(
        *(
            _total_struct(F.count(name), hll_sketch_agg(name, bits)).alias(name)
            for name in names
        )
    )
    return partial_aggs.agg(
        *(
            _total_struct(
                F.sum(f"{name}.count"), hll_union_agg(f"{name}.sketch")
            ).alias(name)
            for name in names
        )
    )


def _total_struct(count: Column, sketch: Column) -> Column:
    return struct(coalesce(count, lit(0)).alias("count"), sketch.alias("sketch"))


def distinct_estimate(total: Column) -> Column:
    """Estimate the distinct count from a `sketch_totals` struct, capped at its non-null count."""
    return least(hll_sketch_estimate(total["sketch"]), total["count"])
