"""Repartitioning helpers and output statistics."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from veilframe.errors import raise_if_invalid
from veilframe.functions.columns import columns
from veilframe.plans.settings import min_value_errors


def repartition_table(
    df: DataFrame, num_partitions: int | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by count, columns or both. Return `df` unchanged if neither is given.

    A count alone distributes rows evenly regardless of skew. Partitioning by columns co-locates
    equal values, so a hot key always produces one large partition.
    """
    raise_if_invalid(
        "partitioning", partitioning_errors(df.columns, num_partitions, partition_by)
    )
    if num_partitions is not None:
        return df.repartition(num_partitions, *columns(partition_by))
    return df.repartition(*columns(partition_by)) if partition_by else df


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has at most half that many partitions.

    Use before expensive per-row work: a few megabytes of compressed text load as one partition
    but can take minutes to process. Large inputs already have enough partitions and are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 2 * partition_count(df) <= parallelism else df


def partitioning_errors(
    column_names: Sequence[str] | None,
    num_partitions: int | None,
    partition_by: Sequence[str],
) -> Iterator[str]:
    """Yield errors in the partition settings. Column checks are skipped without `column_names`."""
    yield from min_value_errors(1, num_partitions=num_partitions)
    for name in partition_by:
        if column_names is not None and name not in column_names:
            yield f"there is no column '{name}' to partition by"


def partition_count(df: DataFrame) -> int:
    """Return the partition count of a batch DataFrame. This executes any shuffle in its plan."""
    return df.rdd.getNumPartitions()


def has_shuffle(df: DataFrame) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def output_stats(
    df: DataFrame, *extra_aggs: Column, num_partitions: int | None = None
) -> DataFrame:
    """Return one row with `output_columns`, `num_partitions`, `records` and any `extra_aggs`."""
    return df.agg(
        lit(len(df.columns)).alias("output_columns"),
        lit(num_partitions or partition_count(df)).alias("num_partitions"),
        count("*").alias("records"),
        *extra_aggs,
    )
