"""Skew-tolerant joins and aggregations for data with hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType, VariantType

from veilframe.functions.columns import column, columns
from veilframe.session import get_shuffle_partitions
from veilframe.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.veilframe.rowsPerTask"
SPLITS_COL = "_hot_pieces"

_DEFAULT_ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 200
_BROADCAST_ROWS = 2_000_000
_CHECKSUM_COL = "_hot_checksum"
_SALT_COL = "_salt"


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit for one key or group. This setting never affects results."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `max_rows` is small enough, else hint a sort-merge join."""
    return broadcast(df) if max_rows <= _BROADCAST_ROWS else df.hint("merge")


@dataclass(frozen=True)
class HotKeys:
    """The `count` keys that exceed the per-task row limit and need `pieces` tasks in total.

    Keys are stored as a DataFrame of checksums so that raw values never appear in a query plan.
    """

    key: StructType
    table: DataFrame
    count: int
    pieces: int

    def mark(self, df: DataFrame) -> DataFrame:
        """Add SPLITS_COL, the split count for each row's key, or null if the key is not hot."""
        key_values = (column(field.name).try_cast(field.dataType) for field in self.key)
        hot_keys_df = broadcast_if_small(self.table, self.count)
        return df.join(
            hot_keys_df, xxhash64(*key_values) == col(_CHECKSUM_COL), "left"
        ).drop(_CHECKSUM_COL)


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from a sample of the key columns. The result only affects partitioning."""
    row_limit = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / row_limit)
    sample_by_key = df.sample(fraction, seed=0).groupBy(
        xxhash64(*columns(key)).alias(_CHECKSUM_COL)
    )
    num_splits = ceil(F.count("*") / (row_limit * fraction)).cast("int")
    hot_keys_df = sample_by_key.agg(num_splits.alias(SPLITS_COL)).where(
        col(SPLITS_COL) > 1
    )
    num_keys, total_splits = hot_keys_df.agg(F.count("*"), F.sum(SPLITS_COL)).first()
    if not num_keys:
        return None
    key_schema = df.select(*columns(key)).schema.toNullable()
    return HotKeys(
        key_schema, materialize(hot_keys_df, "hot-keys"), num_keys, total_splits
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table of any size. Results match a regular join.

    A lookup within the auto-broadcast threshold is left for Spark to broadcast. Otherwise each hot
    key is salted across as many tasks as it needs, and only the lookup rows for hot keys are
    replicated. `like` is a DataFrame with the same keys as `df` that is cheaper to sample.
    """
    join_key = list(join_key)
    sample_source = df if like is None else like
    if (
        fits_broadcast(lookup)
        or sample_source.isStreaming
        or not (hot_keys := find_hot_keys(sample_source, join_key))
    ):
        return df.join(lookup, join_key, how)

    # Salt on row values to spread a key confined to one partition, and on the partition ID to
    # spread exact duplicates. Both are deterministic across task retries.
    hash_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salt = coalesce(pmod(F.hash(spark_partition_id(), *hash_cols), SPLITS_COL), lit(0))
    all_salts = explode(sequence(lit(0), coalesce(SPLITS_COL, lit(1)) - 1))
    salted_df = hot_keys.mark(df).withColumn(_SALT_COL, salt).drop(SPLITS_COL)
    replicated_lookup = (
        hot_keys.mark(lookup).withColumn(_SALT_COL, all_salts).drop(SPLITS_COL)
    )
    return salted_df.join(replicated_lookup, [*join_key, _SALT_COL], how).drop(
        _SALT_COL
    )


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to `order`, with nulls sorting first.

    Uses an aggregate instead of a window so hot keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest_record = max_by(struct(*columns(value_cols)), struct(*columns(order)))
    latest_df = df.groupBy(*columns(key)).agg(latest_record.alias("_winner"))
    return latest_df.select(*columns(key), "_winner.*").select(*columns(df.columns))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times (must be positive). Large counts are split across tasks."""
    chunk_size = lit(rows_per_task(df.sparkSession)).cast("long")
    count = column(count_col)
    one = lit(1).cast("long")
    chunks = df.withColumn("_left", explode(sequence(count, one, -chunk_size))).drop(
        count_col
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    copies = explode(sequence(one, least(col("_left"), chunk_size)))
    return (
        chunks.repartition(num_partitions)
        .withColumn("_copy", copies)
        .drop("_left", "_copy")
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: the file size for a scan, or a huge value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
