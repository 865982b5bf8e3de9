"""Hourly monitoring of a stream for values that violate a template's rules."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from veilframe.functions.columns import column
from veilframe.functions.dates import truncate_time
from veilframe.sources.store import StoredTable
from veilframe.sources.tables import empty_like
from veilframe.streaming.sinks import for_each_batch

HOUR_COLUMN = "hour_start"


def compute_hourly_counts(
    df: DataFrame, event_time: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Count the total `records` and the rows matching each named check, per UTC hour.

    Use `rule_violations` to build the checks for a template. There is no watermark: late rows are
    always counted, and the state is one small row per hour.
    """
    hour = truncate_time(event_time, TimestampType(), "hour")
    counts = (count_if(check).alias(name) for name, check in checks.items())
    return df.groupBy(hour.alias(HOUR_COLUMN)).agg(count("*").alias("records"), *counts)


def write_hourly_counts(
    counts_df: DataFrame,
    root: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of `compute_hourly_counts` output into the stored table at `root`."""
    if not StoredTable.exists(counts_df.sparkSession, root):
        StoredTable.create(empty_like(counts_df), root)
    return for_each_batch(
        counts_df, partial(_upsert_hourly_counts, root), checkpoint, trigger_interval
    )


def _upsert_hourly_counts(root: str, updated: DataFrame) -> None:
    """Upsert hourly counts. This is idempotent because batches contain totals, not increments."""
    table = StoredTable.open(updated.sparkSession, root)
    # Totals never decrease, so the maximum is the latest value.
    totals = [
        F.max(column(name)).alias(name)
        for name in updated.columns
        if name != HOUR_COLUMN
    ]
    table.rewrite(
        updated.unionByName(table.read()).groupBy(HOUR_COLUMN).agg(*totals)
    ).purge()
