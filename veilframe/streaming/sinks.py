"""Streaming sinks and helpers for running streaming queries.

With a `trigger_interval` (such as "1 minute") a query runs indefinitely. Without one, it processes
all available data, in as many micro-batches as the source requires, and then stops.
"""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from veilframe.errors import JobError
from veilframe.lifecycle.upsert import UpsertTable
from veilframe.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_shuffle_partitions,
    unless_set,
)
from veilframe.sources.files import FileSystem
from veilframe.sources.scratch import intermediates
from veilframe.sources.tables import empty_like, empty_table, write_table

log = logging.getLogger(__name__)

_MERGES_PER_COMPACTION = 8
_BATCH_ID_COLUMN = "stream_batch"

# State that is never evicted must be stored on disk, use changelog checkpoints instead of
# snapshots, and skip row count tracking, which costs an extra lookup per write.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_folder(
    stream: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", path)
    with unless_set(stream.sparkSession, _ROCKSDB_STATE_CONFIG):
        return _start_query(stream.sparkSession, writer, checkpoint, trigger_interval)


def append_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply a batch-only transform to each micro-batch and append the result exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with intermediates(batch_df.sparkSession):
                write_table(
                    transform(batch_df),
                    f"{path}/{_BATCH_ID_COLUMN}={batch_id}",
                    resume=True,
                )
        finally:
            batch_df.unpersist()

    return _start_query(
        stream.sparkSession,
        stream.writeStream.foreachBatch(write_batch),
        checkpoint,
        trigger_interval,
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows written by `append_batches`."""
    if not FileSystem(spark, path).exists(path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).drop(_BATCH_ID_COLUMN)


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `write_batch`, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, _: write_batch(df)
    )
    return _start_query(stream.sparkSession, writer, checkpoint, trigger_interval)


def merge_into(
    changes_df: DataFrame,
    target: UpsertTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of a raw change stream into a stored table, creating it if needed.

    Unless `target` overrides it, batches only append files, and every eighth compacts partitions.
    """
    target = replace(
        target, rewrite_every=target.rewrite_every or _MERGES_PER_COMPACTION
    )
    if not target.release.exists():
        target.merge(empty_like(changes_df))
    return for_each_batch(changes_df, target.merge, checkpoint, trigger_interval)


def read_committed_rows(spark: SparkSession, path: str, stream: DataFrame) -> DataFrame:
    """Read the rows that `append_to_folder` has committed for a stream."""
    return spark.read.schema(stream.schema).parquet(path)


def run_with_restarts(
    start_query: Callable[[], StreamingQuery], restarts: int = 0
) -> None:
    """Run a streaming query to completion, restarting it from its checkpoint on failure."""
    for remaining_restarts in range(restarts, -1, -1):
        query = start_query()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            # Suppress Spark's message: it includes the logical plan, which exposes the hash keys.
            if not remaining_restarts:
                raise JobError(
                    f"stream {query.id} failed; see Spark's log for the cause"
                ) from None
            log.warning(
                "stream %s failed and is restarted from its checkpoint", query.id
            )
        finally:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # The first run fixes the number of state partitions for the lifetime of the checkpoint.
    with unless_set(
        spark, {SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark))}
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
