"""Common document schema, Arrow batch helpers and Spark settings for corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, struct, when

from veilframe.functions.columns import evaluate_once
from veilframe.llm.sparse_join import sparse_anti_join
from veilframe.llm.texts import slice_batches, slice_batches_by_group
from veilframe.session import unless_set
from veilframe.sources.scratch import intermediates

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null key columns that identify a document and define its sort order in the corpus.
DOC_KEY = ["doc", "version"]

_MAX_DOC_ID = 2**63 - 1

_STEP_SETTINGS = {
    # Each step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Intermediate tables hold hashes and text, so Parquet would build dictionaries and discard them.
    "parquet.enable.dictionary": "false",
}


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, non-null `text`, the `DOC_KEY` columns and the input `row` as a struct."""
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    checksum = shiftrightunsigned(F.hash(text), 1)
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("doc"),
        when(doc_id.isNull(), checksum).otherwise(-1 - checksum).alias("version"),
        struct("*").alias("row"),
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with the materialized `keys` on `DOC_KEY`, keeping the original columns."""
    return sparse_anti_join(with_doc_key(docs), keys.select(*DOC_KEY), DOC_KEY).select(
        "row.*"
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to batches of about 1 MB of `text`. It must return a dict of column arrays."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(rows)) for rows in slice_batches(batches))

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by an integer `key`.

    Unlike `applyInArrow`, each call handles many small groups. The caller must limit group size.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(rows)) for rows in slice_batches_by_group(batches, key)
        )

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(map_partition, schema)
    )


def once(value: Column) -> Column:
    """Evaluate `value` before a later explode, so codegen does not recompute it per output row."""
    return evaluate_once(value, lambda computed: computed)


@contextmanager
def steps(spark: SparkSession) -> Iterator[None]:
    """Run pipeline steps with automatic cleanup of shuffle files and intermediate tables."""
    with unless_set(spark, _STEP_SETTINGS), intermediates(spark):
        yield
