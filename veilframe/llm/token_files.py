"""Compact on-disk storage of token ids for training.

Ids are remapped by descending corpus frequency, so the 256 most frequent take one byte, and then
encoded with `vbyte`. A token file directory contains two Parquet tables:

- `ranks`: maps each `rank` to its `token_id` and `count`.
- `tokens/shard=N`: one uncompressed row per document, sorted by `doc_id` within and across
  shards, with `start` (its global token offset), `n_tokens`, and its `control` and `data` bytes.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from tokenizers import Tokenizer

from veilframe.errors import StorageError, raise_if_invalid
from veilframe.llm import vbyte
from veilframe.llm.corpus import DOC_KEY, with_doc_key, map_slices, steps
from veilframe.llm.texts import SLICE_BYTES, Texts, counts_to_offsets, slice_batches
from veilframe.llm.tokenizing import Encoder
from veilframe.operators.skew import estimated_bytes
from veilframe.plans.settings import min_value_errors
from veilframe.sources.files import FileSystem, staging_path
from veilframe.sources.scratch import materialize

_RANKS_SCHEMA = "rank long, token_id long, count long"
_TOKENS_SCHEMA = (
    "doc_id long, start long, n_tokens long, control binary, data binary, shard int"
)
_ENCODED_SCHEMA = "doc_id long, shard int, start long, n_tokens long, text binary"

_INPUT_BYTES_PER_SHARD = 48 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append `end_id`, and write the result atomically to the directory `path`.

    By default the shard count scales with the input size. Null or empty text encodes to just
    `end_id`. Duplicate rows are kept and written consecutively; null document ids sort last.
    """
    raise_if_invalid(
        "token files",
        [*min_value_errors(0, end_id=end_id), *min_value_errors(1, shards=shards)],
    )
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession, path)
    if fs.exists(path):
        raise StorageError(f"'{path}' exists already")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.min_scalar_type(vocab_size - 1)
    staging_dir = staging_path(path)

    sorted_docs = (
        with_doc_key(docs)
        .repartitionByRange(shards or _shard_count(docs), *DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
        .select("doc_id", spark_partition_id().alias("shard"), "text")
    )
    try:
        with steps(spark):
            encoded = sorted_docs.mapInArrow(
                partial(_encode, definition, end_id, id_type), _ENCODED_SCHEMA
            )
            encoded = materialize(encoded, "ids", compression="zstd")
            ranks = _rank_token_ids(encoded, vocab_size, id_type)
            spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
                f"{staging_dir}/ranks"
            )

            rank_of_id = np.argsort(ranks["token_id"].to_numpy()).astype(np.uint32)
            packed = map_slices(
                _to_global_offsets(encoded),
                partial(_pack, rank_of_id, id_type),
                _TOKENS_SCHEMA,
            )
            writer = packed.sortWithinPartitions("shard", "start").write.partitionBy(
                "shard"
            )
            writer.parquet(f"{staging_dir}/tokens", compression="none")
        fs.move(staging_dir, path)
    finally:
        fs.discard(staging_dir)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers)."""
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    id_of_rank = ranks["token_id"].to_numpy().astype("<u4")
    tokens = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .withColumnRenamed("data", "text")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_slices(tokens, partial(_unpack, id_of_rank), schema)


def _shard_count(docs: DataFrame) -> int:
    """Choose a shard count that fills whole task waves, or shuffle partitions if size is unknown."""
    spark = docs.sparkSession
    input_bytes = estimated_bytes(docs)
    if input_bytes >= 1 << 50:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = min(spark.sparkContext.defaultParallelism, input_bytes // SLICE_BYTES + 1)
    return cores * (input_bytes // (cores * _INPUT_BYTES_PER_SHARD) + 1)


def _rank_token_ids(encoded: DataFrame, vocab_size: int, id_type: np.dtype) -> pa.Table:
    """Rank all token ids by descending frequency, breaking ties by id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for rows in slice_batches(batches):
            counts += np.bincount(
                Texts.of(rows["text"]).data.view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = encoded.select("text").mapInArrow(count_ids, "id long, count long")
    ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("count").toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[ids] = totals
    order = np.argsort(-counts, kind="stable")
    return pa.table(
        {"rank": np.arange(vocab_size), "token_id": order, "count": counts[order]}
    )


def _to_global_offsets(encoded: DataFrame) -> DataFrame:
    """Convert shard-local `start` offsets to global offsets, broadcasting one row per shard."""
    shard_sizes = encoded.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    with_offsets = encoded.join(
        broadcast(shard_sizes.select("shard", shard_offset.alias("before"))), "shard"
    )
    return with_offsets.withColumn("start", col("start") + col("before")).drop("before")


def _encode(
    definition: str, end_id: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one shard, replacing each text with its packed token ids."""
    encoder, start = None, 0
    for rows in slice_batches(batches, 4 * SLICE_BYTES):
        encoder = encoder or Encoder(definition, id_type)
        packed = encoder.encode(rows["text"])
        ends = packed.bounds[1:] // id_type.itemsize
        ids = np.insert(packed.data.view(id_type), ends, end_id)
        counts = np.diff(ends, prepend=0) + 1
        bounds = counts_to_offsets(counts)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "shard": rows["shard"],
                "start": start + bounds[:-1],
                "n_tokens": counts,
                "text": Texts(ids.view(np.uint8), bounds * id_type.itemsize).to_arrow(),
            }
        )
        start += bounds[-1]


def _pack(rank_of_id: np.ndarray, id_type: np.dtype, rows: pa.RecordBatch) -> dict:
    ranks = rank_of_id.take(Texts.of(rows["text"]).data.view(id_type))
    control, data = vbyte.encode(ranks, rows["n_tokens"].to_numpy())
    packed_columns = {
        "control": control.to_arrow(),
        "data": data.to_arrow(),
        "shard": rows["shard"],
    }
    return {
        name: rows[name] for name in ("doc_id", "start", "n_tokens")
    } | packed_columns


def _unpack(id_of_rank: np.ndarray, rows: pa.RecordBatch) -> dict:
    counts = rows["n_tokens"].to_numpy()
    ranks = vbyte.decode(
        Texts.of(rows["control"]).data, Texts.of(rows["text"]).data, counts
    )
    ids = Texts(id_of_rank.take(ranks).view(np.uint8), 4 * counts_to_offsets(counts))
    return {name: rows[name] for name in ("doc_id", "start", "n_tokens")} | {
        "ids": ids.to_arrow()
    }
