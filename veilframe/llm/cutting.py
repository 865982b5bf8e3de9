"""Remove byte spans from documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from veilframe.llm.corpus import DOC_KEY, with_doc_key, map_slices
from veilframe.llm.texts import Texts, counts_to_offsets
from veilframe.sources.scratch import materialize

_SPAN_REMOVAL_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long, "
    "removed array<struct<start long, end long>>"
)


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping spans, given by `DOC_KEY` and `start`/`end` UTF-8 byte offsets.

    For each row, return `doc_id`, the `kept` bytes, the original length `n_bytes`, `n_removed` and
    the merged `removed` spans. The spans are materialized first, so the result stays valid after
    upstream intermediate tables are cleaned up.
    """
    doc_spans = spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    joined = with_doc_key(docs).join(
        materialize(doc_spans, "spans", keep=True), DOC_KEY, "left"
    )
    return map_slices(
        joined.select("doc_id", "text", "spans"), _cut, _SPAN_REMOVAL_SCHEMA
    )


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, sorted by row and start offset."""
    row_prefixes = row_ids.astype(np.int64) << 32
    starts = np.sort(row_prefixes + starts)
    ends = np.sort(row_prefixes + ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return (
        starts[gaps[:-1]] >> 32,
        starts[gaps[:-1]] & 0xFFFFFFFF,
        ends[gaps[1:]] & 0xFFFFFFFF,
    )


def _cut(rows: pa.RecordBatch) -> dict:
    texts = Texts.of(rows["text"])
    counts = pc.list_value_length(rows["spans"]).fill_null(0).to_numpy()
    endpoints = (field.to_numpy() for field in rows["spans"].flatten().flatten())
    row_ids, starts, ends = merge_spans(
        np.repeat(np.arange(len(rows)), counts), *endpoints
    )

    boundaries = (texts.bounds[row_ids, None] + np.column_stack([starts, ends])).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_bytes = np.diff(texts.bounds)
    n_removed = np.bincount(row_ids, ends - starts, len(rows)).astype(np.int64)
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    list_offsets = counts_to_offsets(np.bincount(row_ids, minlength=len(rows))).astype(
        np.int32
    )
    return {
        "doc_id": rows["doc_id"],
        "kept": Texts(
            texts.data[keep_mask], counts_to_offsets(n_bytes - n_removed)
        ).to_arrow(),
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": pa.ListArray.from_arrays(list_offsets, removed_spans),
    }
