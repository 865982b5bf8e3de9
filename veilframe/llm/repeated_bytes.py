"""Exact substring deduplication using run-length compressed indexes.

A corpus does not fit in one index, so equal substrings are first shuffled to the same task. Each
window of `min_length` bytes is keyed by its minimizer, the minimum hash of its fixed-size
substrings (Roberts et al., 2004), and adjacent windows with the same key form a chunk. Equal
windows have equal keys, so a chunk whose key occurs once is skipped. Every other key is assigned
a partition key (`home`), which identifies one of the text segments containing it. Adjacent chunks
usually share a partition key and are shuffled as one passage. Each task therefore receives passages
together with their duplicates, the repetitive input that `RunLengthIndex` is designed for, and
finds the repeated spans from their matching statistics.

For a hot key, one with too many chunks for a single index, identical chunks are deduplicated and
the rest are rekeyed on longer substrings. Hashes only drive partitioning; matching compares bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    floor,
    get,
    inline,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from veilframe.errors import raise_if_invalid
from veilframe.llm.corpus import DOC_KEY, with_doc_key, map_groups, map_slices, steps
from veilframe.llm.cutting import cut_spans
from veilframe.llm.run_length_index import RunLengthIndex
from veilframe.llm.sparse_join import sparse_join
from veilframe.llm.texts import Texts, changes, mix, places, window_hashes
from veilframe.plans.settings import min_value_errors
from veilframe.sources.scratch import materialize

# Number of candidate substrings per minimizer, for the initial pass and each refinement.
_MINIMIZER_WINDOW_SIZES = (64, 8, 1)
_WINDOWS_PER_CHUNK = 128
_WINDOWS_PER_BATCH = 1 << 14

# Segment length as a multiple of the minimizer window size, giving about 32 keys per segment.
_STRETCH = 16
_WINDOWS_PER_PASSAGE = 512

_POSITION_COLUMNS = [*DOC_KEY, "start"]
_CHUNK_METADATA_SCHEMA = (
    "doc long, version int, start int, key long, offset int, size int, copies int"
)
_PASSAGES_SCHEMA = "doc long, version int, start int, text binary, home long"
_SPANS_SCHEMA = "doc long, version int, start long, end long"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, pieces_per_key: int = 512
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs earlier.

    Returns `doc_id`, the `kept` bytes, `n_bytes`, `n_removed` and the maximal `removed` spans for
    each row. Texts are UTF-8, and a removal may split a character. Substrings are matched against
    the original input, may overlap their earlier occurrence, and never cross documents. Null text
    is treated as empty, and identical rows do not count as repeats of each other. `pieces_per_key`
    limits the chunks per key to bound index size, and does not affect the result.
    """
    raise_if_invalid(
        "repeated bytes",
        min_value_errors(1, min_length=min_length, pieces_per_key=pieces_per_key),
    )
    with steps(docs.sparkSession):
        texts = with_doc_key(docs).select(
            *DOC_KEY, lit(0).alias("start"), col("text").cast("binary")
        )
        to_index, spans = [], []
        for choices in _MINIMIZER_WINDOW_SIZES:
            passages = _find_candidate_passages(
                texts, min_length, min(choices, min_length), pieces_per_key
            )
            to_index.append(passages.where("home IS NOT NULL"))
            if (hot_key_chunks := passages.where("home IS NULL")).isEmpty():
                break
            texts, duplicate_spans = _deduplicate_chunks(hot_key_chunks)
            spans.append(duplicate_spans)
        else:
            first_window = substring("text", 1, min_length)
            to_index.append(texts.withColumn("home", xxhash64(first_window)))

        passages = reduce(DataFrame.unionByName, to_index)
        matched_spans = map_groups(
            passages, "home", partial(_find_repeated_spans, min_length), _SPANS_SCHEMA
        )
        return cut_spans(docs, reduce(DataFrame.unionByName, spans, matched_spans))


def _find_candidate_passages(
    texts: DataFrame, length: int, choices: int, pieces_per_key: int
) -> DataFrame:
    """Return passages whose keys repeat, with their partition key `home` (null for hot keys).

    Only chunk metadata is shuffled to find them.
    """
    metadata = map_slices(
        texts, partial(_compute_chunk_metadata, length, choices), _CHUNK_METADATA_SCHEMA
    )
    segment = floor(col("offset") / (_STRETCH * choices))
    partition_key = F.min(
        shiftleft(F.hash(*_POSITION_COLUMNS).cast("long"), 32) + segment
    )
    key_stats = metadata.groupBy("key").agg(
        F.sum("copies").alias("total"), partition_key.alias("home")
    )
    partition_key = when(col("total") <= pieces_per_key, col("home")).alias("home")
    chunk_set = collect_set(struct("offset", "size", partition_key)).alias("wanted")
    candidates = (
        sparse_join(metadata, key_stats.where("total > 1"), ["key"])
        .groupBy(*_POSITION_COLUMNS)
        .agg(chunk_set)
    )
    joined = texts.join(materialize(candidates, "outlines"), _POSITION_COLUMNS)
    return materialize(
        map_slices(joined, partial(_extract_passages, length), _PASSAGES_SCHEMA),
        "passages",
    )


def _deduplicate_chunks(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct chunk, and the merged spans of its duplicates.

    Duplicates are found per document, by subtracting first occurrences from its chunks. This avoids
    shuffling all copies of a frequent chunk to one task, and yields one span per duplicated passage
    regardless of its chunk count.
    """
    first_position = F.min(struct(*_POSITION_COLUMNS)).alias("first")
    first_chunks = materialize(
        chunks.groupBy("text").agg(first_position).select("first.*", "text"), "firsts"
    )

    span = struct("start", (col("start") + F.length("text")).alias("end")).alias("span")
    flagged = chunks.select(*DOC_KEY, span, lit(False).alias("is_first"))
    flagged = flagged.union(first_chunks.select(*DOC_KEY, span, lit(True)))
    first_spans = collect_list(when(col("is_first"), col("span")))
    duplicate_spans = array_except(collect_list("span"), first_spans).alias("spans")
    return first_chunks, _runs(flagged.groupBy(*DOC_KEY).agg(duplicate_spans))


def _runs(doc_spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent `spans` and return one row per merged span."""
    start, end = col("start"), col("end")
    merged_starts = F.filter(start, lambda pos, i: (i == 0) | (pos > get(end, i - 1)))
    merged_ends = F.filter(
        end, lambda pos, i: (i == size(end) - 1) | (pos < get(start, i + 1))
    )
    sorted_bounds = (
        sort_array(f"spans.{name}").alias(name) for name in ("start", "end")
    )
    merged_spans = inline(arrays_zip(merged_starts, merged_ends)).alias("start", "end")
    return doc_spans.select(*DOC_KEY, *sorted_bounds).select(*DOC_KEY, merged_spans)


def _compute_chunk_metadata(length: int, choices: int, rows: pa.RecordBatch) -> dict:
    """Split texts into chunks and return their metadata.

    A chunk that contains its key twice may have an internal repeat, so it counts as two copies.
    """
    texts = Texts.of(rows["text"])
    key_starts, keys, key_repeats = map(
        np.concatenate, zip(*_iter_minimizers(texts.data, length, choices))
    )
    window_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    splits = np.sort(np.concatenate([key_starts, texts.bounds, window_limits]))
    chunk_counts = -(-np.diff(splits) // _WINDOWS_PER_CHUNK)
    splits = np.append(
        splits[:-1].repeat(chunk_counts) + places(chunk_counts) * _WINDOWS_PER_CHUNK,
        splits[-1],
    )

    text_idx = texts.owners(splits[:-1])
    valid_idx = np.flatnonzero(splits[:-1] < window_limits[text_idx])
    starts, ends, text_idx = (
        splits[valid_idx],
        splits[valid_idx + 1],
        text_idx[valid_idx],
    )
    has_repeated_key = np.searchsorted(key_repeats, ends) > np.searchsorted(
        key_repeats, starts
    )
    return {name: rows[name].take(text_idx) for name in _POSITION_COLUMNS} | {
        "key": keys[np.searchsorted(key_starts, starts, side="right") - 1].view(
            np.int64
        ),
        "offset": (starts - texts.bounds[text_idx]).astype(np.int32),
        "size": (ends - starts + length - 1).astype(np.int32),
        "copies": (1 + has_repeated_key).astype(np.int32),
    }


def _iter_minimizers(
    data: np.ndarray, length: int, choices: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per batch, offsets where the minimizer changes, its new values, and where it recurs."""
    byte_hashes = mix(np.arange(1, 257))
    for offset in range(0, max(len(data) - length + 1, 1), _WINDOWS_PER_BATCH):
        batch = data[offset : offset + _WINDOWS_PER_BATCH + length - 1]
        minimizers = hashes = window_hashes(
            byte_hashes.take(batch), length - choices + 1
        )
        width = 1
        while step := min(width, choices - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        is_new_key = changes(minimizers)
        is_repeat = (hashes[choices - 1 :] == minimizers) & ~is_new_key
        yield offset + np.flatnonzero(is_new_key), minimizers[
            is_new_key
        ], offset + np.flatnonzero(is_repeat)


def _extract_passages(length: int, rows: pa.RecordBatch) -> dict:
    """Extract candidate chunks from their texts, merging adjacent ones that share a partition key."""
    texts, (offsets, sizes, partition_keys) = (
        Texts.of(rows["text"]),
        rows["wanted"].flatten().flatten(),
    )
    text_idx = np.repeat(np.arange(len(rows)), rows["wanted"].value_lengths())
    starts = texts.bounds[text_idx] + offsets.to_numpy()
    ends = starts + sizes.to_numpy()
    # Chunks of a duplicated row can share a start offset and so join to each other's metadata.
    in_bounds = np.flatnonzero(ends <= texts.bounds[text_idx + 1])
    order = in_bounds[np.argsort(starts[in_bounds])]
    starts, ends, text_idx, partition_keys = (
        starts[order],
        ends[order],
        text_idx[order],
        partition_keys.take(order),
    )

    is_hot_key = np.asarray(partition_keys.is_null())
    is_run_start = (
        changes(text_idx, is_hot_key, partition_keys.fill_null(0).to_numpy())
        | is_hot_key
    )
    is_run_start[1:] |= starts[1:] != ends[:-1] - length + 1
    offset_in_run = starts - np.maximum.accumulate(starts * is_run_start)
    first_idx = np.flatnonzero(
        is_run_start | changes(offset_in_run // _WINDOWS_PER_PASSAGE)
    )
    starts, ends, text_idx = (
        starts[first_idx],
        ends[np.roll(first_idx, -1) - 1],
        text_idx[first_idx],
    )
    return {name: rows[name].take(text_idx) for name in DOC_KEY} | {
        "start": (
            starts + (rows["start"].to_numpy() - texts.bounds[:-1])[text_idx]
        ).astype(np.int32),
        "text": texts.take(starts, ends).to_arrow(),
        "home": partition_keys.take(first_idx),
    }


def _find_repeated_spans(length: int, rows: pa.RecordBatch) -> dict:
    """Return the spans covered by windows that also occur earlier within these passages."""
    texts = Texts.of(rows["text"])
    match_lengths, match_positions = RunLengthIndex.of(texts).matching_statistics()

    # Long matches chain all occurrences of a window; find each chain's root by pointer jumping.
    matched = np.flatnonzero(match_lengths >= length)
    roots = np.arange(len(match_lengths))
    roots[matched] = match_positions[matched]
    active = matched
    while len(active := active[roots[roots[active]] != roots[active]]):
        roots[active] = roots[roots[active]]

    docs, versions, starts = (rows[name].to_numpy() for name in _POSITION_COLUMNS)
    order = np.lexsort([versions, docs])
    ranks = np.zeros(len(rows), np.int64)
    ranks[order] = np.cumsum(changes(docs[order], versions[order]))
    sizes = np.diff(texts.bounds) + 1
    positions = (ranks << 32 | starts).repeat(sizes) + places(sizes)
    min_positions = positions.copy()
    np.minimum.at(min_positions, roots[matched], positions[matched])

    boundaries = np.flatnonzero(
        np.diff(positions > min_positions[roots], prepend=False)
    )
    first_windows = boundaries[::2]
    last_windows = boundaries[1::2] - 1
    text_idx = np.searchsorted(np.cumsum(sizes), first_windows, side="right")
    return {name: rows[name].take(text_idx) for name in DOC_KEY} | {
        "start": positions[first_windows] & 0xFFFFFFFF,
        "end": (positions[last_windows] & 0xFFFFFFFF) + length,
    }
