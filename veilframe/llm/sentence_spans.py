"""Passage deduplication using a sliding window of sentences.

Every span of consecutive sentences is hashed, the hashes are joined across the whole corpus, and
the sentences of every occurrence but the first are removed (following Raffel et al., 2020).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from veilframe.errors import raise_if_invalid
from veilframe.llm.corpus import DOC_KEY, with_doc_key, map_slices, steps
from veilframe.llm.cutting import cut_spans
from veilframe.llm.sparse_join import sparse_join
from veilframe.llm.texts import Texts, changes, mix
from veilframe.plans.settings import min_value_errors

_SENTENCE_TERMINATORS = b".!?"
_CLOSING_PUNCTUATION = b"\"')]"

_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_SCHEMA = "doc long, version int, span long, start int, end int, again boolean"


@dataclass(frozen=True)
class SentenceSpans:
    """Extracts sentence spans that are long enough not to repeat by chance.

    A span is the shortest sequence starting or ending at a given sentence that has either at least
    `sentences` sentences and `min_words` words, or `enough_words` words in any number of sentences.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 35

    def of(self, rows: pa.RecordBatch) -> dict:
        """Return every span in the batch, flagging those that occur earlier in the same text."""
        texts = Texts.of(rows["text"])
        starts, ends, word_offsets = _find_sentence_boundaries(texts)
        text_idx = texts.owners(starts)
        start_idx, end_idx = self._runs(word_offsets, text_idx)
        hashes = _compute_rolling_hashes(texts.hashes(starts, ends), start_idx, end_idx)

        text_idx = text_idx[start_idx]
        is_repeat = np.ones(len(hashes), bool)
        is_repeat[np.unique(hashes + mix(text_idx), return_index=True)[1]] = False
        span_ends = np.minimum(
            np.append(starts, len(texts.data))[end_idx], texts.bounds[text_idx + 1]
        )
        return {name: rows[name].take(text_idx) for name in DOC_KEY} | {
            "span": hashes.view(np.int64),
            "start": (starts[start_idx] - texts.bounds[text_idx]).astype(np.int32),
            "end": (span_ends - texts.bounds[text_idx]).astype(np.int32),
            "again": is_repeat,
        }

    def _runs(
        self, word_offsets: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's start and exclusive end sentence indices, in sorted order."""
        thresholds = np.array([[self.min_words], [self.enough_words]])
        sentence_idx = np.arange(len(text_idx))
        min_words_idx, enough_words_idx = np.searchsorted(
            word_offsets, word_offsets[:-1] + thresholds
        )
        end_idx = np.minimum(
            np.maximum(sentence_idx + self.sentences, min_words_idx), enough_words_idx
        )
        min_words_idx, enough_words_idx = (
            np.searchsorted(word_offsets, word_offsets[1:] - thresholds, side="right")
            - 1
        )
        start_idx = np.maximum(
            np.minimum(sentence_idx + 1 - self.sentences, min_words_idx),
            enough_words_idx,
        )

        start_idx = np.append(sentence_idx, start_idx)
        end_idx = np.append(end_idx, sentence_idx + 1)
        packed_spans = np.sort(
            (start_idx << 32 | end_idx)[(start_idx >= 0) & (end_idx <= len(text_idx))]
        )
        start_idx, end_idx = np.divmod(packed_spans[changes(packed_spans)], 1 << 32)
        in_same_text = text_idx[start_idx] == text_idx[end_idx - 1]
        return start_idx[in_same_text], end_idx[in_same_text]


def remove_repeated_spans(
    docs: DataFrame, spans: SentenceSpans = SentenceSpans()
) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence of each.

    Returns `doc_id`, the remaining `text`, `n_removed` (bytes) and the `removed` byte ranges for
    each row.

    A sentence ends at a line end, or at a word ending in `.`, `!` or `?` plus an optional closing
    quote or bracket. Its trailing whitespace is removed with it. Spans are matched against the
    original input, including repeats within one text. Texts shorter than a span are unchanged, and
    null text is returned as empty. Rows that share an id tie in document order, so they are not
    deduplicated against each other.
    """
    raise_if_invalid("sentence spans", min_value_errors(1, **vars(spans)))
    with steps(docs.sparkSession):
        all_spans = map_slices(
            with_doc_key(docs).select(*DOC_KEY, "text"), spans.of, _SPANS_SCHEMA
        )
        span_stats = all_spans.groupBy("span").agg(
            F.min("doc").alias("first"), count("*").alias("times")
        )
        repeated_spans = sparse_join(all_spans, span_stats.where("times > 1"), ["span"])
        spans_to_remove = repeated_spans.where("again OR doc > first")
        deduplicated = cut_spans(docs, spans_to_remove)
    return deduplicated.select(
        "doc_id", col("kept").cast("string").alias("text"), "n_removed", "removed"
    )


def _find_sentence_boundaries(
    texts: Texts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentence start and end byte offsets, and word offsets ending with the total count."""
    starts, ends = texts.words()
    has_closing_punct = np.isin(texts.data[ends - 1], list(_CLOSING_PUNCTUATION)) & (
        ends - starts > 1
    )
    is_boundary = np.append(
        True,
        np.isin(texts.data[ends - 1 - has_closing_punct], list(_SENTENCE_TERMINATORS)),
    )
    line_breaks = np.append(np.flatnonzero(texts.data == ord("\n")), texts.bounds)
    is_boundary[np.searchsorted(starts, line_breaks)] = True
    word_offsets = np.flatnonzero(is_boundary)
    return starts[word_offsets[:-1]], ends[word_offsets[1:] - 1], word_offsets


def _compute_rolling_hashes(
    hashes: np.ndarray, start_idx: np.ndarray, end_idx: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of `hashes` from a single prefix sum."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return mix(
        (prefix_sums[end_idx] - prefix_sums[start_idx]) * inverse_powers[start_idx]
    )
