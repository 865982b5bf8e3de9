"""Quality filtering with heuristic rules and a calibrated logistic regression over hashed n-grams.

Two base rules reject texts that are too short or too repetitive. The remaining texts are classified
by their word and character n-gram frequencies, hashed into a fixed number of buckets. The model is
linear in those frequencies, so scoring takes one lookup per n-gram and builds no feature vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, octet_length, pmod

from veilframe.functions.logistic import fit_logistic
from veilframe.llm.corpus import with_doc_key, map_slices, steps
from veilframe.llm.text_statistics import BASE_COUNTS, TokenizedBatch
from veilframe.llm.texts import Texts, changes, ngrams, slice_batches
from veilframe.llm.training import Calibration, sample_labelled_texts
from veilframe.sources.scratch import materialize

_HASH_BITS = 18
_CHAR_NGRAM_SIZE = 3
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)

# Frequencies are per 100 n-grams, so that the weights are on a scale that suits the regularization.
_SCALE = 100.0
_PENALTY = 1e-3
_ITERATIONS = 30
_BYTES_PER_SHARD = 4 << 20
_MAX_MARGIN = 8.0

# Calibration is unreliable, and is skipped, if either class has fewer rows than this.
_MIN_CALIBRATION_ROWS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = 0.5


@dataclass(frozen=True)
class NgramQualityModel:
    """Linear model with one weight per hash bucket, an intercept and probability calibration."""

    weights: np.ndarray
    intercept: float
    calibration: Calibration = Calibration(slope=1.0)

    def apply_rules(
        self, docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
    ) -> DataFrame:
        """Evaluate each row independently, regardless of id. Words are split on ASCII whitespace.

        Returns `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols` (occurrences
        of `#*$%&|<>`), `n_dup_lines` (non-blank lines equal to an earlier line), `n_repeat_words`
        (words in a repeated 8-gram), `base_failed`, `kept` and the probability `score`. A null or
        empty text has counts of 0, so it is rejected as too short.
        """
        counts_schema = ", ".join(f"{name} long" for name in BASE_COUNTS)
        texts = with_doc_key(docs).select("doc_id", "text")
        metrics = map_slices(
            texts, self._measure, f"doc_id long, {counts_schema}, score double"
        )
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        base_failed = (n_words < thresholds.min_words) | too_repetitive
        passes_filter = ~base_failed & (col("score") >= thresholds.min_score)
        flag_columns = base_failed.alias("base_failed"), passes_filter.alias("kept")
        return metrics.select("doc_id", *BASE_COUNTS, *flag_columns, "score")

    def calibrated(self, holdout: DataFrame) -> "NgramQualityModel":
        """Refit the calibration on a bounded holdout sample with `text` and `label` columns."""

        def compute_margins(rows: pa.RecordBatch) -> dict:
            margins = self._margins(TokenizedBatch(Texts.of(rows["text"])))
            return {"margin": margins, "label": rows["label"]}

        scored = map_slices(
            holdout, compute_margins, "margin double, label int"
        ).toArrow()
        margins, labels = (column.to_numpy() for column in scored)
        if np.bincount(labels, minlength=2).min() < _MIN_CALIBRATION_ROWS:
            return self
        return replace(self, calibration=Calibration.fit(margins, labels))

    def _measure(self, rows: pa.RecordBatch) -> dict:
        tokenized = TokenizedBatch(Texts.of(rows["text"]))
        score = self.calibration(self._margins(tokenized))
        return {"doc_id": rows["doc_id"], **tokenized.base_counts(), "score": score}

    def _margins(self, tokenized: TokenizedBatch) -> np.ndarray:
        """Return log-odds, soft-clipped so that outliers do not flatten the calibration curve."""
        n_texts = len(tokenized.texts)
        log_odds = self.intercept + sum(
            np.bincount(text_idx, self.weights.take(buckets), n_texts)
            * _frequency_increment(text_idx, n_texts)
            for text_idx, buckets in _hash_ngrams(tokenized)
        )
        return _MAX_MARGIN * np.tanh(log_odds / _MAX_MARGIN)


def fit_ngram_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 10_000, seed: int = 0
) -> NgramQualityModel:
    """Train on at most `max_training_rows` documents whose `label` is 1 (good) or 0.

    The weights are fitted on 80% of the sample, in shards of a few megabytes whose weights are
    averaged (Mann et al., 2009). The rest is held out for calibration. If either class is missing,
    every text is scored with the fraction of positive labels, smoothed towards 0.5.
    """
    weights = np.zeros((1 << _HASH_BITS) + 1)
    with steps(docs.sparkSession):
        sample = materialize(
            sample_labelled_texts(docs, labels, max_training_rows, seed), "sample"
        )
        train = sample.where("fold > 0")
        holdout = sample.where("fold = 0")
        n_classes, n_bytes = train.agg(
            count_distinct("label"), F.sum(octet_length("text"))
        ).first()
        if n_classes < 2:
            sample_labels = sample.select("label").toArrow()["label"].to_numpy()
            prior_calibration = Calibration.fit(
                np.zeros(len(sample_labels)), sample_labels
            )
            return NgramQualityModel(weights[:-1], 0.0, prior_calibration)

        n_shards = math.ceil((n_bytes + 1) / _BYTES_PER_SHARD)
        sharded = train.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        shard_weights = sharded.groupBy("shard").applyInArrow(
            _fit_shard, "place long, weight double"
        )
        indices, weight_sums = shard_weights.groupBy("place").sum("weight").toArrow()
        weights[indices.to_numpy()] = weight_sums.to_numpy() / n_shards
        return NgramQualityModel(weights[:-1], float(weights[-1])).calibrated(holdout)


def _hash_ngrams(tokenized: TokenizedBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hash buckets) for word unigrams, word bigrams and UTF-8 byte n-grams."""
    word_hashes = tokenized.hashes
    text_idx = tokenized.owners
    texts = tokenized.texts
    yield text_idx, (word_hashes >> 64 - _HASH_BITS).view(np.int64)

    # All bigrams of two equal words share a bucket, so word repetition is learned as one feature.
    starts, bigrams = ngrams(word_hashes, text_idx, 2)
    bigrams = bigrams * (word_hashes[starts] != word_hashes[starts + 1])
    yield text_idx[starts], (bigrams >> 64 - _HASH_BITS).view(np.int64)

    text_idx = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    byte_ngrams = np.zeros(max(len(text_idx) - _CHAR_NGRAM_SIZE + 1, 0), np.uint32)
    for offset in range(_CHAR_NGRAM_SIZE):
        byte_ngrams = byte_ngrams << 8 | texts.data[offset : offset + len(byte_ngrams)]
    valid = text_idx[: len(byte_ngrams)] == text_idx[_CHAR_NGRAM_SIZE - 1 :]
    yield text_idx[: len(byte_ngrams)][valid], (
        byte_ngrams[valid] * _FIBONACCI_MULTIPLIER >> 32 - _HASH_BITS
    ).astype(np.int64)


def _frequency_increment(text_idx: np.ndarray, n_texts: int) -> np.ndarray:
    """Return, for each text, the frequency contributed by a single n-gram occurrence."""
    return _SCALE / np.maximum(
        np.diff(np.searchsorted(text_idx, np.arange(n_texts + 1))), 1
    )


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit one shard and return its nonzero weights. The last weight index is the intercept."""
    shard = shard.sort_by("doc_id")
    coo_blocks = []
    row_offset = 0
    for rows in slice_batches(shard.to_batches()):
        text_idx, *features = _compute_frequencies(rows["text"])
        coo_blocks.append((text_idx + row_offset, *features))
        row_offset += len(rows)
    matrix = map(np.concatenate, zip(*coo_blocks))
    labels = shard["label"].to_numpy()
    weights = fit_logistic(*matrix, labels, 1 << _HASH_BITS, _PENALTY, _ITERATIONS)
    return pa.table({"place": np.flatnonzero(weights), "weight": weights[weights != 0]})


def _compute_frequencies(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero n-gram frequencies in COO format: (text indices, buckets, values)."""
    ngram_groups = list(_hash_ngrams(TokenizedBatch(Texts.of(column))))
    keys = np.concatenate(
        [text_idx << _HASH_BITS | buckets for text_idx, buckets in ngram_groups]
    )
    increments = np.concatenate(
        [
            _frequency_increment(text_idx, len(column))[text_idx]
            for text_idx, _ in ngram_groups
        ]
    )
    order = np.argsort(keys)
    key_starts = np.flatnonzero(changes(keys[order]))
    return *np.divmod(keys[order[key_starts]], 1 << _HASH_BITS), np.add.reduceat(
        increments[order], key_starts
    )
