"""Toxic passage detection using maximal scoring segments of per-word log-odds.

1. Words and their prefixes are scored by the log-odds of toxic versus clean text, under a
   Dirichlet prior (Monroe, Colaresi and Quinn, 2008). Terms without significant evidence share a
   slightly negative default score.
2. A single linear scan finds all maximal scoring segments of a text (Ruzzo and Tompa, 1999), so
   a short passage is not diluted in a long document.
3. A clean text of n words is expected to contain `rate * n * exp(-decay * s)` segments scoring at
   least s (Karlin and Altschul, 1990). Segments with an E-value below 1 are significant. Their
   negative log E-values are summed, and logistic calibration maps the sum to a probability.

Step 3 is fitted on out-of-fold scores, so it accounts for the lexicon's errors on unseen text.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count_if, make_valid_utf8

from veilframe.llm.corpus import with_doc_key, map_slices, steps
from veilframe.llm.texts import Texts, changes, mix, counts_to_offsets, slice_batches
from veilframe.llm.training import FOLDS, Calibration, sample_labelled_texts
from veilframe.sources.scratch import materialize

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_STEM_BYTES = (6, 4)
_CONTEXT_WORDS = 3

# Weight of the prior, as a fraction of the training word count.
_PRIOR_SHARE = 0.01
# A term is selected if the log-likelihood ratio for a lift above _MIN_LIFT reaches _MIN_EVIDENCE.
_MIN_EVIDENCE = 6.0
_MIN_LIFT = 3.0

_PASSAGES_SCHEMA = (
    "array<struct<first_word long, last_word long, log_odds double, e_value double>>"
)


class Segments(NamedTuple):
    """Maximal scoring segments in text order, plus the word count of each text."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Sorted `terms` with their positive log-odds, and a negative score for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    other: float

    @classmethod
    def of(
        cls, stem_chains: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> "Lexicon":
        """Build a lexicon from per-term clean and toxic counts and the totals over all words.

        Each row of `stem_chains` is a term followed by its stems, longest first, left-padded with
        -1. A stem's counts exclude words already covered by a longer selected term.
        """
        terms = stem_chains.max(axis=1)
        levels = (stem_chains < 0).sum(axis=1)
        if not totals.all():
            return cls(terms[:0], np.zeros(0), -1.0)
        order = np.argsort(terms)
        counts = counts.copy()
        selected = np.zeros(len(terms), bool)
        for level in range(stem_chains.shape[1]):
            significant = (levels == level) & _has_significant_lift(counts, totals)
            selected |= significant
            for stems in stem_chains[significant, level + 1 :].T:
                stem_idx = order[np.searchsorted(terms[order][:-1], stems)]
                np.subtract.at(
                    counts,
                    stem_idx,
                    counts[significant] * (terms[stem_idx] == stems)[:, None],
                )

        order = order[selected[order]]
        prior = _PRIOR_SHARE * counts[order].sum(axis=1, keepdims=True)
        p_clean, p_toxic = (
            (counts[order] + prior) / (totals + _PRIOR_SHARE * totals.sum())
        ).T
        p_clean_other, p_toxic_other = (totals - counts[order].sum(axis=0) + 1) / (
            totals + 1
        )
        default_score = min(np.log(p_toxic_other / p_clean_other), -1e-3)
        return cls(terms[order], np.log(p_toxic / p_clean), float(default_score))

    def segments(self, column: pa.Array) -> Segments:
        texts, starts, terms = _terms(column)
        scores = np.zeros(len(starts))
        for term in reversed(terms) if len(self.terms) else []:
            term_idx = np.searchsorted(self.terms[:-1], term)
            matched = np.flatnonzero(self.terms.take(term_idx) == term)
            scores[matched] = self.log_odds[term_idx[matched]]

        n_words = texts.count(starts)
        hits = np.flatnonzero(scores)
        text_indices = texts.owners(starts[hits])
        positions = hits - counts_to_offsets(n_words)[text_indices]
        rows = zip(text_indices.tolist(), positions.tolist(), scores[hits].tolist())
        segment_rows = [
            (text_idx, *segment)
            for text_idx, text_hits in groupby(rows, itemgetter(0))
            for segment in maximal_segments((row[1:] for row in text_hits), self.other)
        ]
        *index_columns, score = np.array(segment_rows, float).reshape(-1, 4).T
        return Segments(
            *(values.astype(np.int64) for values in index_columns), score, n_words
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme-value distribution of clean-text segment scores, and a calibration."""

    lexicon: Lexicon
    rate: float
    decay: float
    calibration: Calibration = Calibration()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the toxicity probability `score` and significant `passages` per row.

        Passages are identified by the zero-based positions of their first and last words. Words
        are delimited by ASCII whitespace and punctuation. A null or empty text scores like any
        other text without passages. Rows are scored independently, regardless of their ids.
        """
        scored_df = with_doc_key(docs).select(
            "doc_id", self._judgement().alias("judged")
        )
        return scored_df.select("doc_id", "judged.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return (
            with_doc_key(docs)
            .where(self._judgement()["score"] < threshold)
            .select("row.*")
        )

    def _judgement(self) -> Column:
        def score_toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._judge(rows["text"]) for rows in batches])

        score_udf = arrow_udf(
            score_toxicity, f"struct<score double, passages {_PASSAGES_SCHEMA}>"
        )
        return score_udf(make_valid_utf8("text"))

    def _judge(self, column: pa.Array) -> pa.Array:
        segments = self.lexicon.segments(column)
        surprisal = self._surprise(segments)
        fields = [segments.first, segments.last, segments.score, np.exp(-surprisal)]
        passages = pa.StructArray.from_arrays(
            [values[surprisal > 0] for values in fields],
            ["first_word", "last_word", "log_odds", "e_value"],
        )
        offsets = counts_to_offsets(
            np.bincount(segments.owner[surprisal > 0], minlength=len(column))
        )
        passage_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), passages)
        scores = self.calibration(self.evidence(segments))
        return pa.StructArray.from_arrays(
            [scores, passage_lists], ["score", "passages"]
        )

    def _surprise(self, segments: Segments) -> np.ndarray:
        """Return each segment's surprisal: -log of its E-value in clean text of the same length."""
        return self.decay * segments.score - np.log(
            self.rate * segments.n_words[segments.owner]
        )

    def evidence(self, segments: Segments) -> np.ndarray:
        """Return the log-scaled total surprisal of each text's significant segments."""
        significant = np.maximum(self._surprise(segments), 0)
        return np.log1p(np.bincount(segments.owner, significant, len(segments.n_words)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, seed: int = 0
) -> ToxicityModel:
    """Fit a model on at most `max_training_rows` documents whose `label` is 1 (toxic) or 0.

    If either class is missing, the model scores every text with the fraction of toxic labels,
    smoothed towards 0.5.
    """
    with steps(docs.sparkSession):
        sample_df = sample_labelled_texts(docs, labels, max_training_rows, seed)
        sample_df = materialize(
            sample_df.withColumn("text", make_valid_utf8("text")), "sample"
        )
        terms, counts, totals = _count_terms(sample_df)
        all_counts = counts.sum(axis=1)
        all_totals = totals.sum(axis=0)
        lexicons = [
            Lexicon.of(terms, all_counts - counts[:, fold], all_totals - totals[fold])
            for fold in range(FOLDS)
        ]
        held_out, is_toxic = _cross_validate(sample_df, lexicons)

    # Smooth with one pseudo-segment of score 1, which matches the theoretical decay of 1.
    clean_scores = held_out.score[~is_toxic[held_out.owner]]
    rate = (len(clean_scores) + 1) / (held_out.n_words[~is_toxic].sum() + 1)
    decay = (len(clean_scores) + 1) / (clean_scores.sum() + 1)
    model = ToxicityModel(
        Lexicon.of(terms, all_counts, all_totals), float(rate), float(decay)
    )
    return replace(
        model, calibration=Calibration.fit(model.evidence(held_out), is_toxic)
    )


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before and after it.

    `lower` is the index of the nearest earlier candidate that starts at a lower cumulative score.
    """

    first: int
    last: int
    before: float
    after: float
    lower: int


def maximal_segments(
    hits: Iterable[tuple[int, float]], default_score: float
) -> list[tuple[int, int, float]]:
    """Return (first word, last word, score) for every maximal scoring segment, in linear time.

    `hits` holds the (position, score) of each positive-scoring word, sorted by position. All
    other words get `default_score`.
    """
    stack: list[_Candidate] = []
    total, prev_pos = 0.0, -1
    for pos, score in hits:
        first = pos
        before = total + default_score * (pos - prev_pos - 1)
        lower = len(stack) - 1
        total, prev_pos = before + score, pos
        while lower >= 0 and stack[lower].before >= before:
            lower = stack[lower].lower
        while lower >= 0 and stack[lower].after < total:
            merged = stack[lower]
            del stack[lower:]
            first = merged.first
            before = merged.before
            lower = merged.lower
        stack.append(_Candidate(first, pos, before, total, lower))
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in stack
    ]


def _has_significant_lift(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Check whether each term's lift exceeds `_MIN_LIFT`, using a likelihood-ratio test."""
    weights = totals * [1, _MIN_LIFT]
    expected = (
        np.maximum(counts.sum(axis=1, keepdims=True), 1) * weights / weights.sum()
    )
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=1
    )
    return (counts[:, 1] > expected[:, 1]) & (log_likelihood_ratio >= _MIN_EVIDENCE)


def _terms(column: pa.Array) -> tuple[Texts, np.ndarray, list[np.ndarray]]:
    """Return the lowercased texts, word start offsets, and integer ids of the words and stems.

    Ids are ordered by term type: full words are largest, followed by longer and shorter stems.
    """
    texts = Texts.of(pc.utf8_lower(column))
    starts, ends = texts.runs(texts.is_any_of(_WORD_BYTES))
    prefixes = texts.heads(starts, ends - starts).view(np.int64)
    stems = [prefixes & (1 << 8 * size) - 1 | size << 56 for size in _STEM_BYTES]
    words = (texts.hashes(starts, ends) >> 2).view(np.int64) | 1 << 62
    return texts, starts, [words, *stems]


def _extract_word_contexts(rows: pa.RecordBatch) -> dict:
    """Return each word with a hash of its preceding words, skipping consecutive duplicates."""
    texts, starts, terms = _terms(rows["text"])
    text_indices = texts.owners(starts)
    is_run_start = changes(terms[0], text_indices)
    text_indices, word, *stems = (
        values[is_run_start] for values in (text_indices, *terms)
    )
    context = np.zeros(len(word), np.uint64)
    for lag in range(1, _CONTEXT_WORDS + 1):
        context[lag:] += word[:-lag].view(np.uint64) * (
            text_indices[lag:] == text_indices[:-lag]
        )
        context = mix(context)
    return {
        "word": word,
        **{f"stem_{size}": stem for size, stem in zip(_STEM_BYTES, stems)},
        "context": context.astype(np.int32),
        "label": rows["label"].take(text_indices),
        "fold": rows["fold"].take(text_indices),
    }


def _count_terms(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the terms that are overrepresented in toxic text.

    Returns their stem chains, their counts by fold and label, and the totals over all words.
    A word counts once per context, so duplicate documents or lines do not inflate the counts.
    """
    term_cols = ["word", *(f"stem_{size}" for size in _STEM_BYTES)]
    schema = ", ".join(
        [*(f"{name} long" for name in term_cols), "context int, label int, fold int"]
    )
    occurrences = map_slices(sample_df, _extract_word_contexts, schema).groupBy(
        *term_cols, "context", "label"
    )
    occurrences = occurrences.agg(F.min("fold").alias("fold"))
    bucket = 2 * col("fold") + col("label")
    buckets = range(2 * FOLDS)
    counts = array(*(count_if(bucket == i) for i in buckets)).alias("counts")
    words_df = materialize(occurrences.groupBy(*term_cols).agg(counts), "words")

    count_sums = array(*(F.sum(col("counts")[i]) for i in buckets)).alias("counts")
    totals = np.array(
        [count or 0 for count in words_df.agg(count_sums).first()[0]]
    ).reshape(FOLDS, 2)
    clean, toxic = (
        sum(col("counts")[i] for i in buckets[label::2]) for label in (0, 1)
    )
    total_clean, total_toxic = map(float, totals.sum(axis=0))
    terms_df = words_df.rollup(*reversed(term_cols)).agg(count_sums).fillna(-1)
    candidates = terms_df.where(
        (toxic > 1) & (toxic * total_clean > clean * total_toxic)
    ).toArrow()
    term_counts = pc.list_flatten(candidates["counts"]).to_numpy().reshape(-1, FOLDS, 2)
    return (
        np.column_stack([candidates[name].to_numpy() for name in term_cols]),
        term_counts,
        totals,
    )


def _cross_validate(
    sample_df: DataFrame, lexicons: list[Lexicon]
) -> tuple[Segments, np.ndarray]:
    """Return the out-of-fold segment scores and the label of each sampled text."""

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            for fold, lexicon in enumerate(lexicons):
                fold_rows = rows.filter(pc.equal(rows["fold"], fold))
                segments = lexicon.segments(fold_rows["text"])
                offsets = counts_to_offsets(
                    np.bincount(segments.owner, minlength=len(fold_rows))
                )
                scores = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), segments.score
                )
                passthrough = {
                    "doc_id": fold_rows["doc_id"],
                    "label": fold_rows["label"],
                }
                yield pa.record_batch(
                    passthrough | {"n_words": segments.n_words, "scores": scores}
                )

    schema = "doc_id long, label int, n_words long, scores array<double>"
    scored = sample_df.mapInArrow(score_folds, schema).toArrow().sort_by("doc_id")
    text_indices = np.repeat(
        np.arange(len(scored)), pc.list_value_length(scored["scores"]).to_numpy()
    )
    scores = pc.list_flatten(scored["scores"]).to_numpy()
    placeholder = np.zeros_like(text_indices)
    segments = Segments(
        text_indices, placeholder, placeholder, scores, scored["n_words"].to_numpy()
    )
    return segments, scored["label"].to_numpy() == 1
