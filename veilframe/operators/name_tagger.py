"""Named entity tagger that redacts names and addresses in free text, including unseen ones.

Training uses distant supervision: occurrences of known phrases from existing tables provide the
labels for a logistic regression, so no manual annotation is needed. Features cover each word's
shape and the common words around it, but never a rare word itself, so the model cannot memorise
individuals. Ambiguous cases favour privacy: a rare capitalised brand is tagged as a name.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log1p, pmod

from veilframe.functions.logistic import fit_logistic
from veilframe.operators import words
from veilframe.operators.word_features import (
    BUCKETS_PER_SLOT,
    LOWER,
    NUMBER,
    SLOTS,
    Words,
)
from veilframe.operators.words import LEXICON_ENTRIES_COL, TOKENS_COL
from veilframe.sources.scratch import intermediates, materialize

COMMON_WORD_SHARE = 0.02

_NUM_FEATURES = SLOTS * BUCKETS_PER_SLOT
_NOTES_PER_BATCH = 2_000
_EXAMPLES_PER_SHARD = 25_000
_REG_PARAM = 1e-5
_ITERATIONS = 60
_SCORE_MARGIN = 1.0


@dataclass(frozen=True)
class NameTagger:
    """A fitted tagger: a `lexicon` and per-feature `scores` for entity detection and each kind."""

    kinds: Sequence[str]
    lexicon: DataFrame
    scores: np.ndarray

    @classmethod
    def fit(
        cls,
        notes: DataFrame,
        known_phrases: Mapping[str, DataFrame],
        *,
        person: str,
        text: str,
        common_word_share: float = COMMON_WORD_SHARE,
    ) -> "NameTagger":
        """Fit on all notes, given a one-column DataFrame of known phrases per kind (e.g. "name").

        A word is common if it appears in the notes of `common_word_share` of the people.
        """
        return _fit(notes, known_phrases, person, text, common_word_share)[0]

    def redact(self, notes: DataFrame, *, text: str) -> DataFrame:
        """Replace each entity with a tag such as [NAME] and add a count per kind, such as `names`.

        Known phrases always match, case-insensitively, unless the phrase is just a common word.
        Entity spans extend over adjacent distinctive words. All other characters are preserved.
        """
        return _apply_tagger(
            self,
            words.with_lexicon_entries(words.split(notes, text), self.lexicon),
            text,
        )


def redact_names(
    notes: DataFrame, known_phrases: Mapping[str, DataFrame], *, person: str, text: str
) -> DataFrame:
    """Fit a tagger and apply it to the same notes, reusing the tokenisation and lexicon lookup."""
    with intermediates(notes.sparkSession):
        tagger, annotated_df = _fit(
            notes, known_phrases, person, text, COMMON_WORD_SHARE
        )
        return materialize(
            _apply_tagger(tagger, annotated_df, text), "redacted", keep=True
        )


def _fit(
    notes: DataFrame,
    known_phrases: Mapping[str, DataFrame],
    person: str,
    text: str,
    common_word_share: float,
) -> tuple[NameTagger, DataFrame]:
    tokens_df = words.split(notes, text)
    lexicon = words.lexicon(
        tokens_df, list(known_phrases.values()), person, common_word_share
    )
    annotated_df = materialize(words.with_lexicon_entries(tokens_df, lexicon), "notes")

    schema = "features array<int>, label long, count long"
    examples = annotated_df.select(TOKENS_COL, LEXICON_ENTRIES_COL).mapInArrow(
        _build_examples, schema
    )
    # Log-scale the counts so that a heavily duplicated text cannot dominate training.
    examples = examples.groupBy("features", "label").agg(
        log1p(F.sum("count")).alias("weight")
    )
    scores = _train(materialize(examples, "examples"), len(known_phrases))
    return NameTagger(list(known_phrases), lexicon, scores), annotated_df


def _train(examples: DataFrame, kinds: int) -> np.ndarray:
    """Fit hash-partitioned shards of the examples in parallel and average their coefficients."""
    num_shards = math.ceil((examples.count() + 1) / _EXAMPLES_PER_SHARD)
    sharded_df = examples.withColumn("shard", pmod(F.hash("features"), lit(num_shards)))
    shard_scores = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _fit_shard(shard, kinds), "place long, score double"
    )
    indices, totals = shard_scores.groupBy("place").sum("score").toArrow()
    scores = np.zeros(_NUM_FEATURES * (kinds + 1), np.float32)
    scores[indices.to_numpy()] = totals.to_numpy() / num_shards
    return scores.reshape(_NUM_FEATURES, kinds + 1)


def _fit_shard(shard: pa.Table, kinds: int) -> pa.Table:
    """Fit an entity detector on all words and a one-vs-rest classifier per kind on entities."""
    features = pc.list_flatten(shard["features"]).to_numpy()
    feature_ids, col_indices = np.unique(features, return_inverse=True)
    matrix = np.arange(len(features)) // SLOTS, col_indices, np.ones(len(features))
    labels = shard["label"].to_numpy()
    weights = shard["weight"].to_numpy()
    targets = [(labels > 0, weights)]
    targets += [(labels == kind + 1, weights * (labels > 0)) for kind in range(kinds)]
    coefficients = np.column_stack(
        [
            fit_logistic(*matrix, y, len(feature_ids), _REG_PARAM, _ITERATIONS, w)
            for y, w in targets
        ]
    )
    # Every word has one feature per slot, so the intercept can be split evenly across the slots.
    scores = coefficients[:-1] + coefficients[-1] / SLOTS
    indices = feature_ids[:, None] * (kinds + 1) + np.arange(kinds + 1)
    return pa.table({"place": indices.ravel(), "score": scores.ravel()})


def _apply_tagger(tagger: NameTagger, annotated_df: DataFrame, text: str) -> DataFrame:
    count_cols = {f"{kind}s": lit(0) for kind in tagger.kinds}
    schema = (
        annotated_df.drop(TOKENS_COL, LEXICON_ENTRIES_COL)
        .withColumns(count_cols)
        .schema.toNullable()
    )
    redact = partial(_redact_batch, tagger.kinds, tagger.scores, text)
    return annotated_df.mapInArrow(
        lambda batches: map(redact, _split_batches(batches)), schema
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(i, _NOTES_PER_BATCH)
            for i in range(0, len(batch), _NOTES_PER_BATCH)
        )


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for notes in _split_batches(batches):
        features, labels = map(np.concatenate, zip(*Words.of(notes).examples()))
        table = pa.table([*features.T, labels], [*map(str, range(SLOTS)), "label"])
        *slots, label, count = table.group_by(table.column_names).aggregate(
            [([], "count_all")]
        )
        offsets = np.arange(len(label) + 1, dtype=np.int32) * SLOTS
        feature_lists = pa.ListArray.from_arrays(
            offsets, np.column_stack(slots).ravel()
        )
        yield from pa.table(
            {"features": feature_lists, "label": label, "count": count}
        ).to_batches()


def _redact_batch(
    kinds: Sequence[str], scores: np.ndarray, text: str, notes: pa.RecordBatch
) -> pa.RecordBatch:
    """Score each word, expand matches to entity spans, and rebuild the text with entity tags."""
    batch_words = Words.of(notes)
    logits = scores[batch_words.features()].sum(axis=1)
    # Also score without context, so a name-like word is caught in contexts never seen with a name.
    shape_logits = scores[batch_words.features(in_context=False), 0].sum(axis=1)
    # Shape says little about a lower-case word, so its context must provide additional evidence.
    predicted_lower = (batch_words.shape == LOWER) & (
        logits[:, 0] > np.maximum(shape_logits, 0) + _SCORE_MARGIN
    )
    predicted_other = (batch_words.shape != LOWER) & (
        np.maximum(logits[:, 0], shape_logits) > 0
    )
    is_match = (batch_words.kind > 0) | predicted_lower | predicted_other
    is_continuation = batch_words.following(predicted_lower & (batch_words.kind == 0))
    span_ids = batch_words.runs(is_match | batch_words.stands_out | is_continuation)

    # Summed logits pick a span's kind unless it has a known word. Numbers alone are not entities.
    span_logits = np.zeros((len(span_ids), len(kinds) + 1))
    np.add.at(span_logits, span_ids, logits)
    span_logits[span_ids, batch_words.kind] = np.inf
    is_entity = np.isin(
        span_ids,
        span_ids[(batch_words.kind > 0) | is_match & (batch_words.shape < NUMBER)],
    )
    labels = is_entity * (span_logits[:, 1:].argmax(axis=1)[span_ids] + 1)
    is_start = (labels > 0) & (np.diff(span_ids, prepend=-1) > 0)

    tokens = notes[TOKENS_COL].flatten()
    token_counts = notes[TOKENS_COL].value_lengths()
    tags = pa.array(["", *(f"[{kind.upper()}]" for kind in kinds)], tokens.type)
    take_indices = np.arange(len(tokens)) + len(tags)
    tail_positions = batch_words.place[(labels > 0) & ~is_start]
    take_indices[np.append(tail_positions, tail_positions - 1)] = 0
    take_indices[batch_words.place[is_start]] = labels[is_start]
    offsets = np.append(0, np.cumsum(token_counts)).astype(np.int32)
    redacted_tokens = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays([tags, tokens]).take(take_indices)
    )
    redacted_texts = pc.utf8_slice_codeunits(
        pc.binary_join(redacted_tokens, tags[0]), 1, -1
    )

    results = {
        name: notes[name]
        for name in notes.schema.names
        if name not in (TOKENS_COL, LEXICON_ENTRIES_COL)
    }
    results[text] = pc.if_else(notes[text].is_valid(), redacted_texts, None)
    for label, kind in enumerate(kinds, start=1):
        note_indices = batch_words.note[is_start & (labels == label)]
        results[f"{kind}s"] = np.bincount(note_indices, minlength=len(notes)).astype(
            np.int32
        )
    return pa.record_batch(results)
