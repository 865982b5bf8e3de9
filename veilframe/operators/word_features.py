"""Array representation of the words in a batch of notes, and name tagger feature extraction."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veilframe.operators.words import LEXICON_ENTRIES_COL, TOKENS_COL

# All-caps and caseless words count as capitalised, so the model generalises across scripts.
LOWER, CAPITAL, NUMBER, LONG_NUMBER = 1, 2, 3, 4
SPACE, SENTENCE_END, COMMA, OTHER_GAP = 1, 2, 3, 4

SLOTS = 13
BUCKETS_PER_SLOT = 1 << 14

# Matches titles and initials, whose trailing full stop is not a sentence boundary.
_ABBREVIATION_PATTERN = r"^\p{Lu}[b-df-hj-np-tv-xz]{0,2}$"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Parallel arrays of word attributes, with one element per word.

    Attributes:
        note: Index of the note containing the word.
        place: Position of the word among all tokens in the batch.
        shape: Word shape: LOWER, CAPITAL, NUMBER or LONG_NUMBER.
        gap: Type of the preceding separator.
        term: Term hash for common words, otherwise 0.
        part: Label of a known phrase that contains the word.
        kind: Label of the known phrase matched at this position.
        linked: Whether the word continues a phrase from the previous word.

    Numbers are interchangeable, so their `term` and `part` are always 0.
    """

    note: np.ndarray
    place: np.ndarray
    shape: np.ndarray
    gap: np.ndarray
    term: np.ndarray
    part: np.ndarray
    kind: np.ndarray
    linked: np.ndarray

    @classmethod
    def of(cls, notes: pa.RecordBatch) -> "Words":
        tokens = notes[TOKENS_COL].flatten()
        token_counts = notes[TOKENS_COL].value_lengths().to_numpy()
        note_ids = np.repeat(np.arange(len(notes)), token_counts // 2)
        positions = 2 * np.arange(len(note_ids)) + note_ids + 1
        words = tokens.take(positions)
        gaps = tokens.take(positions - 1)

        shape_masks = [
            _matches(words, "^[0-9].{4}"),
            _matches(words, "^[0-9]"),
            pc.utf8_is_lower(words),
        ]
        shape = np.select(
            list(map(np.asarray, shape_masks)), [LONG_NUMBER, NUMBER, LOWER], CAPITAL
        )
        after_abbrev = np.roll(_matches(words, _ABBREVIATION_PATTERN), 1) & _matches(
            gaps, r"^\. ?$"
        )
        is_first = np.diff(note_ids, prepend=-1) > 0
        gap_masks = [
            is_first,
            after_abbrev | _matches(gaps, r"^[\pZ\t]+$"),
            _matches(gaps, r"[.!?\n]"),
        ]
        gap_masks.append(_matches(gaps, "^,"))
        gap = np.select(
            gap_masks, [SENTENCE_END, SPACE, SENTENCE_END, COMMA], OTHER_GAP
        )

        entry_counts = (
            notes[LEXICON_ENTRIES_COL].value_lengths().fill_null(0).to_numpy()
        )
        offsets, *values = map(
            np.asarray, notes[LEXICON_ENTRIES_COL].flatten().flatten()
        )
        entries = np.zeros((4, len(tokens)), np.int64)
        entries[
            :, offsets + np.repeat(np.cumsum(token_counts) - token_counts, entry_counts)
        ] = values
        term, is_common, part, unigram_kind = entries[:, positions]
        left_kind = entries[3, positions - 1]
        right_kind = entries[3, positions + 1]
        kind = np.select(
            [left_kind > 0, right_kind > 0, is_common == 0],
            [left_kind, right_kind, unigram_kind],
        )
        term, part = (values * (shape < NUMBER) for values in (term * is_common, part))
        return cls(note_ids, positions, shape, gap, term, part, kind, left_kind > 0)

    @property
    def stands_out(self) -> np.ndarray:
        """Boolean mask of capitalised words that are rare or appear in a known phrase."""
        return (self.shape == CAPITAL) & ((self.term == 0) | (self.part > 0))

    def runs(self, mask: np.ndarray) -> np.ndarray:
        """Assign span IDs so that adjacent selected words in the same phrase share an ID."""
        continues_span = (
            mask & self._beside(mask, -1) & ((self.gap == SPACE) | self.linked)
        )
        return np.cumsum(~continues_span) - 1

    def features(self, in_context: bool = True) -> np.ndarray:
        """Return one hash bucket per word and slot. No feature is dropped, however many there are.

        If `in_context` is false, neighbouring words contribute their shapes but not their terms.
        """
        context = {
            offset: self._beside(self.term * in_context, offset)
            for offset in (-2, -1, 1, 2)
        }
        shape = self.shape
        is_rare = self.term == 0
        gap_after = self._beside(self.gap, 1)
        gap_after[gap_after == 0] = SENTENCE_END
        space_before = self.gap == SPACE
        space_after = gap_after == SPACE
        prev_shape = self._beside(shape, -1) * space_before
        next_shape = self._beside(shape, 1) * space_after
        # A preceding number is only informative if the word is capitalised.
        prev_shape[(prev_shape >= NUMBER) & (shape == LOWER)] = LOWER
        outer_shapes = (
            self._beside(prev_shape, -1) * space_before,
            self._beside(next_shape, 1) * space_after,
        )
        slots = [
            *([term, shape == LOWER] for term in context.values()),
            [self.term],
            [self.term, shape, prev_shape == CAPITAL],
            *([context[side], context[2 * side], shape == LOWER] for side in (-1, 1)),
            [self.gap, shape, gap_after],
            [
                prev_shape,
                shape,
                next_shape == CAPITAL,
                is_rare,
                self.gap == SENTENCE_END,
            ],
            [*outer_shapes, prev_shape, shape, next_shape],
            [self.part, shape, is_rare],
            [
                self._beside(self.part, -1) * space_before,
                self._beside(self.part, 1) * space_after,
                shape,
            ],
        ]
        buckets = np.column_stack(
            [_hash_features(*slot) % BUCKETS_PER_SLOT for slot in slots]
        )
        return (buckets + np.arange(SLOTS) * BUCKETS_PER_SLOT).astype(np.int32)

    def examples(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield training features and labels for the original notes and augmented variants.

        Mentions without a number are also lowercased, lengthened and truncated to one word. Known
        words are also treated as unknown, and common words as rare, to simulate unseen names and
        sentences. Unlabelled candidates (`stands_out`) and the numbers before them are excluded,
        since they may be names and addresses that appear in no table.
        """
        is_number = self.shape >= NUMBER
        precedes_candidate = self._beside(self.stands_out & (self.gap == SPACE), 1)
        is_ambiguous = self.stands_out | is_number & precedes_candidate
        labelled = replace(
            self, kind=np.where(is_ambiguous & (self.kind == 0), -1, self.kind)
        )

        span_ids = self.runs(labelled.kind != 0)
        in_text_mention = (self.kind > 0) & ~np.isin(span_ids, span_ids[is_number])
        for repeats in (1, 0, 2):
            indices = np.arange(len(span_ids)).repeat(
                np.where(self.linked & in_text_mention, repeats, 1)
            )
            words = Words(*(values[indices] for values in vars(labelled).values()))
            unknown = replace(words, part=words.part * (words.term != 0))
            lowercased = replace(
                unknown, shape=np.where(in_text_mention[indices], LOWER, words.shape)
            )
            sampled_terms = words.term * (
                _hash_features(words.term, np.bincount(words.note)[words.note]) % 2
            )
            dropout_variants = (
                replace(unknown, term=term)
                for term in (sampled_terms, 0 * sampled_terms)
            )
            feature_sets = [
                variant.features()
                for variant in (words, unknown, lowercased, *dropout_variants)
            ]
            for features in (*feature_sets, words.features(in_context=False)):
                yield features[words.kind >= 0], words.kind[words.kind >= 0]

    def following(self, mask: np.ndarray) -> np.ndarray:
        """Flag up to two rare lowercase words immediately after each selected word."""
        is_rare = (self.term == 0) & (self.shape == LOWER)
        is_first = is_rare & self._beside(mask, -1)
        return is_first | is_rare & self._beside(is_first, -1)

    def _beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` words away from each word, or 0 past a note boundary."""
        indices = np.arange(len(values)) + offset
        in_bounds = (indices >= 0) & (indices < len(values))
        return np.roll(values, -offset) * (
            in_bounds & (np.roll(self.note, -offset) == self.note)
        )


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, pattern))


def _hash_features(*features: np.ndarray) -> np.ndarray:
    state = np.ones(len(features[0]), np.uint64)
    for feature in features:
        state = (state ^ state >> 32 ^ feature.astype(np.uint64)) * _HASH_MULTIPLIER + 1
    return (state >> 40).astype(np.int64)
