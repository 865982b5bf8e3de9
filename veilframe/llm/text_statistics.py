"""Vectorised structure and repetition statistics for batches of texts."""

import string

import numpy as np

from veilframe.llm.texts import Texts, changes, span_coverage_mask, mix, ngrams

REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_SHORT_LINE_WORDS = 5
_LONG_WORD_BYTES = 20

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class TokenizedBatch:
    """A batch of texts with precomputed word and line splits."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.starts, self.ends = texts.words()
        self.owners = texts.owners(self.starts)
        self.hashes = texts.hashes(self.starts, self.ends)

        line_starts, line_ends = texts.runs(texts.data != ord("\n"))
        start_word, end_word = np.searchsorted(self.starts, [line_starts, line_ends])
        has_words = end_word > start_word
        self._line_owners = texts.owners(line_starts[has_words])
        self._line_hashes = texts.hashes(line_starts[has_words], line_ends[has_words])
        self._line_words = (end_word - start_word)[has_words]
        self._line_last_word = end_word[has_words] - 1

    def base_counts(self) -> dict[str, np.ndarray]:
        """Compute the `BASE_COUNTS` for each text. See `quality_rules` for their definitions."""
        texts = self.texts
        continuation_bytes = texts.count(np.flatnonzero(texts.data >> 6 == 0b10))
        distinct_lines = self._distinct(self._line_hashes, self._line_owners)
        return {
            "n_words": texts.count(self.starts),
            "word_chars": self._per_text(self.owners, self.ends - self.starts)
            - continuation_bytes,
            "n_symbols": self._characters(_SYMBOLS),
            "n_dup_lines": self._per_text(self._line_owners) - distinct_lines,
            "n_repeat_words": self._words_in_repeats(REPEAT_WINDOW),
        }

    def statistics(self) -> dict[str, np.ndarray]:
        """Compute language-independent counts and ratios. All are 0 for an empty text."""
        base = self.base_counts()
        word_text_ids = self.owners
        line_text_ids = self._line_owners
        n_lines = self._per_text(line_text_ids)
        word_lengths = self.ends - self.starts
        last_bytes = self.texts.data[self.ends - 1]
        ends_sentence = np.isin(last_bytes, list(b".!?"))
        per_word = {
            "word_length": base["word_chars"],
            "symbols": base["n_symbols"],
            "distinct_words": self._distinct(self.hashes, word_text_ids),
            "stutters": self._per_text(
                word_text_ids[~changes(self.hashes, word_text_ids)]
            ),
            "repeated_triples": self._words_in_repeats(3),
            "repeated_windows": base["n_repeat_words"],
            "one_byte_words": self._per_text(word_text_ids[word_lengths == 1]),
            "long_words": self._per_text(
                word_text_ids[word_lengths > _LONG_WORD_BYTES]
            ),
            "sentence_ends": self._per_text(word_text_ids[ends_sentence]),
            "commas": self._per_text(word_text_ids[last_bytes == ord(",")]),
            "exclamations": self._characters(b"!?"),
            "lines": n_lines,
        }
        per_character = {
            "capitals": self._characters(string.ascii_uppercase.encode()),
            "digits": self._characters(string.digits.encode()),
            "punctuation": self._characters(string.punctuation.encode()),
        }
        per_line = {
            "repeated_lines": base["n_dup_lines"],
            "short_lines": self._per_text(
                line_text_ids[self._line_words < _SHORT_LINE_WORDS]
            ),
            "unfinished_lines": self._per_text(
                line_text_ids[~ends_sentence[self._line_last_word]]
            ),
        }
        ratio_groups = [
            (per_word, base["n_words"]),
            (per_character, base["word_chars"]),
            (per_line, n_lines),
        ]
        return {"n_words": base["n_words"], "n_lines": n_lines} | {
            name: count / np.maximum(denominator, 1)
            for counts, denominator in ratio_groups
            for name, count in counts.items()
        }

    def _words_in_repeats(self, ngram_size: int) -> np.ndarray:
        """Count the words covered by an n-gram that occurs at least twice in the same text."""
        ngram_starts, ngram_hashes = ngrams(self.hashes, self.owners, ngram_size)
        ngram_hashes = ngram_hashes + mix(self.owners[ngram_starts])
        order = np.argsort(ngram_hashes)
        dup_indices = np.flatnonzero(~changes(ngram_hashes[order]))
        dup_starts = ngram_starts[order[np.concatenate([dup_indices - 1, dup_indices])]]
        return self._per_text(
            self.owners[
                span_coverage_mask(
                    dup_starts, dup_starts + ngram_size, len(self.owners)
                )
            ]
        )

    def _distinct(self, hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        hashes = hashes + mix(text_ids)
        order = np.argsort(hashes)
        return self._per_text(text_ids[order[changes(hashes[order])]])

    def _characters(self, characters: bytes) -> np.ndarray:
        return self.texts.count(np.flatnonzero(self.texts.is_any_of(characters)))

    def _per_text(
        self, text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(self.texts)).astype(np.int64)
