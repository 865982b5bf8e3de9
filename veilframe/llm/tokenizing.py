"""Batch encoding of text to token ids with a `tokenizers` vocabulary."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from veilframe.llm.texts import Texts, counts_to_offsets

_MAX_CACHED_WORDS = 1 << 20
_SLOT_BITS = 22
_WORDS_PER_STRING = 64

# UTF-8 leading bytes that never start a whitespace character.
_NON_SPACE_BYTES = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)}


class Encoder:
    """Batch encoder whose output matches tokenizing each full text without adding special tokens.

    Byte-level BPE never merges across the space before a word, so for those tokenizers each
    distinct word is tokenized once and stored in a bounded cache.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        # Each task has one core, so the library's threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_type)
        self._forget()

        config = json.loads(definition)
        self._by_words = _is_plain_byte_level_bpe(config)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        word_start_bytes = _NON_SPACE_BYTES - {
            content[0] for content in added_tokens.values()
        }
        self._opens_word = np.isin(np.arange(256), list(word_start_bytes))
        tokens_by_id = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(tokens_by_id) + 1, np.int64)
        self._token_bytes[list(tokens_by_id)] = list(map(len, tokens_by_id.values()))

    def encode(self, column: pa.Array) -> Texts:
        """Return each text's token ids, packed as bytes."""
        texts = Texts.of(column)
        if not self._by_words:
            return self._packed(*self._tokenize(texts))
        is_boundary = self._word_starts(texts.data)
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(Texts(texts.data, word_bounds).to_arrow())
        ids = Texts.of(self._ids_of(words.dictionary).take(words.indices))
        return Texts(ids.data, ids.bounds[np.searchsorted(word_bounds, texts.bounds)])

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length `len(data) + 1` marking the spaces that start a word."""
        is_start = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        is_start[space_positions] = self._opens_word[data[space_positions + 1]]
        return is_start

    def _forget(self) -> None:
        """Reset the cache, pointing every slot at the empty word, a sentinel no text contains."""
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = self._ids = pa.array([b""])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > 32 * _MAX_CACHED_WORDS
        ):
            self._forget()
        word_texts = Texts.of(words)
        slots = word_texts.hashes(word_texts.bounds[:-1], word_texts.bounds[1:]) % (
            1 << _SLOT_BITS
        )
        entries = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        if len(misses):
            self._slots[slots[misses]] = entries[misses] = len(self._words) + np.arange(
                len(misses)
            )
            new_ids = self._tokenize_words(Texts.of(words.take(misses))).to_arrow()
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(entries)

    def _tokenize_words(self, words: Texts) -> Texts:
        """Tokenize space-prefixed words in concatenated chunks, then split the ids by byte length."""
        joins_previous = self._word_starts(words.data)[words.bounds]
        joins_previous[:-1] &= np.diff(words.bounds) > 1
        joins_previous[::_WORDS_PER_STRING] = False
        ids, _ = self._tokenize(Texts(words.data, words.bounds[~joins_previous]))
        return self._packed(
            ids,
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), words.bounds),
        )

    def _tokenize(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = (text.decode() for text in texts.to_arrow().to_pylist())
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([string], add_special_tokens=False)[0] for string in strings
        )
        ids = [np.array(encoding.ids, self._id_type) for encoding in encodings]
        return np.concatenate(ids), counts_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _packed(self, ids: np.ndarray, bounds: np.ndarray) -> Texts:
        return Texts(ids.view(np.uint8), bounds * self._id_type.itemsize)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE, which tokenizes each word independently of its context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
