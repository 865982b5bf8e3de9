"""Pure-Python reference implementations of the operators, without indexes, hashes or prefilters."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import regex

from tests.llm.corpora import Document

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sort_distinct_documents(documents: list[Document]) -> list[Document]:
    """Return distinct documents sorted by ID, with nulls last."""
    return sorted(
        dict.fromkeys(documents), key=lambda row: (row[0] is None, row[0] or 0)
    )


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    intersection_size = len(left & right)
    union_size = len(left) + len(right) - intersection_size
    return (
        intersection_size > 0
        and intersection_size * threshold.denominator
        >= union_size * threshold.numerator
    )


def near_duplicates(documents: list[Document], threshold: Fraction) -> list[dict]:
    def extract_shingles(text: str | None) -> set:
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        return {" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {
            ""
        }

    sorted_docs = sort_distinct_documents(documents)
    shingle_sets, labels = [extract_shingles(text) for _, text in sorted_docs], list(
        range(len(sorted_docs))
    )
    for i, j in combinations(range(len(sorted_docs)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    results = {
        document: {
            "doc_id": document[0],
            "n_shingles": len(shingles),
            "component_id": sorted_docs[label][0],
            "kept": sorted_docs[label][0] == document[0],
        }
        for document, shingles, label in zip(sorted_docs, shingle_sets, labels)
    }
    return [results[document] for document in documents]


def expected_line_dedup(documents: list[Document], threshold: Fraction) -> list[dict]:
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(documents):
        lines, removed = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            words = frozenset(WORD_PATTERN.findall(line.lower()))
            if any(
                meets_jaccard_threshold(words, seen_words, threshold)
                for seen_words in seen
            ):
                removed.append(index)
            seen.add(words)
        results[doc_id, text] = {
            "doc_id": doc_id,
            "text": "\n".join(
                line for index, line in enumerate(lines) if index not in removed
            ),
            "n_lines": len(lines),
            "n_removed": len(removed),
            "removed": removed,
        }
    return [results[document] for document in documents]


def expected_byte_dedup(documents: list[Document], length: int) -> list[dict]:
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(documents):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(window)
        results[doc_id, text] = {"doc_id": doc_id, "n_bytes": len(data)} | _cut(
            data, removal_mask
        )
    return [results[document] for document in documents]


def expected_span_dedup(
    documents: list[Document], min_sentences: int, min_words: int, enough_words: int
) -> list[dict]:
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(documents):
        data = (text or "").encode()
        starts, removal_mask = _sentence_starts(data), bytearray(len(data))
        sentences = [data[start:end].strip() for start, end in zip(starts, starts[1:])]

        def meets_min_length(window: tuple[int, int]) -> bool:
            n_words = sum(
                len(sentence.split()) for sentence in sentences[slice(*window)]
            )
            return (
                n_words >= enough_words
                or n_words >= min_words
                and window[1] - window[0] >= min_sentences
            )

        windows = set()
        for n in range(len(sentences)):
            forward = ((n, end_idx) for end_idx in range(n + 1, len(sentences) + 1))
            backward = ((start_idx, n + 1) for start_idx in range(n, -1, -1))
            windows |= {
                next(filter(meets_min_length, candidates), None)
                for candidates in (forward, backward)
            }
        for start_idx, end_idx in sorted(windows - {None}):
            if (span := tuple(sentences[start_idx:end_idx])) in seen:
                removal_mask[starts[start_idx] : starts[end_idx]] = b"\x01" * (
                    starts[end_idx] - starts[start_idx]
                )
            seen.add(span)
        deduplicated = _cut(data, removal_mask)
        results[doc_id, text] = {
            "doc_id": doc_id,
            "text": deduplicated.pop("kept").decode(),
        } | deduplicated
    return [results[document] for document in documents]


def contains_benchmark_item(
    text: str | None, item: str | None, window: int = 13, max_substitutions: int = 2
) -> bool:
    tokenize = regex.compile(r"[\p{L}\p{M}\p{N}]+").findall
    doc_words, item_words = (tokenize((value or "").lower()) for value in (text, item))
    item_vocab = set(item_words)
    return any(
        sum(
            a != b
            for a, b in zip(doc_words[n : n + window], item_words[m : m + window])
        )
        <= max_substitutions
        for n in range(len(doc_words) - window + 1)
        if sum(word not in item_vocab for word in doc_words[n : n + window])
        <= max_substitutions
        for m in range(len(item_words) - window + 1)
    )


def base_counts(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + m
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for m in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def allocate_budget(
    sizes: dict, weights: dict, max_epochs: float, budget: float
) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        budget_per_weight = budget / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: float(max_epochs * sizes[source]) for source in capped}
        budget, uncapped = (
            budget - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def _sentence_starts(data: bytes) -> list[int]:
    starts, previous = [], None
    for word in re.finditer(rb"\S+", data):
        if (
            not previous
            or re.search(rb"[.!?][\"')\]]?\Z", previous[0])
            or b"\n" in data[previous.end() : word.start()]
        ):
            starts.append(word.start())
        previous = word
    return [*starts, len(data)]


def _cut(data: bytes, removal_mask: bytearray) -> dict:
    removed_spans, start = [], 0
    for is_removed, run in groupby(removal_mask):
        end = start + len(list(run))
        removed_spans += [{"start": start, "end": end}] * is_removed
        start = end
    kept_bytes = bytes(
        byte for byte, is_removed in zip(data, removal_mask) if not is_removed
    )
    return {
        "kept": kept_bytes,
        "n_removed": len(data) - len(kept_bytes),
        "removed": removed_spans,
    }
