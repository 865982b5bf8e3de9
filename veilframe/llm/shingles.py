"""Task-local helpers for shingling, MinHash sketching and Jaccard similarity."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veilframe.llm.texts import (
    Texts,
    changes,
    mix,
    counts_to_offsets,
    places,
    window_hashes,
)

SKETCH_SIZE = 128

_COLUMNS_PER_BATCH = 2048


def iter_shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased first. A text with fewer than `width` words has one shingle, and a
    text with no words has none.
    """
    texts = Texts.of(pc.ascii_lower(column))
    starts, ends = texts.words()
    word_counts = texts.count(starts)
    bounds = counts_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(bounds[-1], np.uint64)
    padded[bounds[:-1].repeat(word_counts) + places(word_counts)] = texts.hashes(
        starts, ends
    )
    shingles = mix(window_hashes(padded, width))
    for start, end, n_words in zip(bounds, bounds[1:], word_counts):
        text_shingles = np.sort(shingles[start : end - width + (n_words > 0)])
        yield text_shingles[changes(text_shingles)]


def generate_hash_multipliers(seed: int) -> np.ndarray:
    """Return a column vector of odd multipliers, each of which permutes the 32-bit integers."""
    return (
        np.random.default_rng(seed).integers(1 << 32, size=(SKETCH_SIZE, 1), dtype="u4")
        | 1
    )


def compute_minhash_sketch(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Return the low 16 bits of the minimum shingle hash under each permutation."""
    hashes32 = shingles.astype(np.uint32)
    batches = (
        hashes32[i : i + _COLUMNS_PER_BATCH]
        for i in range(0, len(hashes32), _COLUMNS_PER_BATCH)
    )
    min_hashes = np.minimum.reduce(
        [(multipliers * batch).min(axis=1) for batch in batches]
    )
    return min_hashes.astype(np.uint16).tobytes()


def similar(
    shingles: np.ndarray, sizes: np.ndarray, query_idx: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a symmetric adjacency matrix of sets with Jaccard similarity of at least `threshold`.

    Only pairs that include a set in `query_idx` are compared. The sets are concatenated in
    `shingles`. Intersection sizes come from multiplying their incidence matrix by its transpose.
    """
    order = np.argsort(shingles)
    is_first = changes(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(query_idx), len(sizes)), np.int64)
    for offset in range(0, np.count_nonzero(is_first & is_shared), _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [offset, offset + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - offset + 1), np.float32)
        incidence[rows[batch], columns[batch] - offset] = 1
        intersection += (incidence[query_idx] @ incidence.T).astype(np.int32)

    union = sizes[query_idx, None] + sizes - intersection
    adjacency = np.zeros((len(sizes), len(sizes)), bool)
    adjacency[query_idx] = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return adjacency | adjacency.T


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. `adjacency` must be symmetric."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
