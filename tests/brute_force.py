"""Brute-force reference implementations for validating the distributed algorithms."""

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np


def median_split_partitions(
    points: Sequence[tuple], k: int, path: str = ""
) -> list[tuple]:
    if not points:
        return []
    n_dims = len(points[0])
    for axis in ((len(path) + offset) % n_dims for offset in range(n_dims)):
        median = sorted(point[axis] for point in points)[(len(points) + 1) // 2 - 1]
        left = [point for point in points if point[axis] <= median]
        right = [point for point in points if point[axis] > median]
        if min(len(left), len(right)) >= k:
            return median_split_partitions(
                left, k, path + "L"
            ) + median_split_partitions(right, k, path + "R")
    bounds = (agg_fn(values) for values in zip(*points) for agg_fn in (min, max))
    return [(path, *bounds, len(points))]


def min_squared_error(values: Iterable[float], max_bands: int) -> float:
    sorted_values = np.sort(np.fromiter(values, float))

    @cache
    def squared_error(start: int, end: int) -> float:
        return sorted_values[start:end].var() * (end - start)

    @cache
    def min_prefix_error(end: int, remaining_bands: int) -> float:
        starts = range(1, end) if remaining_bands > 1 else ()
        split_errors = (
            min_prefix_error(start, remaining_bands - 1) + squared_error(start, end)
            for start in starts
        )
        return min([squared_error(0, end), *split_errors])

    return min_prefix_error(len(sorted_values), max_bands)


def roc_auc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    component_by_node: dict[int, frozenset[int]] = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
