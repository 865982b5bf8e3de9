"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, so node `n` has children `2n + 1` and `2n + 2` and needs no pointers.
A node with no useful split has an infinite threshold and sends all rows to its left child.
"""

from dataclasses import dataclass

import numpy as np

from veilframe.functions.logistic import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    penalty: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one array row per tree for split features, thresholds and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "Forest":
        """Fit each tree with one Newton step on the logistic loss. With no samples, predict 0.5."""
        edges = np.array(
            [_compute_bin_edges(values, params.bins) for values in samples.T]
        )
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.int16
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(samples), base_margin)
        trees = []
        for _ in range(params.trees):
            probs = sigmoid(margins)
            grad_stats = [labels - probs, probs * (1 - probs), np.ones(len(samples))]
            split_features, split_bins, leaf_indices = _grow_tree(
                binned, grad_stats, params
            )
            neg_grad, hessian, _ = (
                np.bincount(leaf_indices, stat, 2**params.depth) for stat in grad_stats
            )
            leaf_values = params.learning_rate * neg_grad / (hessian + params.penalty)
            margins += leaf_values[leaf_indices]
            trees.append(
                (split_features, edges[split_features, split_bins], leaf_values)
            )
        return cls(*map(np.array, zip(*trees)), base_margin)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees together level by level."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.base + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute upper bin edges at midpoints between observed values, padded with infinity.

    Half are quantiles. The rest lie in the widest gaps, where classes tend to separate.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins // 2) * len(values) / (n_bins // 2)
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    edges = (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, grad_stats: list[np.ndarray], params: BoostingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and last left bin, and each sample's leaf index."""
    nodes = np.zeros(binned.shape[1], np.int64)
    split_features = []
    split_bins = []
    for level in range(params.depth):
        hist_indices, hist_size = nodes * params.bins + binned, params.bins << level
        histograms = np.array(
            [
                [np.bincount(idx, stat, hist_size) for idx in hist_indices]
                for stat in grad_stats
            ]
        )
        left = histograms.reshape(3, len(binned), 1 << level, params.bins).cumsum(
            axis=-1
        )
        parent = left[..., -1:]
        left_score, right_score, parent_score = (
            neg_grad**2 / (hessian + params.penalty)
            for neg_grad, hessian, _ in (left, parent - left, parent)
        )
        is_valid_split = (
            np.minimum(left[2], parent[2] - left[2]) >= params.min_leaf_rows
        )
        gains = np.hstack(is_valid_split * (left_score + right_score - parent_score))
        best_feature, best_bin = np.divmod(gains.argmax(axis=1), params.bins)
        best_bin[gains.max(axis=1) <= 1e-9] = params.bins - 1
        nodes = 2 * nodes + (
            binned[best_feature[nodes], np.arange(len(nodes))] > best_bin[nodes]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), nodes
