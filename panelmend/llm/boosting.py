"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostingOptions(NamedTuple):
    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_rows: int = 2


class Forest(NamedTuple):
    """Complete binary trees, one per row. Node i has children 2i + 1 (value <= threshold) and 2i + 2 (otherwise)."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1. Each tree level is vectorized over all rows and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, options: BoostingOptions = BoostingOptions()
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, choosing splits from per-node feature histograms."""
    n_trees = options.n_trees if len(rows) else 0
    n_leaves = 2**options.depth
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    split_shape = (n_trees, n_leaves - 1)
    forest = Forest(
        base,
        np.zeros(split_shape, np.int64),
        np.full(split_shape, np.inf),
        np.zeros((n_trees, n_leaves)),
    )
    edges = np.array([_bin_edges(values, options.n_bins) for values in rows.T])
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, rows.T)
        ]
    )

    margins = np.full(len(rows), base)
    row_indices = np.arange(len(rows))
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        gradients, hessians, nodes = (
            probs - labels,
            probs * (1 - probs),
            np.zeros(len(rows), np.int64),
        )
        for n_nodes in (2**level for level in range(options.depth)):
            features, split_bins = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians, options
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (bins[features[nodes], row_indices] > split_bins[nodes])
        gradient, hessian = (
            np.bincount(nodes, weights, n_leaves) for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -options.learning_rate * gradient / (hessian + options.l2_penalty)
        )
        margins += forest.leaves[tree][nodes]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge: midpoints between adjacent values, at the quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    n_gaps = n_bins // 4
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), n_bins - n_gaps + 1)[1:-1]
    )
    lower_idx = np.union1d(
        quantiles, np.argsort(-np.diff(distinct), kind="stable")[:n_gaps]
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return np.append(
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2,
        np.full(n_bins - len(lower_idx), np.inf),
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    options: BoostingOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child. With no gain, all bins go left."""
    node_offsets = nodes * options.n_bins
    n_cells = n_nodes * options.n_bins
    histograms = [
        [
            np.bincount(cells, weights, n_cells)
            for weights in (gradients, hessians, None)
        ]
        for cells in (node_offsets + feature_bins for feature_bins in bins)
    ]
    left = (
        np.reshape(histograms, (len(bins), 3, n_nodes, options.n_bins))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=-1)
    )
    right = left[..., -1:] - left
    score = sum(
        gradient**2 / (hessian + options.l2_penalty)
        for gradient, hessian, _ in (left, right)
    )
    gains = (
        (score - score[..., -1:])
        * (np.minimum(left[2], right[2]) >= options.min_leaf_rows)
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), options.n_bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, options.n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
