"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 64
    min_leaf_rows: int = 3
    leaf_penalty: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row of each array. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base_margin: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base_margin + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the ensemble by minimising logistic loss with Newton steps. With no training samples, it predicts 0.5."""
    edges = _compute_bin_edges(samples, settings.n_bins)
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, samples.T)
        ]
    )
    n_internal = 2**settings.depth - 1
    forest = Forest(
        features=np.zeros((settings.n_trees, n_internal), np.intp),
        thresholds=np.zeros((settings.n_trees, n_internal), samples.dtype),
        leaves=np.zeros((settings.n_trees, n_internal + 1)),
        base_margin=float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        ),
    )
    margins = np.full(len(samples), forest.base_margin)
    sample_indices = np.arange(len(samples))
    for tree in range(settings.n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(
            len(samples), np.intp
        )  # Node indices are relative to the current level
        for n_nodes in 2 ** np.arange(settings.depth):
            features, split_bins = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians, settings
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, n_internal + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            settings.learning_rate
            * gradient_sums
            / (hessian_sums + settings.leaf_penalty)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(samples: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the upper bin edges for each feature, placing each edge midway between two observed values.

    Half of the edges are quantile-based. The rest are evenly spaced over the range, so that a wide gap between
    typical values and outliers also gets an edge instead of falling inside one bin.
    """
    edges = np.full((samples.shape[1], n_bins), np.inf, samples.dtype)
    for feature, values in enumerate(np.sort(samples.T) if len(samples) else ()):
        quantiles = values[np.arange(n_bins // 2) * len(values) // (n_bins // 2)]
        candidates = np.append(
            quantiles, np.linspace(values[0], values[-1], n_bins - n_bins // 2)
        )
        upper_indices = np.setdiff1d(
            np.searchsorted(values, candidates, side="right"), [len(values)]
        )
        edges[feature, : len(upper_indices)] = (
            values[upper_indices - 1] + values[upper_indices]
        ) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin assigned to the left child, for each node in a level."""
    histogram_indices = nodes * settings.n_bins + bins
    histograms = [
        [
            np.bincount(indices, weights, n_nodes * settings.n_bins)
            for indices in histogram_indices
        ]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.array(histograms)
        .reshape(3, len(bins), n_nodes, settings.n_bins)
        .cumsum(axis=-1)
    )
    total = left[..., -1:]

    def score_leaf(stats: np.ndarray) -> np.ndarray:
        gradient_sums, hessian_sums, _ = stats
        return gradient_sums**2 / (hessian_sums + settings.leaf_penalty)

    has_min_rows = np.minimum(left[2], total[2] - left[2]) >= settings.min_leaf_rows
    gains = np.where(
        has_min_rows, score_leaf(left) + score_leaf(total - left) - score_leaf(total), 0
    )
    gains_by_node = gains.transpose(1, 0, 2).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains_by_node.argmax(axis=1), settings.n_bins)
    return features, np.where(
        gains_by_node.max(axis=1) > 0, split_bins, settings.n_bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
