"""Histogram-based gradient-boosted decision trees for binary classification (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees in heap layout: node ``n`` routes a row to ``2n + 1`` if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.35,
        l2_reg: float = 1.0,
        feature_fraction: float = 0.5,
    ) -> "BoostedTrees":
        """Minimise the logistic loss using Newton steps. ``columns`` has shape (features, rows)."""
        edges = np.array([_bin_edges(column) for column in columns])
        bins = np.array(
            [
                np.searchsorted(edge, column).astype(np.uint8)
                for edge, column in zip(edges, columns)
            ]
        )
        shape = (n_trees, 2**depth)
        model = cls(
            np.zeros(shape, np.intp),
            np.zeros(shape, np.float32),
            np.zeros(shape, np.float32),
        )
        rng = np.random.default_rng(0)
        margins = np.zeros(len(labels))
        rows = np.arange(len(labels))
        for tree in range(n_trees):
            probabilities = 1 / (1 + np.exp(-margins))
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            sampled_features = rng.permutation(len(bins))[
                : max(1, round(feature_fraction * len(bins)))
            ]
            nodes = np.zeros(len(labels), np.intp)
            for n_nodes in 2 ** np.arange(depth):
                best_idx, split_bins = _best_splits(
                    bins[sampled_features], nodes, n_nodes, gradients, hessians, l2_reg
                )
                split_features = sampled_features[best_idx]
                model.features[tree, n_nodes : 2 * n_nodes] = split_features
                model.thresholds[tree, n_nodes : 2 * n_nodes] = edges[
                    split_features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[split_features[nodes], rows] > split_bins[nodes]
                )
            gradient_sums, hessian_sums = (
                np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
            )
            model.leaves[tree] = (
                -learning_rate * gradient_sums / (hessian_sums + l2_reg)
            )
            margins += model.leaves[tree, nodes]
        return model

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        n_rows, values = columns.shape[1], columns.ravel()
        rows = np.arange(n_rows)
        margins = np.zeros(n_rows)
        n_leaves = self.leaves.shape[1]
        for feature_offsets, thresholds, leaves in zip(
            self.features * n_rows, self.thresholds, self.leaves
        ):
            nodes = np.ones(n_rows, np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[feature_offsets[nodes] + rows] > thresholds[nodes]
                )
            margins += leaves[nodes - n_leaves]
        return margins


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return quantile-based upper bin edges, padded with infinity."""
    edges = np.unique(np.quantile(column, np.linspace(0, 1, BINS - 1), method="lower"))
    return np.append(edges, np.full(BINS - len(edges), np.inf))


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin of the highest-gain split for each node in a tree level."""
    histograms = np.empty((2, n_nodes, len(bins), BINS))
    node_offsets = nodes * BINS
    for feature, row_bins in enumerate(bins):
        flat_indices = node_offsets + row_bins
        for stat, values in enumerate((gradients, hessians)):
            histograms[stat, :, feature] = np.bincount(
                flat_indices, values, n_nodes * BINS
            ).reshape(n_nodes, BINS)
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    gains = left[0] ** 2 / (left[1] + l2_reg) + right[0] ** 2 / (right[1] + l2_reg)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), BINS)
