"""Histogram gradient-boosted trees for binary classification, stored as flat arrays for vectorised inference."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2 = 1.0
_MIN_CHILD_HESSIAN = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees of equal depth, one per array row. The children of node i are 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray
    thresholds: (
        np.ndarray
    )  # Larger values go right; infinite where a node does not split
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, traversing all trees for all rows one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit trees that minimise the logistic loss by Newton steps, using feature quantiles as split candidates.

    Ties are broken by first feature, then lowest threshold. With no training rows, the model always predicts 0.5.
    """
    n_rows, n_features = rows.shape
    edges = np.quantile(
        rows if n_rows else np.zeros((1, n_features)),
        np.arange(1, _NUM_BINS) / _NUM_BINS,
        axis=0,
    ).T
    bins = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, rows.T)
        ]
    )
    edges = np.column_stack([edges, np.full(n_features, np.inf)])

    n_internal = 2**depth - 1
    base_margin = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    shape = n_trees, n_internal
    model = BoostedTrees(
        base_margin,
        np.zeros(shape, np.int64),
        np.zeros(shape),
        np.zeros((n_trees, n_internal + 1)),
    )
    margins = np.full(n_rows, base_margin)
    feature_bins = np.ascontiguousarray(bins.T)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(n_rows, np.int64)
        for n_nodes in 2 ** np.arange(depth):
            split_feature, split_bin = _find_best_splits(
                feature_bins, nodes, n_nodes, gradients, hessians
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = (
                split_feature,
                edges[split_feature, split_bin],
            )
            nodes = 2 * nodes + (
                bins[np.arange(n_rows), split_feature[nodes]] > split_bin[nodes]
            )
        leaf_grad, leaf_hess = (
            np.bincount(nodes, values, len(leaves)) for values in (gradients, hessians)
        )
        leaves[:] = -rate * leaf_grad / (leaf_hess + _L2)
        margins += leaves[nodes]
    return model


def _find_best_splits(
    feature_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and highest left-child bin (the last bin if no split has positive gain)."""
    hist_ids = feature_bins + nodes * _NUM_BINS
    left_grad, left_hess = (
        np.stack(
            [
                np.bincount(ids, values, n_nodes * _NUM_BINS).reshape(
                    n_nodes, _NUM_BINS
                )
                for ids in hist_ids
            ],
            1,
        ).cumsum(2)
        for values in (gradients, hessians)
    )
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = left_grad**2 / (left_hess + _L2) + (total_grad - left_grad) ** 2 / (
        total_hess - left_hess + _L2
    )
    gains -= total_grad**2 / (total_hess + _L2)
    gains = np.where(
        np.minimum(left_hess, total_hess - left_hess) >= _MIN_CHILD_HESSIAN, gains, 0
    ).reshape(n_nodes, -1)
    split_feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return split_feature, np.where(gains.max(axis=1) > 0, split_bin, _NUM_BINS - 1)
