"""Histogram-based gradient-boosted trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    l2: float = 5.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. Node ``i`` has children ``2i + 1``, ``2i + 2``.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite in an unsplit node.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Each level is vectorised over all rows and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                features, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = (
                2 * node_ids + 1 + (feature_values > self.threshold[tree_ids, node_ids])
            )
        return _sigmoid(
            self.base + self.leaf[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by minimising logistic loss with Newton steps. With no training rows, it predicts 0.5."""
    bin_edges = _compute_bin_edges(features, config.bins)
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    num_internal_nodes = 2**config.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((config.trees, num_internal_nodes), np.intp),
        threshold=np.zeros((config.trees, num_internal_nodes)),
        leaf=np.zeros((config.trees, num_internal_nodes + 1)),
    )
    row_ids = np.arange(len(labels))
    margin = np.full(len(labels), forest.base)
    for tree_id in range(config.trees):
        probability = _sigmoid(margin)
        gradient, hessian = probability - labels, probability * (1 - probability)
        node_ids = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(config.depth):
            feature, last_left_bin = _find_best_splits(
                binned, node_ids, num_nodes, gradient, hessian, config
            )
            forest.feature[tree_id, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.threshold[tree_id, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, last_left_bin
            ]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], row_ids] > last_left_bin[node_ids]
            )
        grad_sum, hess_sum = (
            np.bincount(node_ids, weights, num_internal_nodes + 1)
            for weights in (gradient, hessian)
        )
        forest.leaf[tree_id] = -config.learning_rate * grad_sum / (hess_sum + config.l2)
        margin += forest.leaf[tree_id, node_ids]
    return forest


def _compute_bin_edges(features: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the upper edges of each feature's quantile bins. The last bin is unbounded."""
    edges = np.full((features.shape[1], num_bins), np.inf)
    if len(features):
        edges[:, :-1] = np.quantile(
            features, np.arange(1, num_bins) / num_bins, axis=0
        ).T
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and bin for each node in one tree level."""
    num_bins = config.bins
    histogram_indices = binned + node_ids * num_bins

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * num_bins).reshape(
                num_nodes, num_bins
            )
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_node(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.l2)

    left_grad = cumulative_histograms(gradient)
    left_hess = cumulative_histograms(hessian)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    split_score = score_node(left_grad, left_hess) + score_node(
        total_grad - left_grad, total_hess - left_hess
    )
    gain = (split_score - score_node(total_grad, total_hess)).reshape(num_nodes, -1) / 2
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), num_bins)
    return feature, np.where(
        gain.max(axis=1) > config.min_gain, last_left_bin, num_bins - 1
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
