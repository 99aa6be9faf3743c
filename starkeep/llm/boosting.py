"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starkeep.llm.logistic import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size, tree depth and regularisation.

    bins: maximum number of quantile bins per feature. Trees split only at bin edges.
    ridge: L2 penalty added to each leaf's Hessian sum, which shrinks leaves with little data.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 4


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature exceeds the threshold. A node that doesn't split has an
    infinite threshold, so all samples take the same number of steps and traversal is branchless.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Each level is vectorised over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit boosted trees with log loss. With no training samples, the model always predicts 0.5."""
    bin_edges = np.array(
        [_compute_bin_edges(column, config.bins) for column in samples.T]
    )
    binned = np.array(list(map(np.searchsorted, bin_edges, samples.T)))
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), bias)
    trees = []
    for _ in range(config.trees):
        probabilities = sigmoid(logits)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        split_features, split_bins, leaf_ids = _grow_tree(
            binned, gradients, hessians, config
        )
        grad_sums, hess_sums = (
            np.bincount(leaf_ids, x, 2**config.depth) for x in (gradients, hessians)
        )
        leaf_values = -config.learning_rate * grad_sums / (hess_sums + config.ridge)
        logits += leaf_values[leaf_ids]
        trees.append(
            (split_features, bin_edges[split_features, split_bins], leaf_values)
        )
    return BoostedTrees(*map(np.array, zip(*trees, strict=True)), bias)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, each midway between two observed values, padded with infinity."""
    values, counts = np.unique(column, return_counts=True)
    indices = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, num_bins) * len(column) / num_bins
        )
    )
    indices = indices[indices < len(values) - 1]
    return np.append(
        (values[indices] + values[indices + 1]) / 2,
        np.full(num_bins - len(indices), np.inf),
    )


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return each node's feature and last left bin, and each row's leaf."""
    row_ids = np.arange(len(gradients))
    node_ids = np.zeros(len(gradients), np.int64)
    split_features, split_bins = [], []
    for level in range(config.depth):
        shape = (2**level, len(binned), config.bins)
        flat_indices = (
            (node_ids * shape[1] + np.arange(shape[1])[:, None]) * shape[2] + binned
        ).ravel()
        left_sums = [
            np.bincount(flat_indices, weights, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (
                np.tile(gradients, shape[1]),
                np.tile(hessians, shape[1]),
                None,
            )
        ]
        best_features, best_bins = _find_best_splits(*left_sums, config)
        node_ids = 2 * node_ids + (
            binned[best_features[node_ids], row_ids] > best_bins[node_ids]
        )
        split_features.append(best_features)
        split_bins.append(best_bins)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids


def _find_best_splits(
    left_grad: np.ndarray,
    left_hess: np.ndarray,
    left_counts: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's best split from cumulative histograms indexed by node, feature and bin."""

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.ridge)

    def right_sums(left_sums: np.ndarray) -> np.ndarray:
        return left_sums[..., -1:] - left_sums

    scores = leaf_score(left_grad, left_hess) + leaf_score(
        right_sums(left_grad), right_sums(left_hess)
    )
    is_valid = np.minimum(left_counts, right_sums(left_counts)) >= config.min_leaf_rows
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(
        len(left_counts), -1
    )
    best_features, best_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return best_features, np.where(gains.max(axis=1) > 0, best_bins, config.bins - 1)
