"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned by quantile once. Each tree level then needs only a gradient histogram per node, feature and
bin, and every split is evaluated from its cumulative sums. All trees are complete and use a binary heap layout, so
a batch of rows traverses the whole ensemble with a few array operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. Each child of a split needs at least ``min_hessian``; ``l2`` shrinks leaf values."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    l2: float = 2.0
    min_hessian: float = 0.5


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted ensemble with one array row per tree.

    Node ``i`` routes values above its threshold to node ``2i + 2`` and all others to node ``2i + 1``.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of the feature matrix."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit an ensemble by minimising logistic loss, one Newton step per tree. With no samples, it predicts 0.5."""
    n_internal = 2**config.depth - 1
    model = TreeEnsemble(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, n_internal), np.intp),
        thresholds=np.full((config.trees, n_internal), np.inf),
        leaves=np.zeros((config.trees, n_internal + 1)),
    )
    if not len(samples):
        return model
    upper_edges = np.array(
        [_compute_bin_edges(column, config.bins) for column in samples.T]
    )
    binned = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(upper_edges, samples.T)
        ]
    )
    margins = np.full(len(samples), model.bias)
    for tree in range(config.trees):
        predicted = _sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(config.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, config
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = upper_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        steps = np.bincount(nodes, gradients, n_internal + 1) / (
            np.bincount(nodes, hessians, n_internal + 1) + config.l2
        )
        model.leaves[tree] = -config.learning_rate * steps
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return quantile bin upper edges, placed midway to the next observed value to leave a gap on both sides."""
    values = np.append(np.sort(column), np.inf)
    quantiles = values[np.arange(1, n_bins + 1) * (len(column) - 1) // n_bins]
    return (quantiles + values[np.searchsorted(values, quantiles, side="right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level, as a feature and the last bin of the left child.

    A node with no positive-gain split sends all rows left.
    """
    histogram_indices = binned + nodes * config.bins

    def compute_split_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(row, weights, n_nodes * config.bins).reshape(n_nodes, -1)
            for row in histogram_indices
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left.reshape(n_nodes, -1), (left[..., -1:] - left).reshape(n_nodes, -1)

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + config.l2)

    (left_g, right_g), (left_h, right_h) = compute_split_sums(
        gradients
    ), compute_split_sums(hessians)
    gains = (
        score_leaf(left_g, left_h)
        + score_leaf(right_g, right_h)
        - score_leaf(left_g + right_g, left_h + right_h)
    )
    gains[np.minimum(left_h, right_h) < config.min_hessian] = 0
    features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, config.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
