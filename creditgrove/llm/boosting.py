"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostingSettings(NamedTuple):
    """Gradient boosting hyperparameters."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order, one per row: the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray
    prior: float

    @property
    def is_trained(self) -> bool:
        return len(self.features) > 0

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1. Traversal is level-wise, vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return _sigmoid(
            self.prior + self.leaf_values[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps. With no training data, the model always predicts 0.5."""
    num_internal_nodes = 2**settings.depth - 1
    num_trees = settings.trees if len(labels) else 0
    model = BoostedTrees(
        features=np.zeros((num_trees, num_internal_nodes), np.intp),
        thresholds=np.zeros((num_trees, num_internal_nodes)),
        leaf_values=np.zeros((num_trees, num_internal_nodes + 1)),
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not num_trees:
        return model

    bin_edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(bin_edges, samples.T)
        ]
    )
    margins = np.full(len(labels), model.prior)
    for tree in range(num_trees):
        probabilities = _sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        node = np.zeros(len(labels), np.intp)
        for level_width in 2 ** np.arange(settings.depth):
            feature, split_bin = _find_best_splits(
                binned, node, level_width, gradients, hessians, settings
            )
            model.features[tree, level_width - 1 : 2 * level_width - 1] = feature
            model.thresholds[tree, level_width - 1 : 2 * level_width - 1] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (
                binned[feature[node], np.arange(len(node))] > split_bin[node]
            )
        newton_steps = np.bincount(node, gradients, num_internal_nodes + 1)
        newton_steps /= (
            np.bincount(node, hessians, num_internal_nodes + 1) + settings.l2
        )
        model.leaf_values[tree] = -settings.learning_rate * newton_steps
        margins += model.leaf_values[tree, node]
    return model


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next observed value. The last edge is infinite."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + values[np.searchsorted(values, quantiles) + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    level_width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. With no positive gain, all bins go left."""
    histogram_indices = binned + node * settings.bins

    def compute_split_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.array(
            [
                np.bincount(row, weights, level_width * settings.bins)
                for row in histogram_indices
            ]
        )
        left_sums = (
            histograms.reshape(len(histogram_indices), level_width, -1)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return left_sums, left_sums[..., -1:] - left_sums

    child_sums = zip(compute_split_sums(gradients), compute_split_sums(hessians))
    scores = sum(
        gradient**2 / (hessian + settings.l2) for gradient, hessian in child_sums
    )
    is_valid_split = np.minimum(*compute_split_sums(None)) >= settings.min_leaf_rows
    gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(
        level_width, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), settings.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, settings.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
