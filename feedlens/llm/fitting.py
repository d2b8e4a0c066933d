"""Logistic regression and gradient-boosted trees on a bounded sample of labelled rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_NEWTON_STEPS = 100
NUM_BINS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method and return the weights.

    The objective is the summed logistic loss plus `penalty` / 2 times the sum of squared weights.
    """

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        sample_losses = np.logaddexp(0, margins) - labels * margins
        return sample_losses.sum() + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * weights
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


class Tree(NamedTuple):
    """A complete binary decision tree stored in heap order.

    A sample goes right if its feature value exceeds the node's threshold in `limits`.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        nodes = np.zeros(len(samples), np.intp)
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        for _ in range(len(self.features).bit_length()):
            values = samples.take(row_offsets + self.features.take(nodes))
            nodes = 2 * nodes + 1 + (values > self.limits.take(nodes))
        return self.leaves[nodes - len(self.features)]


def predict_margins(trees: tuple[Tree, ...], samples: np.ndarray) -> np.ndarray:
    """Return the ensemble's predicted log odds for each sample."""
    return sum((tree.predict(samples) for tree in trees), np.zeros(len(samples)))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
    penalty: float = 1,
) -> tuple[Tree, ...]:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.column_stack([*map(np.searchsorted, bin_edges, samples.T)])
    flat_bins = binned + NUM_BINS * np.arange(samples.shape[1])
    row_indices = np.arange(len(samples))
    trees, margins = [], np.zeros(len(samples))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes, splits = np.zeros(len(samples), np.intp), []
        for level in range(depth):
            splits.append(
                _find_best_splits(
                    flat_bins, nodes, 1 << level, residuals, hessians, penalty
                )
            )
            split_feature, split_bin = np.divmod(splits[-1][nodes], NUM_BINS)
            nodes = 2 * nodes + (binned[row_indices, split_feature] > split_bin)
        residual_sum, hessian_sum = (
            np.bincount(nodes, stat, 1 << depth) for stat in (residuals, hessians)
        )
        tree_splits = np.concatenate(splits)
        leaves = learning_rate * residual_sum / (hessian_sum + penalty)
        trees.append(
            Tree(tree_splits // NUM_BINS, bin_edges.ravel()[tree_splits], leaves)
        )
        margins += leaves[nodes]
    return tuple(trees)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between adjacent distinct values. The last bin is unbounded."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, NUM_BINS).round().astype(int)]


def _find_best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the highest-gain split for each node of a level, as feature * NUM_BINS + bin."""
    shape = num_nodes, flat_bins.shape[1], NUM_BINS
    keys = (flat_bins + nodes[:, None] * (shape[1] * NUM_BINS)).ravel()
    cum_residual, cum_hessian = (
        np.bincount(keys, np.repeat(stat, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + penalty)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + penalty
    )
    return (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1)
