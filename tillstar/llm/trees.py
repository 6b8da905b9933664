"""Gradient-boosted decision trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


class Forest(NamedTuple):
    """A tree ensemble stored as parallel node arrays. A leaf's left and right child indices point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1. Traversal is vectorized over rows and trees, level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss. With no training rows, every prediction is 0.5.

    ``constraints`` gives each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing and 0
    for unconstrained. A split on a constrained feature must order its child values accordingly, and their midpoint
    then bounds all values in both subtrees.
    """
    constraints = np.asarray(constraints)
    bin_edges = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    nodes, roots = [], []

    def grow_tree(rows: np.ndarray, depth: int, low: float, high: float) -> int:
        node_index = len(nodes)
        value = np.clip(
            -gradient[rows].sum() / (hessian[rows].sum() + _L2_PENALTY), low, high
        )
        nodes.append((0, 0.0, node_index, node_index, learning_rate * value))
        split = depth and _find_best_split(
            bins[rows], gradient[rows], hessian[rows], constraints, low, high
        )
        if not split:
            margins[rows] += learning_rate * value
            return node_index
        feature, split_bin, midpoint = split
        lower = (low, midpoint)
        upper = (midpoint, high)
        inherited = (low, high)
        bounds = {1: (lower, upper), -1: (upper, lower), 0: (inherited, inherited)}[
            constraints[feature]
        ]
        left_mask = bins[rows, feature] <= split_bin
        children = grow_tree(rows[left_mask], depth - 1, *bounds[0]), grow_tree(
            rows[~left_mask], depth - 1, *bounds[1]
        )
        nodes[node_index] = (feature, bin_edges[feature][split_bin], *children, 0.0)
        return node_index

    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        roots.append(grow_tree(np.arange(len(labels)), max_depth, -np.inf, np.inf))
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), max_depth, bias)


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, at quantiles and in the widest gaps, where classes tend to separate."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    if len(gaps) < _NUM_BINS:
        return distinct[:-1] + gaps / 2
    gap_indices = np.union1d(
        np.linspace(0, len(gaps) - 1, _NUM_BINS - 9).astype(int), np.argsort(gaps)[-8:]
    )
    return distinct[gap_indices] + gaps[gap_indices] / 2


def _find_best_split(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return the highest-gain split as (feature, last left bin, midpoint of the child values), or None if no gain."""
    num_features = len(constraints)
    flat_bins = (bins + _NUM_BINS * np.arange(num_features)).ravel()
    histograms = [
        np.bincount(flat_bins, weights.repeat(num_features), num_features * _NUM_BINS)
        for weights in (gradient, hessian, np.ones(len(bins)))
    ]
    left_sums = np.reshape(histograms, (3, num_features, _NUM_BINS)).cumsum(axis=2)
    totals = left_sums[:, :, -1:]

    def evaluate_leaf(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(-sums[0] / (sums[1] + _L2_PENALTY), low, high)
        return value, sums[0] * value + (sums[1] + _L2_PENALTY) * value**2 / 2

    (left_value, left_loss), (right_value, right_loss) = evaluate_leaf(
        left_sums
    ), evaluate_leaf(totals - left_sums)
    is_monotonic = constraints[:, None] * (right_value - left_value) >= 0
    has_min_rows = np.minimum(left_sums[2], totals[2] - left_sums[2]) >= _MIN_LEAF_ROWS
    gains = np.where(
        is_monotonic & has_min_rows,
        evaluate_leaf(totals)[1] - left_loss - right_loss,
        0,
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > 1e-9
        else None
    )
