"""Gradient-boosted binary classifier with monotonic constraints (Chen and Guestrin 2016)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)
"""Rows at or below the threshold go left. A leaf is its own left and right child."""


@dataclass(frozen=True)
class Forest:
    """A tree ensemble in one `NODE_DTYPE` array, for traversal vectorized over rows and trees."""

    prior: float
    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of `features`."""
        feature, threshold, left, right, value = (
            self.nodes[name] for name in NODE_DTYPE.names
        )
        rows = np.arange(len(features))[:, None]
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            node_ids = np.where(
                features[rows, feature[node_ids]] <= threshold[node_ids],
                left[node_ids],
                right[node_ids],
            )
        return _sigmoid(self.prior + value[node_ids].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters.

    `penalty` is the L2 regularization on leaf values and `least_gain` is the minimum split gain.
    """

    trees: int = 60
    depth: int = 3
    rate: float = 0.2
    bins: int = 128
    penalty: float = 1.0
    least_gain: float = 0.5

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a forest by minimizing logistic loss. `labels` must contain both 0 and 1.

        The score is non-decreasing in features with constraint 1 and non-increasing for -1.
        """
        prior = float(np.log(labels.mean() / (1 - labels.mean())))
        builder = _TreeBuilder(
            self, features, np.asarray(constraints), np.full(len(labels), prior)
        )
        roots = [builder.add_tree(labels) for _ in range(self.trees)]
        return Forest(
            prior,
            np.array(builder.nodes, NODE_DTYPE),
            np.array(roots, np.int32),
            self.depth,
        )


class _TreeBuilder:
    """Appends trees to `nodes` and adds their leaf values to the training `margins`."""

    def __init__(
        self,
        params: BoostingParams,
        features: np.ndarray,
        constraints: np.ndarray,
        margins: np.ndarray,
    ):
        self.plan = params
        self.features = features
        self.directions = constraints
        self.margins = margins
        self.binned = np.array(
            [_bin_values(column, params.bins) for column in features.T]
        )
        self.nodes: list[tuple] = []

    def add_tree(self, labels: np.ndarray) -> int:
        probabilities = _sigmoid(self.margins)
        grad_stats = np.array(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        return self._grow(
            grad_stats, np.arange(len(labels)), self.plan.depth, -np.inf, np.inf
        )

    def _grow(
        self,
        grad_stats: np.ndarray,
        rows: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        """Grow a subtree with leaf values bounded by `low` and `high`, and return its root."""
        split = (
            self._best_split(grad_stats[:, rows], rows, low, high) if depth else None
        )
        if split is None:
            value = (
                self.plan.rate
                * self._leaf(grad_stats[:, rows].sum(axis=1), low, high)[0]
            )
            self.margins[rows] += value
            self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), value))
            return len(self.nodes) - 1
        feature, split_bin, midpoint = split
        left_mask = self.binned[feature, rows] <= split_bin
        child_rows = rows[left_mask], rows[~left_mask]
        boundary_values = (
            self.features[child_rows[0], feature].max(),
            self.features[child_rows[1], feature].min(),
        )
        constraint = self.directions[feature]
        bounds = (
            [(low, midpoint), (midpoint, high)][::constraint]
            if constraint
            else [(low, high)] * 2
        )
        left, right = (
            self._grow(grad_stats, r, depth - 1, *b) for r, b in zip(child_rows, bounds)
        )
        self.nodes.append((feature, sum(boundary_values) / 2, left, right, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self, grad_stats: np.ndarray, rows: np.ndarray, low: float, high: float
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and child value midpoint, or None."""
        binned = self.binned[:, rows]
        histograms = [
            [np.bincount(b, w, self.plan.bins) for b in binned]
            for w in (*grad_stats, None)
        ]
        left_sums = np.cumsum(histograms, axis=2)
        total = left_sums[:, :, -1:]
        left_value, left_gain = self._leaf(left_sums[:2], low, high)
        right_value, right_gain = self._leaf((total - left_sums)[:2], low, high)
        gain = left_gain + right_gain - self._leaf(total[:2], low, high)[1]
        violates_constraint = self.directions[:, None] * (right_value - left_value) < 0
        gain[
            violates_constraint | (left_sums[2] == 0) | (left_sums[2] == len(rows))
        ] = -np.inf
        best = np.unravel_index(gain.argmax(), gain.shape)
        midpoint = (left_value[best] + right_value[best]) / 2
        return (*best, midpoint) if gain[best] > self.plan.least_gain else None

    def _leaf(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the optimal bounded leaf value and its gain from residual and Hessian sums."""
        residual = sums[0]
        hessian = sums[1] + self.plan.penalty
        value = np.clip(residual / hessian, low, high)
        return value, residual * value - hessian * value**2 / 2


def _bin_values(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign bins. Half the edges are quantiles; the rest are evenly spaced to isolate outliers."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    edges = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
    return np.searchsorted(edges, values)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
