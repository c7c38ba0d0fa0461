"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 40
    depth: int = 3
    learning_rate: float = 0.25
    min_leaf_rows: int = 5
    l2: float = 2.0
    n_borders: int = 128


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored in one node array. Values at or below the threshold go left; leaves point to themselves."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    base_margin: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row. Traversal is vectorised over rows and trees, one level per step."""
        idx = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.nodes["feature"][idx], axis=1)
                <= self.nodes["threshold"][idx]
            )
            idx = np.where(goes_left, self.nodes["left"][idx], self.nodes["right"][idx])
        return self.base_margin + self.nodes["value"][idx].sum(axis=1)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit an ensemble by Newton boosting on logistic loss. With no training rows, every margin is 0.

    The margin is non-decreasing in features with monotonic constraint 1 and non-increasing in those with -1.
    """
    if not len(labels):
        return Forest(np.empty(0, _NODE), np.empty(0, np.int32), 0)
    base_margin = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    builder = _TreeBuilder(features, constraints, settings)
    margins = np.full(len(labels), base_margin)
    roots = []
    for _ in range(settings.n_trees):
        probabilities = sigmoid(margins)
        roots.append(
            builder.add_tree(
                probabilities - labels, probabilities * (1 - probabilities)
            )
        )
        margins += Forest(
            np.array(builder.nodes, _NODE), np.array(roots[-1:]), settings.depth
        ).margins(features)
    return Forest(
        np.array(builder.nodes, _NODE), np.array(roots), settings.depth, base_margin
    )


class _TreeBuilder:
    """Builds trees from gradient histograms and accumulates their nodes."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: Sequence[int],
        settings: BoostingSettings,
    ):
        self.nodes: list[tuple] = []
        self._directions = np.array(constraints)[:, None]
        self._settings = settings
        # Quantile bin edges cover a feature's dense regions, and evenly spaced edges cover its sparse ones.
        levels = np.linspace(0, 1, settings.n_borders // 2)
        uniform_edges = np.linspace(
            features.min(axis=0), features.max(axis=0), len(levels)
        )
        self._borders = np.sort(
            np.concatenate([np.quantile(features, levels, axis=0), uniform_edges]),
            axis=0,
        ).T
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._borders, features.T)]
        )
        self._shape = (len(self._borders), self._borders.shape[1] + 1)
        self._cells = bins + np.arange(self._shape[0]) * self._shape[1]

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> int:
        stats = np.stack([gradients, hessians, np.ones(len(gradients))])
        return self._grow(self._cells, stats, self._settings.depth, -np.inf, np.inf)

    def _grow(
        self,
        flat_bins: np.ndarray,
        stats: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        """Add a subtree with values bounded by ``low`` and ``high``, and return the index of its root."""
        index = len(self.nodes)
        value, loss = self._best_value(stats.sum(axis=1), low, high)
        self.nodes.append((0, 0.0, index, index, self._settings.learning_rate * value))
        split = self._best_split(flat_bins, stats, loss, low, high) if depth else None
        if split:
            feature, split_bin, midpoint = split
            # On a constrained split, bound both subtrees at the midpoint of their values to preserve monotonicity.
            constraint = self._directions[feature, 0]
            left_bounds = (
                midpoint if constraint < 0 else low,
                midpoint if constraint > 0 else high,
            )
            right_bounds = (
                midpoint if constraint > 0 else low,
                midpoint if constraint < 0 else high,
            )
            goes_left = flat_bins[:, feature] % self._shape[1] <= split_bin
            left = self._grow(
                flat_bins[goes_left], stats[:, goes_left], depth - 1, *left_bounds
            )
            right = self._grow(
                flat_bins[~goes_left], stats[:, ~goes_left], depth - 1, *right_bounds
            )
            self.nodes[index] = (
                feature,
                self._borders[feature, split_bin],
                left,
                right,
                0.0,
            )
        return index

    def _best_value(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf value within the bounds that minimises the second-order loss, and that loss."""
        gradient = sums[0]
        hessian = sums[1] + self._settings.l2
        value = np.clip(-gradient / hessian, low, high)
        return value, value * (gradient + hessian * value / 2)

    def _best_split(
        self,
        flat_bins: np.ndarray,
        stats: np.ndarray,
        parent_loss: float,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        n_features, n_bins = self._shape
        hists = [
            np.bincount(
                flat_bins.ravel(), np.repeat(stat, n_features), n_features * n_bins
            )
            for stat in stats
        ]
        cumulative = np.reshape(hists, (len(stats), n_features, n_bins)).cumsum(axis=2)
        left = cumulative[:, :, :-1]
        right = cumulative[:, :, -1:] - cumulative[:, :, :-1]
        left_value, left_loss = self._best_value(left, low, high)
        right_value, right_loss = self._best_value(right, low, high)
        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._directions * (right_value - left_value) >= 0
        gains = np.where(is_valid, parent_loss - left_loss - right_loss, 0)
        if gains.max() <= 1e-9:
            return None
        feature = int(gains.max(axis=1).argmax())
        tied_bins = np.flatnonzero(gains[feature] == gains.max())
        split_bin = int(tied_bins[len(tied_bins) // 2])
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )
