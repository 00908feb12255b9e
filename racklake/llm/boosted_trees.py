"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are trained on histograms of a bounded sample and stored as flat node arrays, so a batch of
rows traverses all trees at once, one level per step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from racklake.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Ensemble size and regularisation; ``min_weight`` is the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_weight: float = 1.0
    bins: int = 64


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees. A row goes to the right child if its feature exceeds the threshold.

    A leaf is its own child, so every row can take ``depth`` steps.
    """

    base: float
    depth: int
    roots: np.ndarray
    features: np.ndarray
    limits: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            is_right = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                > self.limits[nodes]
            )
            nodes = self.children[nodes, is_right.view(np.int8)]
        return sigmoid(self.base + self.values[nodes].sum(axis=1))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the trees by minimising logistic loss. With no training rows, the model predicts 0.5.

    Each feature's monotonic constraint is 1 (non-decreasing), -1 (non-increasing) or 0 (none).
    A split on a constrained feature must respect its direction. The midpoint of the two child
    values then bounds all values in both subtrees, so the constraint holds for any input.
    """
    n_rows, n_features = rows.shape
    signs = np.array(monotonic_constraints)[:, None]
    quantiles = np.arange(1, settings.bins) / settings.bins
    bin_edges = np.quantile(
        rows if n_rows else np.zeros((1, n_features)), quantiles, axis=0
    ).T
    binned = np.column_stack(
        [np.searchsorted(*column) for column in zip(bin_edges, rows.T)]
    )
    hist_indices = binned + np.arange(n_features) * settings.bins
    base_log_odds = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    log_odds = np.full(n_rows, base_log_odds)
    nodes = []

    def find_best_split(
        row_ids: np.ndarray, grad_hess: np.ndarray, low: float, high: float
    ):
        """Return (feature, last left bin, midpoint value) for the best valid split, or None."""
        indices = hist_indices[row_ids].ravel()
        hist_size = n_features * settings.bins
        hist = np.array(
            [
                np.bincount(indices, np.repeat(stat, n_features), hist_size)
                for stat in grad_hess
            ]
        )
        hist = hist.reshape(2, n_features, settings.bins).cumsum(axis=2)
        total, left = hist[:, :, -1:], hist[:, :, :-1]
        (_, parent_loss), (left_value, left_loss), (right_value, right_loss) = (
            _bounded_newton_step(*sums, settings.l2, low, high)
            for sums in (total, left, total - left)
        )
        is_valid = np.minimum(left[1], (total - left)[1]) >= settings.min_weight
        is_valid &= signs * (right_value - left_value) >= 0
        gains = np.where(is_valid, parent_loss - left_loss - right_loss, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def grow_tree(
        row_ids: np.ndarray, grad_hess: np.ndarray, depth: int, low: float, high: float
    ) -> int:
        split = depth < settings.depth and find_best_split(
            row_ids, grad_hess, low, high
        )
        if not split:
            value, _ = _bounded_newton_step(
                *grad_hess.sum(axis=1), settings.l2, low, high
            )
            log_odds[row_ids] += settings.learning_rate * value
            nodes.append(
                (0, 0.0, (len(nodes), len(nodes)), settings.learning_rate * value)
            )
            return len(nodes) - 1
        feature, split_bin, midpoint = split
        child_bounds = {
            0: [(low, high), (low, high)],
            1: [(low, midpoint), (midpoint, high)],
            -1: [(midpoint, high), (low, midpoint)],
        }[monotonic_constraints[feature]]
        is_left = binned[row_ids, feature] <= split_bin
        children = [
            grow_tree(row_ids[mask], grad_hess[:, mask], depth + 1, *bounds)
            for mask, bounds in zip((is_left, ~is_left), child_bounds)
        ]
        nodes.append((feature, bin_edges[feature, split_bin], children, 0.0))
        return len(nodes) - 1

    roots = []
    for _ in range(settings.trees):
        probabilities = sigmoid(log_odds)
        grad_hess = np.array(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )
        roots.append(grow_tree(np.arange(n_rows), grad_hess, 0, -np.inf, np.inf))
    return Forest(
        base_log_odds, settings.depth, np.array(roots), *map(np.array, zip(*nodes))
    )


def _bounded_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, l2: float, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step clipped to the bounds, and the estimated change in loss."""
    step = np.clip(-gradient / (hessian + l2), low, high)
    return step, gradient * step + (hessian + l2) * step**2 / 2
