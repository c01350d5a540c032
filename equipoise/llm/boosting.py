"""Gradient-boosted trees for binary classification, fitted on a bounded sample and stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters that control ensemble size and regularization."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    penalty: float = 1.0
    least_gain: float = 0.1
    bins: int = 64


@dataclass(frozen=True, eq=False)
class Forest:
    """Tree ensemble stored as node arrays. A row goes left if `feature` <= `threshold`; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. Traversal is vectorized over rows and trees, one level at a time."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.bias + self.value[nodes].sum(axis=1)

    def as_sql(self, feature_exprs: Sequence[str]) -> str:
        """Build a Spark SQL expression that computes the log odds from the given feature expressions."""

        def node_to_sql(node: int) -> str:
            if self.left[node] == node:
                return f"{float(self.value[node])!r}D"
            condition = f"{feature_exprs[self.feature[node]]} <= {float(self.threshold[node])!r}D"
            return f"if({condition}, {node_to_sql(self.left[node])}, {node_to_sql(self.right[node])})"

        return " + ".join([f"{self.bias!r}D", *map(node_to_sql, self.roots)])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int] | None = None,
    rule: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a tree ensemble by minimizing the log loss with Newton boosting.

    `directions` sets per-feature monotonic constraints on the score: 1 for non-decreasing and
    -1 for non-increasing. With no training rows, every score is 0.5.
    """
    builder = _TreeBuilder(
        features,
        np.zeros(features.shape[1]) if directions is None else np.array(directions),
        rule,
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, roots = np.full(len(labels), bias), []
    for _ in range(rule.trees):
        probs = sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(probs - labels, probs * (1 - probs))
    return Forest(
        *map(np.array, zip(*builder.nodes)), np.array(roots), rule.depth, bias
    )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    identity_coef = np.array([1.0, 0.0])
    # Weak L2 regularization towards the identity mapping keeps the fit well-defined on small samples.
    # Using an upper bound on the Hessian ensures that steps never overshoot.
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    coef = identity_coef
    for _ in range(500):
        coef = coef - inv_hessian_bound @ (
            design.T @ (sigmoid(design @ coef) - targets) + coef - identity_coef
        )
    return float(coef[0]), float(coef[1])


class _TreeBuilder:
    def __init__(
        self, features: np.ndarray, directions: np.ndarray, rule: BoostingParams
    ) -> None:
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._directions = directions[:, None]
        self._rule = rule
        self._cuts = [_cuts(column, rule.bins) for column in features.T]
        self._bins = np.stack(
            [
                np.searchsorted(cuts, column)
                for cuts, column in zip(self._cuts, features.T)
            ]
        )

    def add_tree(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Fit one tree, append its nodes and return its prediction for each row."""
        predictions = np.zeros(len(gradient))
        rule = self._rule

        def build_subtree(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            node = len(self.nodes)
            value = (
                rule.learning_rate
                * self._leaf(gradient[rows].sum(), hessian[rows].sum(), low, high)[0]
            )
            self.nodes.append((0, 0.0, node, node, value))
            split = (
                self._best_split(rows, gradient[rows], hessian[rows], low, high)
                if depth < rule.depth
                else None
            )
            if split is None:
                predictions[rows] = value
                return node
            feature, split_bin, mid = split
            # Enforce monotonicity by bounding the leaves of each subtree at the midpoint of the child values.
            child_bounds = {
                0: [(low, high)] * 2,
                1: [(low, mid), (mid, high)],
                -1: [(mid, high), (low, mid)],
            }
            left_bounds, right_bounds = child_bounds[int(self._directions[feature, 0])]
            goes_left = self._bins[feature, rows] <= split_bin
            left = build_subtree(rows[goes_left], depth + 1, *left_bounds)
            right = build_subtree(rows[~goes_left], depth + 1, *right_bounds)
            self.nodes[node] = (
                feature,
                self._cuts[feature][split_bin],
                left,
                right,
                0.0,
            )
            return node

        build_subtree(np.arange(len(gradient)), 0, -np.inf, np.inf)
        return predictions

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, ...]:
        """Return the optimal leaf value in `[low, high]` and its loss reduction, given gradient and Hessian sums."""
        hessian = hessian + self._rule.penalty
        value = np.clip(-gradient / hessian, low, high)
        return value, -value * (gradient + value * hessian / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        bins = self._bins[:, rows]
        left_gradient, left_hessian = (
            np.cumsum(
                [np.bincount(column, weights, self._rule.bins) for column in bins],
                axis=1,
            )
            for weights in (gradient, hessian)
        )
        left_value, left_gain = self._leaf(left_gradient, left_hessian, low, high)
        right_value, right_gain = self._leaf(
            gradient.sum() - left_gradient, hessian.sum() - left_hessian, low, high
        )
        gain = (
            left_gain
            + right_gain
            - self._leaf(gradient.sum(), hessian.sum(), low, high)[1]
        )
        has_threshold = (
            np.arange(self._rule.bins)
            < np.array([len(cuts) for cuts in self._cuts])[:, None]
        )
        gain[~has_threshold | (self._directions * (right_value - left_value) < 0)] = (
            -np.inf
        )
        feature, split_bin = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[feature, split_bin] <= self._rule.least_gain:
            return None
        return (
            int(feature),
            int(split_bin),
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )


def _cuts(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return fewer than `max_bins` split thresholds, each the midpoint of two adjacent distinct values."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(column) / max_bins
    )
    return midpoints[np.unique(np.minimum(quantile_indices, len(midpoints) - 1))]
