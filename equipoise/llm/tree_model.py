"""Tree-structured conditional random field (CRF) with exact marginals via sum-product message passing.

Each node has a log potential per state that is linear in its features, and each edge has one per
(parent state, child state) pair. Trees are batched into a single forest and processed level by level.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np

# Stop fitting when the next step's predicted improvement is below this fraction of the loss.
_TOLERANCE = 1e-5
# The variance is small because almost all node marginals are close to 0 or 1 near the optimum.
_TYPICAL_VARIANCE = 0.005


class Trees:
    """A forest with roots at depth 0. `edge_kinds` selects the potentials for the edge to each node's parent."""

    def __init__(
        self, parents: np.ndarray, depths: np.ndarray, edge_kinds: np.ndarray
    ) -> None:
        self.parents = parents
        self.edge_kinds = edge_kinds
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        totals = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node and its ancestors."""
        totals = values.astype(float)
        for level in self.levels:
            totals[level] += totals[self.parents[level]]
        return totals


@dataclass(frozen=True, eq=False)
class TreeModel:
    """CRF log potentials: `weights[feature, state]` and `edges[kind, parent state, child state]`."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(
        self, trees: Trees, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the edge marginals over (parent state, child state) pairs."""
        return self.infer(trees, features)[:2]

    def infer(
        self, trees: Trees, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, edge marginals and log partition function."""
        beliefs = features @ self.weights
        edge_probs = np.zeros((len(beliefs), *self.edges.shape[1:]))
        for level in reversed(trees.levels):
            edge_probs[level], message = _normalise(
                self.edges[trees.edge_kinds[level]] + beliefs[level, None, :]
            )
            np.add.at(beliefs, trees.parents[level], message)
        # The upward pass computed P(child | parent). The downward pass multiplies it by the parent's marginal.
        node_probs = np.zeros_like(beliefs)
        node_probs[trees.roots], log_z = _normalise(beliefs[trees.roots])
        for level in trees.levels:
            edge_probs[level] *= node_probs[trees.parents[level], :, None]
            node_probs[level] = edge_probs[level].sum(axis=1)
        return node_probs, edge_probs, float(log_z.sum())


def fit_tree_model(
    trees: Trees,
    features: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float,
    max_iter: int,
) -> TreeModel:
    """Maximise the L2-regularised log-likelihood of the labels in at most `max_iter` iterations.

    `shape` is (number of edge kinds, number of states).
    """
    n_kinds, n_states = shape
    children = np.flatnonzero(trees.parents >= 0)
    kind_one_hot = np.eye(n_kinds)[trees.edge_kinds].T
    node_targets = np.eye(n_states)[labels]
    edge_targets = np.zeros((len(labels), n_states, n_states))
    edge_targets[children, labels[trees.parents[children]], labels[children]] = 1

    def unpack(params: np.ndarray) -> TreeModel:
        weights, edges = np.split(params, [features.shape[1] * n_states])
        return TreeModel(
            weights.reshape(-1, n_states), edges.reshape(n_kinds, n_states, n_states)
        )

    def compute_sufficient_stats(
        node_probs: np.ndarray, edge_probs: np.ndarray
    ) -> np.ndarray:
        return np.concatenate(
            [features.T @ node_probs, np.tensordot(kind_one_hot, edge_probs, 1)],
            axis=None,
        )

    observed_stats = compute_sufficient_stats(node_targets, edge_targets)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        node_probs, edge_probs, log_z = unpack(params).infer(trees, features)
        nll_gradient = compute_sufficient_stats(node_probs, edge_probs) - observed_stats
        return (
            log_z - params @ observed_stats + l2_penalty * (params @ params) / 2,
            nll_gradient + l2_penalty * params,
        )

    # Features are strongly correlated, so their Gram matrix gives a good initial Hessian approximation.
    gram = np.diag(
        np.append(
            np.zeros(features.shape[1] * n_states),
            kind_one_hot.sum(axis=1).repeat(n_states**2),
        )
    )
    node_slice = slice(features.shape[1] * n_states)
    gram[node_slice, node_slice] = np.kron(features.T @ features, np.eye(n_states))
    return unpack(
        _minimise(
            compute_loss_and_gradient,
            _TYPICAL_VARIANCE * gram + l2_penalty * np.eye(len(gram)),
            max_iter,
        )
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise `objective` with BFGS, using `hessian` as the initial Hessian approximation.

    `objective` must be strictly convex and return its value and gradient.
    """
    params = np.zeros(len(hessian))
    identity = np.eye(len(hessian))
    inv_hessian = np.linalg.pinv(hessian, hermitian=True)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        if -step @ gradient <= _TOLERANCE * (1 + loss):
            break
        step /= max(np.abs(step).max(), 1)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 3
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := step @ gradient_delta) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params


def _normalise(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp along the last axis."""
    # NumPy reductions over a short last axis are slow, so combine the per-state columns elementwise instead.
    max_logits = reduce(np.maximum, np.moveaxis(logits, -1, 0))
    weights = np.exp(logits - max_logits[..., None])
    total = reduce(np.add, np.moveaxis(weights, -1, 0))
    return weights / total[..., None], max_logits + np.log(total)
