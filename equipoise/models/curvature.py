"""The Hessian of a model's loss, stored so that memory grows only linearly with a high-cardinality covariate.

Full rows are stored only for a small *core* block of terms. For the remaining *tail* block, only the
diagonal is stored. Each data row has one category per covariate, so this is exact as long as all tail
terms belong to one covariate. Otherwise it gives an upper bound on the Hessian, which is used as a
conjugate gradient preconditioner.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from equipoise.models.likelihood import LikelihoodSums, TrialPoint

# With at most this many active terms, the core block holds all of them.
_LARGEST_CORE = 512
# Memory budget for the core rows, in doubles.
_CORE_DOUBLES = 1 << 22
# Directions with an eigenvalue below this fraction of the largest are treated as collinear and not updated.
_COLLINEARITY_TOLERANCE = 1e-12


def assign_term_columns(
    num_dense: int, covariates: Sequence[np.ndarray], terms: int
) -> tuple[np.ndarray, int]:
    """Return each term's column index and the core block size, given each covariate's active categories.

    Numeric terms and low-cardinality covariates come first. Inactive terms share one trailing column.
    """
    covariates = sorted(covariates, key=len)
    order = np.concatenate([np.arange(num_dense), *covariates])
    columns = np.full(terms, len(order))
    columns[order] = np.arange(len(order))
    if len(order) <= max(_LARGEST_CORE, num_dense):
        return columns, len(order)
    return columns, max(
        min(
            len(order) - len(covariates[-1]), _LARGEST_CORE, _CORE_DOUBLES // len(order)
        ),
        num_dense,
    )


class Hessian:
    """The Hessian at a trial point, with `penalty_diag` added to its diagonal. Vectors have one entry per term."""

    def __init__(
        self,
        trial: TrialPoint,
        sums: LikelihoodSums,
        penalty_diag: np.ndarray,
        covariate_ids: np.ndarray,
    ) -> None:
        self.trial = trial
        self.stiffness = penalty_diag
        self.diagonal = sums.diagonal + penalty_diag
        self.core, self.tail = np.split(
            np.argsort(trial.columns)[: trial.width], [trial.core]
        )
        core_half, self.border = np.split(
            sums.crossed[: trial.core, : trial.width], [trial.core], axis=1
        )
        self.square = core_half + core_half.T + np.diag(self.diagonal[self.core])
        self.tail_covariates = len(np.unique(covariate_ids[self.tail]))
        self.is_whole = self.tail_covariates <= 1

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product. Only valid when `is_whole` is true."""
        product = self.diagonal * vector
        product[self.core] = (
            self.square @ vector[self.core] + self.border @ vector[self.tail]
        )
        product[self.tail] += vector[self.core] @ self.border
        return product


class HessianInverse:
    """A generalised inverse of a Hessian restricted to the free terms, computed via the core's Schur complement."""

    def __init__(self, hessian: Hessian, free_mask: np.ndarray) -> None:
        core_mask = free_mask[hessian.core]
        tail_mask = free_mask[hessian.tail]
        self._core = hessian.core[core_mask]
        self._tail = hessian.tail[tail_mask]
        self._terms = len(free_mask)
        self._of_tail = _safe_reciprocal(
            hessian.tail_covariates * hessian.diagonal[self._tail]
        )
        border = hessian.border[np.ix_(core_mask, tail_mask)]
        self._coupling = border * self._of_tail
        schur_complement = (
            hessian.square[np.ix_(core_mask, core_mask)] - self._coupling @ border.T
        )
        # Normalise by the Hessian diagonal so that collinearity detection is independent of feature scale.
        scale = _safe_reciprocal(np.sqrt(hessian.diagonal[self._core]))
        eigenvalues, eigenvectors = np.linalg.eigh(
            schur_complement * scale[:, None] * scale
        )
        above_tolerance = eigenvalues > _COLLINEARITY_TOLERANCE * eigenvalues.max(
            initial=1
        )
        eigenvectors = eigenvectors[:, above_tolerance] * scale[:, None]
        self._of_core = eigenvectors / eigenvalues[above_tolerance] @ eigenvectors.T
        self.rank = int(above_tolerance.sum() + np.count_nonzero(self._of_tail))

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self._terms)
        product[self._core] = self._of_core @ (
            vector[self._core] - self._coupling @ vector[self._tail]
        )
        product[self._tail] = (
            self._of_tail * vector[self._tail] - product[self._core] @ self._coupling
        )
        return product

    def diagonal(self) -> np.ndarray:
        diagonal = np.zeros(self._terms)
        diagonal[self._core] = np.diag(self._of_core)
        diagonal[self._tail] = self._of_tail + (
            self._of_core @ self._coupling * self._coupling
        ).sum(axis=0)
        return diagonal


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros_like(values), where=values > 0)
