"""Newton's method for a single model: its coefficients and their update on each pass over the data."""

from __future__ import annotations

import math
from collections.abc import Generator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Row

from equipoise.models.curvature import Hessian, HessianInverse, assign_term_columns
from equipoise.models.design import INTERCEPT, ModelSpec
from equipoise.models.likelihood import LikelihoodSums, Term, TrialPoint

# The fit has converged when a full step is predicted to reduce the log loss by less than this.
_TOLERANCE = 1e-8
_STRICT_TOLERANCE = 1e-45
_ROUNDING_TOLERANCE = 1e-11
_SAFE_STEP_SIZE = 0.1
# A fit has stalled after this many consecutive steps without improvement.
_MAX_STALLED_STEPS = 200
# Conjugate gradients stop once the squared residual falls to this fraction of its initial value.
_RESIDUAL_TOLERANCE = 1e-8

Result = TypeVar("Result")
# A generator that yields a trial point for each data pass it needs and receives the aggregated sums.
Passes = Generator[TrialPoint, LikelihoodSums, Result]


class ChiSquare(NamedTuple):
    statistic: float
    degrees: int


class NewtonFit:
    """Newton's method for one group, driven by likelihood sums that Spark aggregates over its rows.

    A category whose rows all share one response is separated and has an infinite coefficient. Those
    rows are excluded from the fit and get that response as their probability, which can separate
    further categories. `limit_rounds` holds the round in which a term was found to be separated, or
    0, and `limit_events` holds its response. If a row has several such terms, the earliest takes
    precedence.

    `num_unlisted` is the number of categories that were excluded before the terms were collected.
    """

    def __init__(
        self, spec: ModelSpec, key: tuple, terms: Sequence[Row], num_unlisted: int = 0
    ) -> None:
        self.spec, self.key = spec, key
        covariate_index = {
            name: index
            for index, name in enumerate([INTERCEPT, *spec.numeric, *spec.categorical])
        }
        terms = sorted(
            terms,
            key=lambda term: (covariate_index[term.covariate], term.category or ""),
        )
        self.terms: list[Term] = [(term.covariate, term.category) for term in terms]
        self.rows = terms[0].rows
        self.events = terms[0].events
        self.term_rows = np.array([term.rows for term in terms], dtype=float)
        self.parameter_count = len(terms) + num_unlisted - len(spec.categorical)
        self.limit_rounds = np.zeros(len(terms), dtype=int)
        self.limit_events = np.zeros(len(terms), dtype=bool)
        self.iterations = 0
        self.converged = False
        self.deviance = math.nan
        self.variances = np.full(len(terms), math.nan)
        self.effect_walds: dict[str, float] = {}
        self.global_tests: dict[str, ChiSquare] = {}

        self._places = covariate_index
        self._covariate_of = np.array(
            [covariate_index[term.covariate] for term in terms]
        )
        self._dense = 1 + len(spec.numeric)
        numeric_terms = terms[1 : self._dense]
        self._centres = np.array([0.0, *(term.centre for term in numeric_terms)])
        self._off_centre = np.array(
            [term.total / self.rows - term.centre for term in numeric_terms]
        )
        self._leverage = np.zeros(len(numeric_terms))
        self._coefficients, self._squares = self._null_coefficients(), self.term_rows
        self._set_aside(self.term_rows, np.array([term.events for term in terms]))

    def search(self) -> Passes[None]:
        """Exclude separated rows and take Newton steps until the fit converges or stalls."""
        step = np.zeros(len(self.terms))
        best_objective = math.inf
        stalled_steps = 0
        while not self.converged and stalled_steps < _MAX_STALLED_STEPS:
            # The first step uses the expected information (Fisher scoring), which is more stable.
            trial = self._trial(expected=self.iterations == 0)
            sums = yield trial
            self._squares = sums.squares.copy()
            if not np.isfinite(sums.squares).all():
                return
            if self._set_aside(sums.squares, sums.events):
                continue
            l2_weights = self.spec.penalty * self.rows * self.feature_sds**2
            objective = sums.loss[0] + l2_weights @ self._coefficients**2 / 2
            self.iterations += 1
            stalled_steps = (
                0
                if objective < best_objective * (1 - _ROUNDING_TOLERANCE)
                else stalled_steps + 1
            )
            if not objective <= best_objective * (1 + _ROUNDING_TOLERANCE):
                step /= 2
                self._coefficients = self._coefficients - step
                continue

            gradient = sums.gradient + l2_weights * self._coefficients
            best_objective = objective
            step = yield from _solve_hessian_system(
                self._curvature(trial, sums, l2_weights), self.is_fitted, -gradient
            )
            self.converged = bool(-gradient @ step / 2 < self._tolerance(sums))
            # No pass validates the final step, so apply it only if every row's linear predictor changes little.
            if not self.converged or self._reach(step) < _SAFE_STEP_SIZE:
                self._coefficients = self._coefficients + step
            self.deviance = min(2 * float(sums.loss[0]), self.null_deviance)

    def test_terms(self) -> Passes[None]:
        """Compute `variances` and `effect_walds` from the expected information.

        The variances stay NaN if several covariates have high cardinality, as each variance would
        need additional passes.
        """
        trial = self._trial(expected=True)
        free_mask = self.is_fitted
        information = self._curvature(trial, (yield trial))
        if information.is_whole:
            inverse = HessianInverse(information, free_mask)
            intercept_contrast = np.zeros(len(self.terms))
            intercept_contrast[: self._dense] = [1, *-self._centres[1:]]
            self.variances = inverse.diagonal()
            self.variances[0] = intercept_contrast @ inverse.times(intercept_contrast)
        for name in (*self.spec.numeric, *self.spec.categorical):
            self.effect_walds[name] = yield from self._wald(
                information, self._covariate_of == self._places[name]
            )

    def test_whole_model(self) -> Passes[None]:
        """Compute `global_tests`, whose degrees of freedom are the rank of the design matrix minus one.

        The Wald test covers only the terms that were not excluded by separation. Collinearity between
        high-cardinality covariates is not detected.
        """
        trial = self._trial(expected=True)
        slope_mask = self._covariate_of > 0
        information = self._curvature(trial, (yield trial))
        wald = yield from self._wald(information, slope_mask)

        full_trial = self._trial(
            expected=True, set_aside=np.zeros(len(self.terms), dtype=bool)
        )
        trial = full_trial._replace(coefficients=self._null_coefficients())
        free_mask = ~self._baselines(self.term_rows)
        sums = yield trial
        null_hessian = self._curvature(trial, sums)
        score = float(
            sums.gradient
            @ (yield from _solve_hessian_system(null_hessian, free_mask, sums.gradient))
        )
        dof = HessianInverse(null_hessian, free_mask).rank - 1
        self.global_tests = {
            "likelihood_ratio": ChiSquare(self.null_deviance - self.deviance, dof),
            "score": ChiSquare(score if 0 < self.events < self.rows else 0.0, dof),
            "wald": ChiSquare(
                wald, max(HessianInverse(information, self.is_fitted).rank - 1, 0)
            ),
        }

    @property
    def estimates(self) -> np.ndarray:
        """The coefficients on the unscaled, uncentred features; 0 for a separated term."""
        estimates = np.where(self.is_separated, 0.0, self._coefficients)
        estimates[0] -= self._centres[1:] @ estimates[1 : self._dense]
        return estimates

    @property
    def is_separated(self) -> np.ndarray:
        """Mask of the terms that have no rows left after separated rows are excluded."""
        separated = self._squares == 0
        separated[: self._dense] = separated[0]
        return separated

    @property
    def is_baseline(self) -> np.ndarray:
        """Mask of each covariate's baseline category, whose coefficient is fixed at zero."""
        return (
            self._baselines(self.term_rows, end=-1)
            if self.spec.penalty
            else self._baselines(self._squares)
        )

    @property
    def is_fitted(self) -> np.ndarray:
        return ~self.is_separated & ~self.is_baseline

    @property
    def feature_sds(self) -> np.ndarray:
        """The sample standard deviation of each feature; 0 for the intercept."""
        sum_squares = self.term_rows * (1 - self.term_rows / self.rows)
        sum_squares[1 : self._dense] = np.maximum(
            self._squares[1 : self._dense] - self.rows * self._off_centre**2, 0
        )
        return np.sqrt(sum_squares / max(self.rows - 1, 1))

    @property
    def rows_set_aside(self) -> int:
        return self.rows - int(self._squares[0])

    @property
    def null_deviance(self) -> float:
        counts = (self.events, self.rows - self.events)
        return sum(2 * count * math.log(self.rows / count) for count in counts if count)

    def positions_of(
        self, covariate: str, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a covariate's term positions by descending row count, breaking ties in byte order."""
        positions = np.flatnonzero(self._covariate_of == self._places[covariate])
        return positions[
            np.argsort(
                -(self.term_rows if counts is None else counts)[positions],
                kind="stable",
            )
        ]

    def _baselines(self, counts: np.ndarray, end: int = 0) -> np.ndarray:
        baseline_mask = np.zeros(len(self.terms), dtype=bool)
        for covariate in self.spec.categorical:
            if len(positions := self.positions_of(covariate, counts)):
                baseline_mask[positions[end]] = True
        return baseline_mask & (counts > 0)

    def _null_coefficients(self) -> np.ndarray:
        coefficients = np.zeros(len(self.terms))
        rate = self.events / self.rows
        if 0 < rate < 1:
            coefficients[0] = math.log(
                rate / (1 - rate) if self.spec.link == "logit" else -math.log1p(-rate)
            )
        return coefficients

    def _trial(self, expected: bool, set_aside: np.ndarray | None = None) -> TrialPoint:
        set_aside = self.limit_rounds > 0 if set_aside is None else set_aside
        category_positions = [
            block[~set_aside[block]]
            for block in map(self.positions_of, self.spec.categorical)
        ]
        columns, core = assign_term_columns(
            self._dense, category_positions, len(self.terms)
        )
        return TrialPoint(
            positions={term: position for position, term in enumerate(self.terms)},
            coefficients=self._coefficients,
            set_aside=set_aside,
            centres=self._centres,
            link=self.spec.link,
            expected=expected,
            columns=columns,
            core=core,
            width=self._dense + sum(map(len, category_positions)),
        )

    def _curvature(
        self,
        trial: TrialPoint,
        sums: LikelihoodSums,
        l2_weights: np.ndarray | None = None,
    ) -> Hessian:
        return Hessian(
            trial,
            sums,
            np.zeros(len(self.terms)) if l2_weights is None else l2_weights,
            self._covariate_of,
        )

    def _wald(self, information: Hessian, tested_mask: np.ndarray) -> Passes[float]:
        """Compute the Wald statistic for the tested coefficients being zero, with all others unconstrained."""
        free_mask = self.is_fitted
        estimates = self._coefficients * (tested_mask & free_mask)
        hessian_product = yield from _hessian_vector_product(information, estimates)
        nuisance_adjustment = yield from _solve_hessian_system(
            information, free_mask & ~tested_mask, hessian_product
        )
        return max(float(hessian_product @ (estimates - nuisance_adjustment)), 0.0)

    def _reach(self, step: np.ndarray) -> float:
        """Return an upper bound on how much the step changes any row's linear predictor."""
        max_steps = [
            np.abs(step[self.positions_of(name)]).max(initial=0)
            for name in self.spec.categorical
        ]
        return float(
            np.abs(step[: self._dense]) @ [1, *np.sqrt(self._squares[1 : self._dense])]
            + sum(max_steps)
        )

    def _tolerance(self, sums: LikelihoodSums) -> float:
        """Use the strict tolerance while any numeric covariate's relative curvature is still shrinking.

        A single outlier can dominate a slope until its row is fitted almost perfectly. Only then do the
        other rows influence it, so small improvements up to that point don't imply convergence.
        """
        curvature = sums.diagonal[: self._dense]
        previous_leverage, self._leverage = self._leverage, curvature[1:] / (
            curvature[0] or 1
        )
        return (
            _STRICT_TOLERANCE
            if np.any(self._leverage < 0.9 * previous_leverage)
            else _TOLERANCE
        )

    def _set_aside(self, counts: np.ndarray, event_counts: np.ndarray) -> bool:
        """Mark single-response terms as separated in a new round, and return whether there were any.

        In a penalized fit, only the intercept can be marked.
        """
        single_response = (counts > 0) & (
            (event_counts == 0) | (event_counts == counts)
        )
        single_response[1 : None if self.spec.penalty else self._dense] = False
        self.limit_rounds[single_response] = self.limit_rounds.max() + 1
        self.limit_events[single_response] = event_counts[single_response] > 0
        return bool(single_response.any())


def _hessian_vector_product(hessian: Hessian, vector: np.ndarray) -> Passes[np.ndarray]:
    if hessian.is_whole:
        return hessian.times(vector)
    sums = yield hessian.trial._replace(direction=vector, core=0, width=0)
    return sums.gradient + hessian.stiffness * vector


def _solve_hessian_system(
    hessian: Hessian, free_mask: np.ndarray, rhs: np.ndarray
) -> Passes[np.ndarray]:
    """Solve `hessian @ x = rhs` over the free terms, directly or by preconditioned conjugate gradients."""
    inverse = HessianInverse(hessian, free_mask)
    direction = inverse.times(rhs)
    if hessian.is_whole:
        return direction
    solution = np.zeros(len(rhs))
    residual = rhs
    sq_norm = rhs @ direction
    threshold = _RESIDUAL_TOLERANCE * sq_norm
    # Conjugate gradients need at most one iteration per unknown, and typically about a dozen.
    for _ in range(inverse.rank):
        if sq_norm <= threshold:
            break
        hessian_product = yield from _hessian_vector_product(hessian, direction)
        if direction @ hessian_product <= 0:
            break
        step_size = sq_norm / (direction @ hessian_product)
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned = inverse.times(residual)
        direction = preconditioned + residual @ preconditioned / sq_norm * direction
        sq_norm = residual @ preconditioned
    return solution
