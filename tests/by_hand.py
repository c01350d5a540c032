"""Naive reference implementations of the algorithms, written from their definitions."""

from __future__ import annotations

import hashlib
import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

import numpy as np
import pandas as pd

from equipoise import MatchRule
from equipoise.models.design import ModelSpec

SUBJECT_SCHEMA = (
    "enrolid bigint, aid string, yr int, index_dt timestamp_ntz, vax string,"
    " agegrp string, medication_use string, pscore double"
)


class Subject(NamedTuple):
    enrolid: int
    aid: str
    yr: int
    index_dt: datetime | None
    vax: str | None
    agegrp: str | None
    medication_use: str | None
    pscore: float | None

    @property
    def who(self) -> tuple:
        return self.enrolid, self.index_dt


def subject(
    enrolid: int,
    treated: bool,
    score: float | None,
    day: int = 1,
    stratum: str | None = "A",
    hour: int = 0,
) -> Subject:
    arm = "Vaccinated" if treated else "Unvaccinated"
    return Subject(
        enrolid, "RA", 2021, datetime(2021, 1, day, hour), arm, "60+", stratum, score
    )


def match_with_caliper(rows: Iterable[Subject], rule: MatchRule) -> list[tuple]:
    rows_by_day = defaultdict(list)
    for row in set(rows):
        if row.index_dt is not None:
            rows_by_day[row.aid, row.yr, row.index_dt.date()].append(row)
    matches = []
    for day_rows in rows_by_day.values():
        if len(_split_by_arm(day_rows)[0]) < 2:
            continue
        arms = _split_by_arm(
            row for row in day_rows if row.pscore is not None and 1e-9 <= row.pscore < 1
        )
        caliper = rule.caliper
        if rule.scaled:
            if min(map(len, arms)) < 2:
                continue
            caliper *= math.sqrt(
                sum(statistics.variance(r.pscore for r in arm) for arm in arms) / 2
            )
        candidates = [
            (t, c)
            for t, c in _build_candidate_pairs(*arms)
            if _distance(t, c) <= caliper
        ]
        if rule.order == "random":
            candidates.sort(
                key=lambda pair: (
                    _random_sort_key(pair[0], rule),
                    pair[0].who,
                    _distance(*pair),
                    pair[1].who,
                )
            )
        else:
            candidates.sort(
                key=lambda pair: (_distance(*pair), pair[0].who, pair[1].who)
            )
        matches += _select_matches(candidates, rule.controls, reuse=False)
    return matches


def match_with_replacement(
    rows: Iterable[Subject], max_controls: int = 3
) -> list[tuple]:
    valid_rows = [
        row
        for row in set(rows)
        if row.index_dt and row.pscore is not None and math.isfinite(row.pscore)
    ]
    candidates = sorted(
        _build_candidate_pairs(*_split_by_arm(valid_rows)),
        key=lambda pair: (_distance(*pair), pair[1].who),
    )
    return _select_matches(candidates, max_controls, reuse=True)


def count_kendall_pairs(
    x: Sequence[float], y: Sequence[float]
) -> tuple[int, int, int, int, int]:
    """Count the pairs that are concordant, discordant, tied in x, tied in y and tied in both."""
    first, second = np.triu_indices(len(x), 1)
    dx, dy = (
        np.sign(np.asarray(values)[first] - np.asarray(values)[second])
        for values in (x, y)
    )
    masks = dx * dy > 0, dx * dy < 0, dx == 0, dy == 0, (dx == 0) & (dy == 0)
    return tuple(int(mask.sum()) for mask in masks)


def compute_tau_b(x: Sequence[float], y: Sequence[float]) -> float:
    concordant, discordant, tied_x, tied_y, _ = count_kendall_pairs(x, y)
    n_pairs = len(x) * (len(x) - 1) // 2
    return (concordant - discordant) / math.sqrt(
        (n_pairs - tied_x) * (n_pairs - tied_y)
    )


def compute_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def build_design_matrix(
    df: pd.DataFrame, spec: ModelSpec, learned_on: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Build the design matrix, with columns named 'covariate=category'."""
    columns = {"intercept=None": 1.0} | {
        f"{name}=None": df[name] for name in spec.numeric
    }
    for name in spec.categorical:
        counts = Counter((df if learned_on is None else learned_on)[name].astype(str))
        ranked = sorted(counts, key=lambda category: (-counts[category], category))
        for category in ranked[:-1] if spec.penalty else ranked[1:]:
            columns[f"{name}={category}"] = df[name].astype(str) == category
    return pd.DataFrame(columns, index=df.index).astype(float)


def fit_dense(
    design: np.ndarray, events: np.ndarray, link: str, penalty: float = 0.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a binomial GLM by damped Fisher scoring; return coefficients, probabilities and expected information."""
    ridge = penalty * len(events) * design.var(axis=0, ddof=1)
    coefficients = np.zeros(design.shape[1])
    for _ in range(120):
        eta = design @ coefficients
        if link == "cloglog":
            hazard = np.exp(np.clip(eta, -30, 3.4))
            probability = -np.expm1(-hazard)
            complement = np.exp(-hazard)
            derivative = hazard * complement
        else:
            probability = 1 / (1 + np.exp(-eta))
            complement = 1 / (1 + np.exp(eta))
            derivative = probability * complement
        score_weight = derivative / (probability * complement)
        information = design.T @ (
            design * (derivative * score_weight)[:, None]
        ) + np.diag(ridge)
        score = (
            design.T @ (np.where(events, complement, -probability) * score_weight)
            - ridge * coefficients
        )
        coefficients += 0.6 * np.linalg.lstsq(information, score, rcond=1e-13)[0]
    return coefficients, probability, information


def _split_by_arm(rows: Iterable[Subject]) -> tuple[list[Subject], list[Subject]]:
    rows = list(rows)
    return [r for r in rows if r.vax == "Vaccinated"], [
        r for r in rows if r.vax == "Unvaccinated"
    ]


def _build_candidate_pairs(
    treated: list[Subject], controls: list[Subject]
) -> list[tuple[Subject, Subject]]:
    def stratum_key(row: Subject) -> tuple:
        return row.aid, row.yr, row.index_dt.date(), row.agegrp, row.medication_use

    controls_by_stratum = defaultdict(list)
    for control in controls:
        controls_by_stratum[stratum_key(control)].append(control)
    return [
        (t, c)
        for t in treated
        if None not in stratum_key(t)
        for c in controls_by_stratum[stratum_key(t)]
    ]


def _select_matches(
    candidates: list[tuple[Subject, Subject]], max_controls: int, reuse: bool
) -> list[tuple]:
    match_counts = Counter()
    used_controls = set()
    matches = []
    for t, c in candidates:
        if match_counts[t] < max_controls and (reuse or c not in used_controls):
            match_counts[t] += 1
            used_controls.add(c)
            matches.append(
                (t.aid, t.yr, *t.who, *c.who, match_counts[t], _distance(t, c))
            )
    return matches


def _distance(treated: Subject, control: Subject) -> float:
    return abs(treated.pscore - control.pscore)


def _random_sort_key(treated: Subject, rule: MatchRule) -> str:
    return hashlib.md5(f"{rule.seed}:{treated.enrolid}".encode()).hexdigest()
