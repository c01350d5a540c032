"""Study configuration: column roles and matching parameters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# String covariates, in the order of their blocks in the feature vector.
TEXT_COVARIATES = (
    "agegrp",
    "cost_lvl",
    "comor",
    "prev_use",
    "medication_use",
    "conco_vax",
    "race",
    "sex",
    "region",
)
# Counts of inpatient stays and of outpatient or emergency visits.
COUNT_COVARIATES = ("nb_inpat", "nb_outpt_er")
# All twelve covariates, in the prepared cohort's column order. A profile is one combination of their values.
PROFILE = (*TEXT_COVARIATES[:-1], *COUNT_COVARIATES, "index_dt", "region")

DAY_COLUMN = "index_day"
DEFAULT_SEED = 42


@dataclass(frozen=True)
class CohortSpec:
    """Column roles for a table with one row per subject and index time.

    Rows with the same `identity` key are duplicates and are counted once.
    """

    subject: str = "enrolid"
    cohort: tuple[str, ...] = ("aid", "yr")
    index_time: str = "index_dt"
    treatment: str = "vax"
    treated_level: str = "Vaccinated"
    control_level: str = "Unvaccinated"
    score: str = "pscore"
    exact: tuple[str, ...] = ("agegrp", "medication_use")
    categories: tuple[str, ...] = (
        "agegrp",
        "medication_use",
        "sex",
        "race",
        "region",
        "cost_lvl",
        "comor",
        "conco_vax",
        "prev_use",
        *COUNT_COVARIATES,
    )

    @property
    def identity(self) -> tuple[str, ...]:
        return (self.subject, *self.cohort, self.index_time)

    @property
    def covariates(self) -> tuple[str, ...]:
        return (*self.categories, self.index_time)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of an unscored row, in output order."""
        return (*self.identity, self.treatment, *self.categories)

    @property
    def scored_columns(self) -> tuple[str, ...]:
        return (*self.columns, self.score)

    @property
    def matching_columns(self) -> tuple[str, ...]:
        """The minimal set of columns required for matching."""
        return (*self.identity, self.treatment, *self.exact, self.score)

    @property
    def day_key(self) -> tuple[str, ...]:
        return (*self.cohort, DAY_COLUMN)

    @property
    def stratum_key(self) -> tuple[str, ...]:
        """The columns that must match exactly for two subjects to be paired."""
        return (*self.day_key, *self.exact)

    @property
    def day(self) -> Column:
        return F.col(self.index_time).cast("date")

    @property
    def is_treated(self) -> Column:
        return F.col(self.treatment).eqNullSafe(self.treated_level)

    @property
    def is_control(self) -> Column:
        return F.col(self.treatment).eqNullSafe(self.control_level)

    @property
    def has_arm(self) -> Column:
        return self.is_treated | self.is_control

    @property
    def arm(self) -> Column:
        return (
            F.when(self.is_treated, "treated")
            .when(self.is_control, "control")
            .otherwise("other")
        )


@dataclass(frozen=True)
class MatchRule:
    """Parameters for matching treated subjects to controls.

    controls: the maximum number of controls per treated row.
    caliper: the maximum score distance, in pooled standard deviations of the day's scores if
        `scaled`, otherwise in score units.
    order: "random" processes treated rows in an order determined by `seed`; "closest" greedily
        selects the closest remaining pair.
    min_score, max_score: caliper matching uses scores with min_score <= score < max_score.
    fallback_weight: the weight of each control on a day with a single treated row; None splits a
        total weight of 1 among that row's controls, as on other days.
    """

    controls: int = 3
    caliper: float = 0.1
    scaled: bool = True
    order: Literal["random", "closest"] = "random"
    seed: int = DEFAULT_SEED
    min_score: float = 1e-9
    max_score: float = 1.0
    fallback_weight: float | None = 0.33

    def __post_init__(self) -> None:
        if self.controls < 1:
            raise ValueError("a treated row must be allowed at least one control")
        if not 0 <= self.caliper < float("inf"):
            raise ValueError("the caliper must be finite and not negative")
        if self.order not in ("random", "closest"):
            raise ValueError(f"unknown matching order {self.order!r}")

    def keeps(self, score_col: str) -> Column:
        """Check that the score is within the trimming bounds. NaN fails, as Spark orders it above every number."""
        return (F.col(score_col) >= self.min_score) & (
            F.col(score_col) < self.max_score
        )


STUDY_SPEC = CohortSpec()
DEFAULT_MATCH_RULE = MatchRule()
