"""Model specifications: the columns a model uses and their roles. Roles are never inferred from data types."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from equipoise.functions.days import days_since_epoch
from equipoise.functions.recode import any_null
from equipoise.functions.scores import finite_or_null
from equipoise.study import COUNT_COVARIATES, STUDY_SPEC, TEXT_COVARIATES, CohortSpec

INTERCEPT = "intercept"


@dataclass(frozen=True)
class ModelSpec:
    """A main-effects binomial model with an intercept, fitted separately for each group defined by `by`.

    Without a penalty, it is fitted by maximum likelihood, and each covariate's most frequent
    category is the baseline. With a penalty, the objective is the mean log loss plus
    penalty / 2 * sum((coefficient * its feature's standard deviation)^2), and the least frequent
    category is dropped from the one-hot encoding.

    Dates and timestamps are converted to days since the Unix epoch, fractional unless `whole_days` is set.
    """

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    link: Literal["cloglog", "logit"] = "cloglog"
    penalty: float = 0.0
    by: tuple[str, ...] = ()
    whole_days: bool = False

    def numbers(self, df: DataFrame) -> dict[str, Column]:
        """Return the numeric covariates cast to double, with non-finite values replaced by null."""
        numeric_columns = {}
        for name, field in zip(self.numeric, df.select(*self.numeric).schema):
            column = F.col(name)
            if isinstance(field.dataType, (DateType, TimestampNTZType, TimestampType)):
                column = (
                    F.unix_date(column.cast("date"))
                    if self.whole_days
                    else days_since_epoch(column)
                )
            if isinstance(field.dataType, (DoubleType, FloatType)):
                column = finite_or_null(column)
            numeric_columns[name] = column.cast("double")
        return numeric_columns

    def lacks_covariate(self, df: DataFrame) -> Column:
        return any_null([*self.categorical, *self.numbers(df).values()])


# The two models for the prepared cohort differ in link, penalty and whether counts are categorical or numeric.
CLOGLOG = ModelSpec((*TEXT_COVARIATES, *COUNT_COVARIATES), ("index_dt",))
RIDGE = ModelSpec(
    TEXT_COVARIATES, (*COUNT_COVARIATES, "index_dt"), link="logit", penalty=1.0
)
RIDGE_CLOGLOG = replace(RIDGE, link="cloglog")


def build_propensity_spec(spec: CohortSpec = STUDY_SPEC) -> ModelSpec:
    """Build the spec for one unpenalised complementary log-log model per cohort, linear in the index time."""
    return ModelSpec(spec.categories, (spec.index_time,), by=spec.cohort)
