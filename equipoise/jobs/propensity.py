"""Propensity scores for the study cohorts, with one treatment model per cohort."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from equipoise.functions.recode import any_null
from equipoise.models.binomial import FittedModels, fit_models, pack_rows, repack_blocks
from equipoise.models.design import RIDGE, ModelSpec, build_propensity_spec
from equipoise.models.reports import fit_summary
from equipoise.plans.partitions import deduplicate_rows
from equipoise.plans.staging import materialize, stage_as_parquet
from equipoise.sources.catalog import replace_table
from equipoise.study import COUNT_COVARIATES, STUDY_SPEC, CohortSpec

RIDGE_PROPENSITY = replace(RIDGE, by=STUDY_SPEC.cohort)


def deduplicate_subjects(df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Select the columns a propensity model needs and drop duplicate rows."""
    return deduplicate_rows(
        df.select(*spec.columns), by=[spec.subject, spec.index_time]
    )


def stage_subjects(df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Stage the deduplicated rows as Parquet so they can be reused for fitting and scoring."""
    return stage_as_parquet(deduplicate_subjects(df, spec))


def fit_propensity(
    subjects: DataFrame,
    spec: CohortSpec = STUDY_SPEC,
    model: ModelSpec | None = None,
    packed: DataFrame | None = None,
    **tests: bool,
) -> FittedModels:
    """Fit propensity models on deduplicated rows, forwarding `tests` to `fit_models`.

    Pass the output of `pack_subjects` as `packed` to reuse it across models with the same covariates.
    """
    model = model or build_propensity_spec(spec)
    blocks = None if packed is None else repack_blocks(packed, model)
    return fit_models(subjects, model, _treated(spec), blocks=blocks, **tests)


def pack_subjects(subjects: DataFrame) -> DataFrame | None:
    """Pack and materialize subjects for both model types, or return None if any count covariate has a non-integer type."""
    if not all(
        isinstance(field.dataType, IntegralType)
        for field in subjects.select(*COUNT_COVARIATES).schema
    ):
        return None
    return materialize(
        pack_rows(subjects, build_propensity_spec(), _treated(STUDY_SPEC))
    )


def with_propensity(
    subjects: DataFrame, models: FittedModels, spec: CohortSpec = STUDY_SPEC
) -> DataFrame:
    """Add the propensity score, which is null if the arm or a covariate is missing or there is no converged fit."""
    scored_df = models.transform(subjects, spec.score)
    return scored_df.withColumn(spec.score, F.when(spec.has_arm, F.col(spec.score)))


def score_cohorts(
    df: DataFrame, report_table: str, spec: CohortSpec = STUDY_SPEC
) -> DataFrame:
    """Deduplicate and score the rows, overwriting `report_table` with per-cohort fit and convergence statistics."""
    subjects = stage_subjects(df, spec)
    models = fit_propensity(subjects, spec)
    replace_table(fit_summary(models), report_table)
    return with_propensity(subjects, models, spec)


def fit_statistics(df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Return fit and convergence statistics for each cohort with usable rows in both arms."""
    df = df.select(*spec.columns)
    models = fit_propensity(deduplicate_subjects(df, spec), spec)
    summary_df = fit_summary(models).where("0 < event_rows AND event_rows < rows_used")
    excluded_df = deduplicate_rows(
        df.where(~spec.has_arm | any_null(spec.covariates)).select(*spec.identity)
    )
    return summary_df.join(
        excluded_df.groupBy(*spec.cohort).count(), list(spec.cohort), "left"
    ).select(
        *spec.cohort,
        "rows_used",
        F.col("event_rows").alias("treated_rows"),
        F.zeroifnull("count").alias("rows_left_out"),
        *(
            "parameter_count",
            "null_deviance",
            "deviance",
            "aic",
            "iterations",
            "converged",
        ),
    )


def _treated(spec: CohortSpec) -> Column:
    return F.when(spec.has_arm, spec.is_treated)
