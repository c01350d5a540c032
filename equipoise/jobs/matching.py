"""Jobs that build and publish matched cohorts."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.functions.recode import any_of
from equipoise.jobs.propensity import (
    RIDGE_PROPENSITY,
    fit_propensity,
    pack_subjects,
    stage_subjects,
    with_propensity,
)
from equipoise.matching.caliper import CaliperMatch, select_published_columns
from equipoise.matching.days import number_caliper_days
from equipoise.matching.diagnostics import compute_match_agreement
from equipoise.matching.fallback import FALLBACK_ITERATION
from equipoise.models.design import build_propensity_spec
from equipoise.models.reports import fit_summary
from equipoise.plans.staging import run_concurrently, materialize, stage_as_parquet
from equipoise.sources.catalog import resolve_dataframe, replace_table
from equipoise.sources.cohort_folder import CohortFolder, get_cohort_name, select_cohort
from equipoise.sources.datasets import require_cohort_columns
from equipoise.sources.day_table import DayTable
from equipoise.study import DEFAULT_MATCH_RULE, STUDY_SPEC, CohortSpec, MatchRule

log = logging.getLogger(__name__)

# The values of the cohort columns, such as ("RA", 2018). None selects all cohorts.
Cohort = Sequence[object] | None

_COMMITS = 4


def build_matched_cohort(
    spark: SparkSession,
    source: DataFrame | str,
    folder: str,
    cohort: Cohort = None,
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    max_days: int | None = None,
) -> DataFrame:
    """Fit propensity scores, match on them, and return the published matched cohorts.

    Writes the subfolders `fits`, `scored` and `matched` under `folder`, each with one dataset per cohort.
    A single-cohort run replaces only that cohort's datasets, and its source may omit the cohort
    columns. If a cohort's model fails to converge, only its `fits` dataset is written, and
    `ConvergenceError` is raised after the other cohorts are published.
    """
    subjects_df = stage_subjects(
        _select_cohort(resolve_dataframe(spark, source), cohort, spec), spec
    )
    models = fit_propensity(subjects_df, spec)
    is_unconverged = any_of(
        models.is_group_of(fit) for fit in models.fits if not fit.converged
    )
    converged_df = subjects_df.where(~is_unconverged)
    publish = partial(
        _publish, folder=folder, source=converged_df, cohort=cohort, spec=spec
    )
    if cohort is not None and not all(fit.converged for fit in models.fits):
        publish("fits", fit_summary(models))
        models.require_convergence()
    scored_df, _ = run_concurrently(
        spark,
        lambda: publish("scored", with_propensity(converged_df, models, spec)),
        lambda: publish("fits", fit_summary(models)),
    )
    matcher = CaliperMatch(
        scored_df.where(~is_unconverged),
        spec,
        rule,
        spec.categories,
        already_distinct=True,
    )
    matched_df = publish(
        "matched", select_published_columns(matcher.cohort(max_days), spec)
    )
    models.require_convergence()
    return matched_df


def cohort_table(spark: SparkSession, namespace: str, cohort: Sequence[object]) -> str:
    """Return the name of a per-cohort source table. The cohort is encoded only in the table name."""
    return f"{namespace}.cohort_{get_cohort_name(spark, cohort).lower()}"


def store_cohort_tables(
    rows: DataFrame, namespace: str, spec: CohortSpec = STUDY_SPEC
) -> list[tuple]:
    """Write each cohort's rows, without the cohort columns, to its `cohort_table`; return the cohorts."""
    spark = rows.sparkSession
    cohorts = list(map(tuple, rows.select(*spec.cohort).distinct().collect()))

    def write_cohort(cohort: tuple) -> None:
        cohort_df = select_cohort(rows, spec.cohort, cohort)
        replace_table(
            cohort_df.drop(*spec.cohort), cohort_table(spark, namespace, cohort)
        )

    run_concurrently(spark, *(partial(write_cohort, cohort) for cohort in cohorts))
    return cohorts


def match_cohort_table(
    spark: SparkSession,
    namespace: str,
    folder: str,
    cohort: Sequence[object],
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Run `build_matched_cohort` on one `cohort_table` and return a one-row summary of row counts."""
    source = cohort_table(spark, namespace, cohort)
    matched_df = build_matched_cohort(spark, source, folder, cohort, spec, rule)
    scored_df = CohortFolder(spark, f"{folder}/scored", spec.cohort).read(cohort)
    is_fallback = F.col("iteration") == FALLBACK_ITERATION
    dfs_by_metric = {
        "source_rows": spark.table(source),
        "scored_rows": scored_df.where(F.isnotnull(spec.score)),
        "fallback_treated": matched_df.where(is_fallback & spec.is_treated),
        "fallback_controls": matched_df.where(is_fallback & spec.is_control),
        "caliper_treated": matched_df.where(~is_fallback & spec.is_treated),
        "caliper_controls": matched_df.where(~is_fallback & spec.is_control),
    }
    tagged_df = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("kind")) for name, df in dfs_by_metric.items()),
    )
    return tagged_df.agg(
        *(F.lit(value).alias(name) for name, value in zip(spec.cohort, cohort)),
        *(F.count_if(F.col("kind") == name).alias(name) for name in dfs_by_metric),
    )


def match_scored_cohort(
    spark: SparkSession,
    source: DataFrame | str,
    folder: str,
    cohort: Cohort = None,
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    max_days: int | None = None,
) -> DataFrame:
    """Match and publish like `build_matched_cohort`, using precomputed scores."""
    scored_df = _select_cohort(
        resolve_dataframe(spark, source), cohort, spec, scored=True
    )
    matched_df = CaliperMatch(scored_df, spec, rule, spec.categories).cohort(max_days)
    return _publish(
        "matched",
        select_published_columns(matched_df, spec),
        folder,
        scored_df,
        cohort,
        spec,
    )


def match_by_day(
    spark: SparkSession,
    source: DataFrame | str,
    folder: str,
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    max_days: int | None = None,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Write matched sets for all pending caliper days to a `DayTable` and summarize every completed day.

    Each commit batches the next days across all cohorts until it reaches `rows_per_commit` rows, by
    default a quarter of the whole study. An interruption loses at most the commit in progress.
    `max_days` limits the run to the first N caliper days of each cohort.
    """
    scored_df = require_cohort_columns(
        resolve_dataframe(spark, source), spec, scored=True
    )
    matcher = CaliperMatch(scored_df, spec, rule, spec.categories)
    table = DayTable(spark, folder, spec.day_key)
    days_df = number_caliper_days(matcher.all_days(), spec).withColumn(
        "rows", F.expr("kept_treated + kept_controls")
    )
    days_df = materialize(days_df.select(*spec.day_key, "caliper", "iteration", "rows"))
    if rows_per_commit is None:
        rows_per_commit = math.ceil(
            (days_df.agg(F.sum("rows")).first()[0] or 0) / _COMMITS
        )
    pending_df = (
        days_df if max_days is None else days_df.where(F.col("iteration") <= max_days)
    )
    pending_df = materialize(table.unfinished(pending_df))
    commit_ranges = list(_commits(pending_df, rows_per_commit))
    # Create the table on the first run even if there are no days to match.
    for first, last in commit_ranges if commit_ranges or table.exists() else [(0, 0)]:
        batch_days_df = pending_df.where(F.col("iteration").between(first, last)).drop(
            "rows"
        )
        table.replace(matcher.sets(batch_days_df), batch_days_df)
        log.info("days %d to %d are finished", first, last)

    combined_df = table.read().unionByName(table.days(), allowMissingColumns=True)
    return combined_df.groupBy(*spec.day_key, "iteration").agg(
        F.count_if(spec.is_treated).alias("matched_treated"),
        F.count_if(spec.is_control).alias("matched_controls"),
        F.zeroifnull(F.sum("distance")).alias("total_distance"),
    )


def compare_matchings(
    spark: SparkSession, source: DataFrame | str, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Match every cohort on complementary log-log and on ridge logistic scores; report the overlap."""
    subjects_df = stage_subjects(
        require_cohort_columns(resolve_dataframe(spark, source))
    )
    model_specs = {"cloglog": build_propensity_spec(), "ridge": RIDGE_PROPENSITY}
    packed = pack_subjects(subjects_df)
    fits = run_concurrently(
        spark,
        *(
            partial(fit_propensity, subjects_df, STUDY_SPEC, model_spec, packed)
            for model_spec in model_specs.values()
        ),
    )
    scored_df = subjects_df
    for name, models in zip(model_specs, fits):
        scored_df = with_propensity(scored_df, models).withColumnRenamed(
            STUDY_SPEC.score, name
        )
    staged_df = stage_as_parquet(
        scored_df.select(
            *(name for name in STUDY_SPEC.matching_columns if name != STUDY_SPEC.score),
            *model_specs,
        )
    )

    def match_on_score(name: str) -> DataFrame:
        return CaliperMatch(
            staged_df.withColumnRenamed(name, STUDY_SPEC.score),
            rule=rule,
            already_distinct=True,
        ).cohort()

    matched_dfs = run_concurrently(
        spark, *(partial(match_on_score, name) for name in model_specs)
    )
    return compute_match_agreement(
        dict(zip(model_specs, matched_dfs)), subject_rows=staged_df.count()
    )


def _commits(days_df: DataFrame, rows_per_commit: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last iteration of each commit. There is at most one iteration per calendar day."""
    iteration_counts = sorted(days_df.groupBy("iteration").agg(F.sum("rows")).collect())
    batch_start, batch_size = None, 0
    for iteration, row_count in iteration_counts:
        batch_start = batch_start or iteration
        batch_size = batch_size + row_count
        if batch_size >= rows_per_commit or iteration == iteration_counts[-1][0]:
            yield batch_start, iteration
            batch_start, batch_size = None, 0


def _select_cohort(
    rows: DataFrame, cohort: Cohort, spec: CohortSpec, scored: bool = False
) -> DataFrame:
    """Validate the required columns and filter to `cohort`, adding any missing cohort columns as literals."""
    if cohort is None:
        return require_cohort_columns(rows, spec, scored)
    existing_cols = {name.lower() for name in rows.columns}
    missing_cols = {
        name: F.lit(value)
        for name, value in zip(spec.cohort, cohort)
        if name.lower() not in existing_cols
    }
    return select_cohort(
        require_cohort_columns(rows.withColumns(missing_cols), spec, scored),
        spec.cohort,
        cohort,
    )


def _publish(
    name: str,
    rows: DataFrame,
    folder: str,
    source: DataFrame,
    cohort: Cohort,
    spec: CohortSpec,
) -> DataFrame:
    """Overwrite the datasets for the cohorts in this run and read the result back."""
    datasets = CohortFolder(rows.sparkSession, f"{folder}/{name}", spec.cohort)
    if cohort is None:
        datasets.publish_all(rows, source)
    else:
        datasets.publish_one(rows, cohort)
    return datasets.read(cohort, rows.schema)
