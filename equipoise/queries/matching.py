"""Queries for cohort matching: end-to-end jobs, individual steps and diagnostics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from equipoise.jobs import matching as jobs
from equipoise.jobs.deliveries import CurrentMatches
from equipoise.matching import days, diagnostics, fallback, neighbours
from equipoise.matching.caliper import CaliperMatch, select_published_columns
from equipoise.plans.staging import run_concurrently
from equipoise.sources.catalog import replace_table
from equipoise.sources.datasets import read_dataset
from equipoise.sources.workspace import Workspace
from equipoise.study import STUDY_SPEC, MatchRule

_RUN_COUNTS_SCHEMA = """
    aid string, yr int, source_rows bigint, scored_rows bigint,
    fallback_treated bigint, fallback_controls bigint, caliper_treated bigint, caliper_controls bigint
"""


def matched_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: score, match 1:3, weight and publish every study cohort."""
    return jobs.build_matched_cohort(
        spark, _read_study_cohort(spark, data_dir), Workspace(spark).folder
    )


def matched_cohort_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and publish the cohorts that have precomputed scores."""
    return jobs.match_scored_cohort(
        spark, _read_scored_cohort(spark, data_dir), Workspace(spark).folder
    )


def match_cohort_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job independently on one table per cohort and return each run's row counts."""
    workspace = Workspace(spark)
    cohorts = jobs.store_cohort_tables(
        _read_study_cohort(spark, data_dir), workspace.namespace
    )
    match_cohort = partial(
        jobs.match_cohort_table, spark, workspace.namespace, workspace.path("study")
    )
    count_dfs = run_concurrently(
        spark, *(partial(match_cohort, cohort) for cohort in cohorts)
    )
    return (
        reduce(DataFrame.union, count_dfs)
        if count_dfs
        else spark.createDataFrame([], _RUN_COUNTS_SCHEMA)
    )


def match_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run resumable matching and return the outcome for each caliper day."""
    return jobs.match_by_day(
        spark, _read_scored_cohort(spark, data_dir), Workspace(spark).path("matched")
    )


def rematch_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a matched cohort, rematch the days affected by late-arriving data and return the result."""
    scored_df = _read_scored_cohort(spark, data_dir)
    matches = CurrentMatches(spark, Workspace(spark).path("matched"))
    matches.publish(scored_df)
    matches.rematch(scored_df, read_dataset(spark, data_dir, "late_deliveries"))
    return matches.read().select(
        *STUDY_SPEC.identity,
        "vax",
        "pscore",
        "match_weight",
        "treated_enrolid",
        "fallback",
        "rematched",
    )


def singleton_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the singleton days, on which a study cohort has exactly one treated row."""
    singleton_days_df = days.singleton_days(_read_study_cohort(spark, data_dir))
    return replace_table(singleton_days_df, Workspace(spark).table("singleton_days"))


def singleton_day_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct treated and control rows on singleton days, the input to fallback matching."""
    subjects_df = (
        _read_study_cohort(spark, data_dir)
        .where(STUDY_SPEC.has_arm)
        .select(*STUDY_SPEC.columns)
    )
    return days.filter_singleton_days(subjects_df).distinct()


def caliper_day_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct treated rows on non-singleton days, which go to caliper matching."""
    treated_df = (
        _read_study_cohort(spark, data_dir)
        .where(STUDY_SPEC.is_treated & STUDY_SPEC.day.isNotNull())
        .select(*STUDY_SPEC.columns)
    )
    return days.exclude_singleton_days(treated_df).distinct()


def number_match_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each study cohort's days with two or more treated rows, numbered in order."""
    return days.list_match_days(_read_study_cohort(spark, data_dir))


def match_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study cohort's treated days by matching method: caliper or fallback."""
    return days.count_days_by_method(_read_study_cohort(spark, data_dir))


def stratum_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the study cohorts have too few controls for 1:3 matching."""
    return days.compute_control_shortfall(_read_study_cohort(spark, data_dir))


def route_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored row's matching method or exclusion reason."""
    return days.route_subjects(_read_scored_cohort(spark, data_dir))


def caliper_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the caliper width for each caliper day as 0.1 times the pooled standard deviation."""
    return days.compute_caliper_widths(_read_scored_cohort(spark, data_dir))


def singleton_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all eligible controls for each singleton day's treated row, nearest first."""
    return fallback.rank_fallback_candidates(_read_scored_cohort(spark, data_dir))


def singleton_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each singleton day's treated row to its three nearest eligible controls."""
    matched_df = fallback.build_fallback_sets(
        _read_scored_cohort(spark, data_dir), carry=STUDY_SPEC.categories
    )
    return select_published_columns(matched_df).drop("treated_enrolid")


def greedy_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs from greedy matching, processing treated rows in a reproducible random order."""
    return CaliperMatch(_read_scored_cohort(spark, data_dir)).pair_list()


def greedy_match_absolute_caliper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match greedily in random order with an absolute caliper of 0.1, where treated rows compete for limited controls."""
    return CaliperMatch(
        _read_scored_cohort(spark, data_dir), rule=MatchRule(scaled=False)
    ).pair_list()


def closest_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by repeatedly accepting the closest remaining pair, with no random ordering."""
    return CaliperMatch(
        _read_scored_cohort(spark, data_dir), rule=MatchRule(order="closest")
    ).pair_list()


def matched_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis weight of each row in a caliper-matched set, without publishing."""
    matched_df = CaliperMatch(_read_scored_cohort(spark, data_dir)).sets()
    return matched_df.select(
        *STUDY_SPEC.identity, "vax", "pscore", "match_weight", "treated_enrolid"
    )


def nearest_controls_with_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each treated row to its three nearest eligible controls, with replacement."""
    return neighbours.match_nearest_with_replacement(
        _read_scored_cohort(spark, data_dir)
    )


def caliper_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible controls within each treated row's caliper before matching."""
    return neighbours.count_candidates(_read_scored_cohort(spark, data_dir))


def match_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the matching outcomes of each cohort's treated rows."""
    return diagnostics.summarize_attrition(_read_scored_cohort(spark, data_dir))


def matched_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the propensity scores of each arm before and after matching."""
    return diagnostics.summarize_scores(_read_scored_cohort(spark, data_dir))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standardized difference between arms for each category, before and after matching."""
    return diagnostics.compute_covariate_balance(_read_scored_cohort(spark, data_dir))


def control_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each subject is used as a control. Days are matched independently, so reuse is possible."""
    return diagnostics.summarize_control_reuse(_read_scored_cohort(spark, data_dir))


def caliper_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match counts and distances at 0.5x, 1x and 2x the caliper width."""
    return diagnostics.compute_caliper_sensitivity(_read_scored_cohort(spark, data_dir))


def match_agreement_between_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in matched treated rows, controls and pairs between the two model types."""
    return jobs.compare_matchings(spark, _read_study_cohort(spark, data_dir))


def _read_study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "study_cohort")


def _read_scored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "scored_cohort")
