"""Fallback nearest-neighbour matching for days with one treated row, without trimming or a caliper."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equipoise.functions.recode import any_null
from equipoise.functions.scores import abs_difference, is_finite
from equipoise.matching.days import treated_days
from equipoise.plans.joins import Lookup
from equipoise.plans.ordered import top_n_per_group, with_row_number
from equipoise.study import (
    DAY_COLUMN,
    DEFAULT_MATCH_RULE,
    STUDY_SPEC,
    CohortSpec,
    MatchRule,
)

# Sentinel values that identify fallback sets in a matched cohort.
FALLBACK_SET_ID = 9_999_999_999
FALLBACK_ITERATION = 0


def build_fallback_sets(
    df: DataFrame,
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per singleton treated row, even if unmatched, and one per matched control.

    The schema is the same as `matched_sets`: the matching columns, `carry` and the set metadata.
    """
    columns = list(dict.fromkeys([*spec.matching_columns, *carry]))
    treated_subject = f"treated_{spec.subject}"
    singleton_lookup = _build_singleton_lookup(df, columns, spec)
    treated_df = singleton_lookup.table.select(*columns, DAY_COLUMN, treated_subject)
    return _sets(
        treated_df,
        _find_candidate_controls(df, singleton_lookup, columns, spec),
        spec,
        rule,
    )


def build_fallback_sets_from_strata(
    strata: Lookup, subjects_df: DataFrame, spec: CohortSpec, rule: MatchRule
) -> DataFrame:
    """Like `build_fallback_sets`, but for deduplicated subjects and their summary strata that have a `lone_row`."""
    # A struct join key is null-safe, so treated rows with a null exact-match key are retained.
    stratum_key = F.struct(*spec.stratum_key).alias("_stratum")
    singleton_row = F.col("lone_row")
    treated_columns = singleton_row[spec.subject].alias(
        f"treated_{spec.subject}"
    ), singleton_row[spec.score].alias("_score")
    members_df = (
        strata.select(stratum_key, *treated_columns)
        .attach(subjects_df.select("*", stratum_key), ["_stratum"])
        .drop("_stratum")
    )
    is_eligible = (
        spec.is_control
        & ~any_null(spec.stratum_key)
        & is_finite(spec.score)
        & is_finite("_score")
    )
    candidates_df = members_df.where(is_eligible).withColumn(
        "distance", abs_difference(spec.score, "_score")
    )
    return _sets(
        members_df.where(spec.is_treated).drop("_score"), candidates_df, spec, rule
    )


def rank_fallback_candidates(df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Rank all eligible controls for each singleton treated row by ascending score distance."""
    columns = spec.matching_columns
    candidates_df = _find_candidate_controls(
        df, _build_singleton_lookup(df, columns, spec), columns, spec
    )
    ranked_df = with_row_number(
        candidates_df.drop(spec.treatment, *spec.exact),
        spec.day_key,
        _candidate_sort_keys(spec),
        "candidate_rank",
    )
    id_columns = (spec.subject, spec.index_time)
    return ranked_df.select(
        *spec.cohort,
        *(f"treated_{name}" for name in id_columns),
        *(F.col(name).alias(f"control_{name}") for name in id_columns),
        spec.score,
        F.col(f"treated_{spec.score}").alias(f"{spec.score}_{spec.treatment}"),
        F.col("distance").alias(f"diff_{spec.score}"),
        "candidate_rank",
    )


def _sets(
    treated_df: DataFrame, candidates_df: DataFrame, spec: CohortSpec, rule: MatchRule
) -> DataFrame:
    selected_df = top_n_per_group(
        candidates_df, spec.day_key, _candidate_sort_keys(spec), rule.controls
    )
    if rule.fallback_weight is None:
        weight = 1 / F.count("*").over(Window.partitionBy(*spec.day_key))
    else:
        weight = F.lit(float(rule.fallback_weight))
    members_df = selected_df.select(
        *treated_df.columns, weight.alias("match_weight")
    ).union(treated_df.select("*", F.lit(1.0)))
    return members_df.withColumns(
        {"matched_id": F.lit(FALLBACK_SET_ID), "iteration": F.lit(FALLBACK_ITERATION)}
    )


def _build_singleton_lookup(
    df: DataFrame, columns: Sequence[str], spec: CohortSpec
) -> Lookup:
    """Build a lookup of each singleton day's treated row, with `treated_*` columns to join onto controls."""
    singleton_days_df = treated_days(
        df, spec, row=F.any_value(F.struct(*columns))
    ).where("alone")
    treated_columns = [
        F.col("row")[name].alias(f"treated_{name}") for name in _shared_columns(spec)
    ]
    return Lookup(singleton_days_df.select("row.*", DAY_COLUMN, *treated_columns))


def _find_candidate_controls(
    df: DataFrame, singleton_lookup: Lookup, columns: Sequence[str], spec: CohortSpec
) -> DataFrame:
    """Return the distinct controls in each singleton treated row's stratum where both scores are finite."""
    controls_df = df.where(spec.is_control & is_finite(spec.score)).select(
        *columns, spec.day.alias(DAY_COLUMN)
    )
    treated_columns = [f"treated_{name}" for name in _shared_columns(spec)]
    return (
        singleton_lookup.attach(controls_df, spec.stratum_key, columns=treated_columns)
        .where(is_finite(f"treated_{spec.score}"))
        .distinct()
        .withColumn("distance", abs_difference(spec.score, f"treated_{spec.score}"))
    )


def _shared_columns(spec: CohortSpec) -> tuple[str, ...]:
    return spec.subject, spec.index_time, spec.score


def _candidate_sort_keys(spec: CohortSpec) -> tuple[str, ...]:
    return "distance", spec.subject, spec.index_time
