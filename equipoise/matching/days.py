"""Summarise each index day and select its matching method.

Days with two or more treated rows use caliper matching. A single treated row has no variance from
which to scale a caliper, so its day uses fallback matching. Days are classified before trimming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.functions.days import format_day
from equipoise.functions.recode import any_null
from equipoise.plans.joins import Lookup
from equipoise.study import (
    DAY_COLUMN,
    DEFAULT_MATCH_RULE,
    STUDY_SPEC,
    CohortSpec,
    MatchRule,
)


def distinct_subjects(
    rows: DataFrame, columns: Sequence[str], spec: CohortSpec = STUDY_SPEC
) -> DataFrame:
    """Return deduplicated treated and control rows with their day, identifiers and the given columns."""
    required_columns = dict.fromkeys([*spec.identity, spec.treatment, *columns])
    return (
        rows.where(spec.has_arm)
        .select(*required_columns)
        .distinct()
        .withColumn(DAY_COLUMN, spec.day)
    )


def day_counts(subjects: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Count rows per arm and day in the output of `distinct_subjects`. Supports streaming DataFrames."""
    return (
        subjects.where(F.isnotnull(DAY_COLUMN))
        .groupBy(*spec.day_key)
        .agg(*_arm_counts(spec))
    )


def day_summary(
    subjects: DataFrame,
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Compute each day's treated count, plus its score counts, variances and caliper after trimming.

    Rows with a null day form one group per cohort.
    """
    treated_score = F.when(spec.is_treated & rule.keeps(spec.score), F.col(spec.score))
    control_score = F.when(spec.is_control & rule.keeps(spec.score), F.col(spec.score))
    pooled_sd = F.sqrt((F.var_samp(treated_score) + F.var_samp(control_score)) / 2)
    return subjects.groupBy(*spec.day_key).agg(
        F.count_if(spec.is_treated).alias("treated_rows"),
        F.count(treated_score).alias("kept_treated"),
        F.count(control_score).alias("kept_controls"),
        F.var_samp(treated_score).alias("treated_variance"),
        F.var_samp(control_score).alias("control_variance"),
        pooled_sd.alias("pooled_sd"),
        ((pooled_sd if rule.scaled else F.lit(1.0)) * rule.caliper).alias("caliper"),
    )


def stratum_summary(
    subjects: DataFrame,
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Compute the per-stratum statistics needed for matching in one aggregation over the subjects.

    Return one row per stratum key with a non-null day, even if other key columns are null. `size` is
    the row count after trimming, or null if no pair is possible. `earlier_sets` counts the treated
    rows left after trimming in the day's preceding matchable strata. `caliper` and `iteration` are
    day-level values, set only on caliper matching days. `lone_row` holds the subject and score of
    the day's treated row when there is exactly one.
    """
    arm_filters = {
        "treated": spec.is_treated & rule.keeps(spec.score),
        "control": spec.is_control & rule.keeps(spec.score),
    }
    moments = [
        aggregate(F.when(condition, F.col(spec.score))).alias(f"{arm}_{name}")
        for arm, condition in arm_filters.items()
        for name, aggregate in (
            ("kept", F.count),
            ("mean", F.avg),
            ("variance", F.var_pop),
        )
    ]
    # Taking the minimum of each field allows hash aggregation; taking the minimum of a struct would not.
    singleton_fields = (
        F.min(F.when(spec.is_treated, F.col(name))).alias(name)
        for name in (spec.subject, spec.score)
    )
    strata = subjects.where(F.isnotnull(DAY_COLUMN)).groupBy(*spec.stratum_key)
    strata = strata.agg(
        F.count_if(spec.is_treated).alias("own_treated"),
        F.struct(*singleton_fields).alias("lone_row"),
        *moments,
    )

    day_window = Window.partitionBy(*spec.day_key)
    variances = []
    strata = strata.repartition(*spec.cohort).withColumn(
        "treated_rows", F.sum("own_treated").over(day_window)
    )
    for arm in arm_filters:
        row_count = F.col(f"{arm}_kept")
        mean = F.col(f"{arm}_mean")
        day_mean = F.try_divide(
            F.sum(row_count * mean).over(day_window), F.sum(row_count).over(day_window)
        )
        strata = strata.withColumn(f"{arm}_offset", mean - day_mean)
        sum_of_squares = F.sum(
            row_count * (F.col(f"{arm}_variance") + F.col(f"{arm}_offset") ** 2)
        ).over(day_window)
        variances.append(
            F.try_divide(sum_of_squares, F.sum(row_count).over(day_window) - 1)
        )

    is_matchable = ~any_null(spec.stratum_key) & (
        F.least("treated_kept", "control_kept") > 0
    )
    set_count = F.when(is_matchable, F.col("treated_kept")).otherwise(0)
    caliper = (
        F.sqrt((variances[0] + variances[1]) / 2) if rule.scaled else F.lit(1.0)
    ) * rule.caliper
    cohort_window = Window.partitionBy(*spec.cohort, is_caliper_day()).orderBy(
        DAY_COLUMN
    )
    return strata.select(
        *spec.stratum_key,
        F.when(is_matchable, F.col("treated_kept") + F.col("control_kept")).alias(
            "size"
        ),
        (
            F.sum(set_count).over(day_window.orderBy(*spec.stratum_key)) - set_count
        ).alias("earlier_sets"),
        F.when(is_caliper_day(), caliper).alias("caliper"),
        F.when(is_caliper_day(), F.dense_rank().over(cohort_window)).alias("iteration"),
        F.when(
            (F.col("treated_rows") == 1) & (F.col("own_treated") == 1),
            F.col("lone_row"),
        ).alias("lone_row"),
    )


def is_caliper_day() -> Column:
    return F.isnotnull(DAY_COLUMN) & (F.col("treated_rows") >= 2)


def matching_branch() -> Column:
    """Return the name of a day's matching method, based on its `treated_rows`."""
    treated_count = F.col("treated_rows")
    return (
        F.when(treated_count == 0, "no_treated")
        .when(treated_count == 1, "singleton")
        .otherwise("greedy")
    )


def number_caliper_days(days: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Filter to caliper matching days and number them chronologically per cohort in `iteration`."""
    cohort_window = Window.partitionBy(*spec.cohort).orderBy(DAY_COLUMN)
    return days.where(is_caliper_day()).withColumn(
        "iteration", F.row_number().over(cohort_window)
    )


def treated_days(
    rows: DataFrame, spec: CohortSpec = STUDY_SPEC, **aggregates: Column
) -> DataFrame:
    """Return the days with treated rows, with a singleton flag (`alone`) and extra aggregates over those rows.

    Duplicate rows share the same subject and index time, so the flag needs no deduplication shuffle.
    """
    subject, time = spec.subject, spec.index_time
    is_singleton = (F.min(subject) == F.max(subject)) & (F.min(time) == F.max(time))
    return (
        rows.where(spec.is_treated & F.isnotnull(time))
        .groupBy(*spec.cohort, spec.day.alias(DAY_COLUMN))
        .agg(
            is_singleton.alias("alone"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )


def filter_singleton_days(rows: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Keep only the rows on days with exactly one treated row."""
    return _join_singleton_days(rows, spec, "semi")


def exclude_singleton_days(rows: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Drop the rows on days with exactly one treated row. Rows with a null day are kept."""
    return _join_singleton_days(rows, spec, "anti")


def singleton_days(rows: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Return the treated subject and control count for each day with exactly one treated row."""
    subjects = distinct_subjects(filter_singleton_days(rows, spec), [], spec)
    return subjects.groupBy(*spec.day_key).agg(
        F.max(F.when(spec.is_treated, F.col(spec.subject))).alias(
            f"treated_{spec.subject}"
        ),
        F.count_if(spec.is_control).alias("control_rows"),
    )


def list_match_days(rows: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """List each cohort's caliper matching days with their iteration number and total count."""
    treated = distinct_subjects(rows.where(spec.is_treated), [], spec)
    return number_caliper_days(day_counts(treated, spec), spec).select(
        *spec.day_key,
        format_day(F.col(DAY_COLUMN)).alias("day_text"),
        "treated_rows",
        "iteration",
        F.max("iteration").over(Window.partitionBy(*spec.cohort)).alias("day_count"),
    )


def count_days_by_method(rows: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Count each cohort's caliper and fallback matching days, ignoring days with no treated rows."""
    return (
        treated_days(rows, spec)
        .groupBy(*spec.cohort)
        .agg(
            F.count_if(~F.col("alone")).alias("caliper_days"),
            F.count_if("alone").alias("singleton_days"),
        )
    )


def route_subjects(
    rows: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Label each distinct row with its matching method or exclusion reason."""
    rows_with_day = rows.withColumn(DAY_COLUMN, spec.day)
    route = (
        F.when(~spec.has_arm, "no_arm")
        .when(F.isnull(DAY_COLUMN), "no_date")
        .when(F.isnull("alone"), "no_treated")
        .when(F.col("alone"), "singleton")
        .when(rule.keeps(spec.score), "greedy")
        .otherwise("trimmed")
    )
    classified = Lookup(treated_days(rows, spec)).attach(
        rows_with_day, spec.day_key, "left"
    )
    return classified.select(
        *spec.identity, spec.treatment, route.alias("route")
    ).distinct()


def compute_caliper_widths(
    rows: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Compute the caliper for each caliper matching day, with per-arm counts and variances after trimming."""
    days = day_summary(distinct_subjects(rows, [spec.score], spec), spec, rule)
    return days.where(is_caliper_day()).select(
        *spec.day_key,
        F.col("kept_treated").alias("treated_rows"),
        F.col("kept_controls").alias("control_rows"),
        "treated_variance",
        "control_variance",
        "caliper",
    )


def compute_stratum_sizes(
    subjects: DataFrame, spec: CohortSpec = STUDY_SPEC
) -> DataFrame:
    """Count treated and control rows per stratum, excluding rows with a null in the stratum key."""
    valid_subjects = subjects.dropna(subset=list(spec.stratum_key))
    return valid_subjects.groupBy(*spec.stratum_key).agg(*_arm_counts(spec))


def compute_control_shortfall(
    rows: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Compute how many more controls each stratum with treated rows needs for complete matched sets."""
    treated_count = F.col("treated_rows")
    control_count = F.col("control_rows")
    strata = compute_stratum_sizes(distinct_subjects(rows, spec.exact, spec), spec)
    return strata.where(treated_count > 0).select(
        "*",
        F.greatest(treated_count * rule.controls - control_count, F.lit(0)).alias(
            "shortfall"
        ),
        (treated_count * control_count).alias("candidate_pairs"),
    )


def _arm_counts(spec: CohortSpec) -> tuple[Column, Column]:
    return (
        F.count_if(spec.is_treated).alias("treated_rows"),
        F.count_if(spec.is_control).alias("control_rows"),
    )


def _join_singleton_days(rows: DataFrame, spec: CohortSpec, how: str) -> DataFrame:
    singletons = Lookup(treated_days(rows, spec).where("alone"))
    return singletons.attach(
        rows.withColumn(DAY_COLUMN, spec.day), spec.day_key, how
    ).select(*rows.columns)
