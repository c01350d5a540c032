"""Matching diagnostics: attrition, covariate balance and sensitivity analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.matching.caliper import CaliperMatch
from equipoise.matching.days import is_caliper_day
from equipoise.operators.categories import explode_categories
from equipoise.plans.partitions import choose_partition_count
from equipoise.study import (
    DAY_COLUMN,
    DEFAULT_MATCH_RULE,
    STUDY_SPEC,
    CohortSpec,
    MatchRule,
)

_SET_SIZE_NAMES = {1: "one_control", 2: "two_controls", 3: "three_controls"}


def summarize_attrition(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Count each cohort's treated rows by exclusion reason or number of matched controls."""
    match = CaliperMatch(df, spec, rule)
    treated_count = F.col("treated_rows")
    kept_count = F.col("kept_treated")
    days_df = match.all_days().where(treated_count > 0)
    exclusions = {
        "no_date": F.when(F.isnull(DAY_COLUMN), treated_count),
        "alone_on_day": F.when(
            F.isnotnull(DAY_COLUMN) & (treated_count == 1), treated_count
        ),
        "trimmed": F.when(is_caliper_day(), treated_count - kept_count),
        "no_caliper": F.when(is_caliper_day() & F.isnull("caliper"), kept_count),
        "no_control": F.when(is_caliper_day() & F.isnotnull("caliper"), kept_count),
    }
    # All eligible treated rows start in no_control; each matched set moves one to its set-size bucket.
    set_size_indicators = {
        _SET_SIZE_NAMES.get(size, f"controls_{size}"): F.when(
            F.col("set_size") == size, 1
        )
        for size in range(1, rule.controls + 1)
    }
    sets_df = (
        match.pairs()
        .where("pick_no = 1")
        .withColumns({"no_control": F.lit(-1), **set_size_indicators})
    )
    combined_df = days_df.withColumns(exclusions).unionByName(
        sets_df, allowMissingColumns=True
    )
    count_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("treated_rows", *exclusions, *set_size_indicators)
    ]
    return combined_df.groupBy(*spec.cohort).agg(*count_exprs)


def summarize_scores(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Compute score statistics per cohort and arm, after trimming and after matching."""
    stages_df = _union_pre_and_post_match(CaliperMatch(df, spec, rule), [spec.score])
    score = F.col(spec.score)
    weight = F.col("match_weight")
    return stages_df.groupBy(*spec.cohort, "stage", "arm").agg(
        F.count("*").alias("row_count"),
        F.avg(score).alias("mean_score"),
        F.stddev_samp(score).alias("sd_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        (F.sum(score * weight) / F.sum(weight)).alias("weighted_mean"),
    )


def compute_covariate_balance(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Compute each category's proportion per arm and its standardised mean difference (SMD).

    Results are reported before and after matching. Both SMDs use the pre-match pooled standard
    deviation so that they are comparable.
    """
    stages_df = _union_pre_and_post_match(
        CaliperMatch(df, spec, rule, spec.categories), spec.categories
    )
    group_filters = {
        f"{prefix}{arm}_share": (F.col("stage") == stage) & (F.col("arm") == arm)
        for stage, prefix in (("kept", ""), ("matched", "matched_"))
        for arm in ("treated", "control")
    }
    weights = [
        F.when(condition, F.col("match_weight")).otherwise(0.0).alias(n)
        for n, condition in group_filters.items()
    ]
    totals_df = (
        stages_df.select(*spec.cohort, *spec.categories, *weights)
        .select(*spec.cohort, *group_filters, explode_categories(spec.categories))
        .groupBy(*spec.cohort, "covariate", "category")
        .agg(*(F.sum(name).alias(name) for name in group_filters))
    )
    # Null categories count towards the arm's denominator but are excluded from the output.
    covariate_window = Window.partitionBy(*spec.cohort, "covariate")
    shares_df = totals_df.withColumns(
        {n: F.try_divide(n, F.sum(n).over(covariate_window)) for n in group_filters}
    )
    treated, control, matched_treated, matched_control = map(F.col, group_filters)
    pooled_sd = F.sqrt((treated * (1 - treated) + control * (1 - control)) / 2)
    return shares_df.where(F.isnotnull("category")).select(
        "*",
        F.round(F.try_divide(treated - control, pooled_sd), 9).alias("smd_before"),
        F.round(F.try_divide(matched_treated - matched_control, pooled_sd), 9).alias(
            "smd_after"
        ),
    )


def summarize_control_reuse(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Aggregate each subject's usage count and total weight as a control across a cohort's days."""
    daily_usage_df = (
        CaliperMatch(df, spec, rule)
        .sets()
        .groupBy(*spec.day_key, spec.subject, spec.is_control.alias("as_control"))
        .agg(F.count("*").alias("uses"), F.sum("match_weight").alias("weight"))
    )

    def value_if_control(name: str) -> Column:
        return F.when(F.col("as_control"), F.col(name))

    return (
        daily_usage_df.groupBy(*spec.cohort, spec.subject)
        .agg(
            F.sum(value_if_control("uses")).alias("times_used"),
            F.count_if("as_control").alias("days_used"),
            F.min(value_if_control(DAY_COLUMN)).alias("first_day"),
            F.max(value_if_control(DAY_COLUMN)).alias("last_day"),
            F.sum(value_if_control("weight")).alias("total_weight"),
            (~F.bool_and("as_control")).alias("also_treated"),
        )
        .where("days_used > 0")
    )


def compute_caliper_sensitivity(
    df: DataFrame,
    caliper_percents: Sequence[int] = (5, 10, 20),
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
) -> DataFrame:
    """Compute match counts and mean distance for several caliper widths.

    Widths are percentages of the pooled standard deviation. All variants share one shuffle.
    """
    match = CaliperMatch(df, spec, rule)
    days_df = match.all_days().where(is_caliper_day() & (F.col("kept_treated") > 0))
    days_df = days_df.withColumn(
        "caliper_percent", F.explode(F.lit(list(caliper_percents)))
    )
    caliper = (F.col("caliper_percent") / 100 * F.col("pooled_sd")).alias("caliper")
    pairs_df = match.pairs(days_df.select(*spec.day_key, "caliper_percent", caliper))
    return (
        days_df.unionByName(pairs_df, allowMissingColumns=True)
        .groupBy(*spec.cohort, "caliper_percent")
        .agg(
            F.sum("kept_treated").alias("kept_treated"),
            F.count_if(F.col("pick_no") == 1).alias("matched_treated"),
            F.count_if(F.col("pick_no") == rule.controls).alias("full_sets"),
            F.count("pick_no").alias("matched_controls"),
            F.avg("distance").alias("mean_distance"),
        )
    )


def compute_match_agreement(
    matched_cohorts: Mapping[str, DataFrame],
    spec: CohortSpec = STUDY_SPEC,
    subject_rows: int | None = None,
) -> DataFrame:
    """Measure the overlap of two named matched cohorts in treated rows, controls and pairs.

    A pair is a control row and its matched treated subject. `jaccard` is the intersection over the
    union for each unit type. `subject_rows` is the row count of the source both cohorts were drawn
    from and determines the partition count for the comparison.
    """
    (first_name, first_df), (second_name, second_df) = matched_cohorts.items()
    treated_subject = F.col(f"treated_{spec.subject}")
    null_subject = F.lit(None)
    key_columns = [*spec.identity, spec.arm.alias("arm")]
    combined_df = first_df.select(
        *key_columns, treated_subject.alias("first"), null_subject.alias("second")
    )
    combined_df = combined_df.union(
        second_df.select(*key_columns, null_subject, treated_subject)
    )
    if subject_rows is not None:
        combined_df = combined_df.repartition(
            choose_partition_count(combined_df.sparkSession, subject_rows),
            *spec.identity,
        )
    assignments_df = combined_df.groupBy(*spec.identity, "arm").agg(
        F.max("first").alias("first"), F.max("second").alias("second")
    )
    units = F.when(F.col("arm") == "control", F.lit(["control", "pair"])).otherwise(
        F.array("arm")
    )
    is_same_match = F.col("first") == F.col("second")
    shared_count = F.count_if(
        F.when(F.col("unit") == "pair", is_same_match).otherwise(
            F.isnotnull(is_same_match)
        )
    )
    return (
        assignments_df.withColumn("unit", F.explode(units))
        .groupBy(*spec.cohort, "unit")
        .agg(
            F.count("first").alias(f"{first_name}_count"),
            F.count("second").alias(f"{second_name}_count"),
            shared_count.alias("shared_count"),
            (
                shared_count / (F.count("first") + F.count("second") - shared_count)
            ).alias("jaccard"),
        )
    )


def _union_pre_and_post_match(match: CaliperMatch, columns: Sequence[str]) -> DataFrame:
    """Union the rows retained after trimming (weight 1) with the matched rows and their weights."""
    common_columns = [*match.spec.cohort, match.spec.arm.alias("arm"), *columns]
    pre_match_df = match.kept().select(
        *common_columns, F.lit("kept").alias("stage"), F.lit(1.0).alias("match_weight")
    )
    return pre_match_df.union(
        match.sets().select(*common_columns, F.lit("matched"), "match_weight")
    )
