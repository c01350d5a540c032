"""Data quality checks for a study cohort before fitting and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equipoise.functions.days import has_time_of_day
from equipoise.functions.recode import any_null, any_of, band_numeric
from equipoise.operators.selection import deduplicate_with_counts
from equipoise.plans.joins import Lookup
from equipoise.study import DAY_COLUMN, STUDY_SPEC, CohortSpec

DEFECT_FLAGS = (
    "unknown_arm",
    "no_date",
    "wrong_year",
    "with_time",
    "missing_covariate",
    "same_day_rows",
)


def find_defective_rows(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, year_col: str = "yr"
) -> DataFrame:
    """Return each distinct row that is duplicated or has a defect, with `copies` and one flag per defect.

    Only keys are shuffled to find duplicates; full rows are shuffled after valid rows are filtered out.
    """
    index_time = F.col(spec.index_time)
    subject_day = F.struct(spec.subject, *spec.cohort, spec.day.alias(DAY_COLUMN))
    keyed = df.withColumn("subject_day", subject_day)
    duplicate_keys = (
        keyed.groupBy("subject_day")
        .agg(
            F.count("*").alias("entries"),
            (F.min(index_time) < F.max(index_time)).alias("at_several_times"),
        )
        .where("entries > 1")
    )
    conditions = (
        ~spec.has_arm,
        index_time.isNull(),
        F.year(index_time) != F.col(year_col),
        has_time_of_day(index_time),
        any_null(spec.covariates),
        F.col("at_several_times"),
    )
    flags = [
        condition.eqNullSafe(True).alias(name)
        for name, condition in zip(DEFECT_FLAGS, conditions)
    ]
    candidates = Lookup(duplicate_keys, F.col("entries")).attach(
        keyed, ["subject_day"], "left"
    )
    candidates = candidates.where(F.isnotnull("entries") | any_of(conditions))
    return deduplicate_with_counts(candidates.select(*df.columns, *flags))


def count_defects(
    df: DataFrame, defective_df: DataFrame, spec: CohortSpec = STUDY_SPEC
) -> DataFrame:
    """Count total rows, redundant duplicates, and distinct rows with each defect, per cohort."""
    cohort_sizes = df.groupBy(*spec.cohort).agg(F.count("*").alias("row_count"))
    defects = defective_df.select(
        *spec.cohort,
        (F.col("copies") - 1).alias("repeated_rows"),
        *(F.col(name).cast("int") for name in DEFECT_FLAGS),
    )
    counts = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "repeated_rows", *DEFECT_FLAGS)
    ]
    return (
        cohort_sizes.unionByName(defects, allowMissingColumns=True)
        .groupBy(*spec.cohort)
        .agg(*counts)
    )


def check_age_bands(df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Cross-tabulate the band derived from `age` against the stored `agegrp`, which is used for matching."""
    subjects = df.select(*spec.identity, "age", "agegrp").distinct()
    return (
        subjects.groupBy(
            *spec.cohort, band_numeric(F.col("age")).alias("age_band"), "agegrp"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("age")).alias("null_ages"),
        )
        .withColumn("agrees", F.col("agegrp").eqNullSafe(F.col("age_band")))
    )


def approx_subject_counts(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, year_col: str = "yr"
) -> DataFrame:
    """Count rows and estimate distinct subjects per cohort and arm, plus an all-years rollup with null `year_col`.

    Theta sketches are exact up to 16,384 subjects and have a standard error of 0.8% above that. The
    rollup unions the yearly sketches, so the input is scanned only once.
    """
    rollup_keys = [name for name in spec.cohort if name != year_col]
    yearly = df.groupBy(*spec.cohort, spec.arm.alias("arm")).agg(
        F.count("*").alias("rows"), F.theta_sketch_agg(spec.subject, 14).alias("people")
    )
    grouping_sets = [[*spec.cohort, "arm"], [*rollup_keys, "arm"]]
    return yearly.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("rows").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("people", 14)).alias("subject_count"),
    )
