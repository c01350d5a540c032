"""Queries for cohort preparation, validation and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.jobs import preparation as jobs
from equipoise.models.design import CLOGLOG, RIDGE
from equipoise.operators import categories, preparation, quality, selection
from equipoise.sources.datasets import read_dataset
from equipoise.sources.workspace import Workspace
from equipoise.study import STUDY_SPEC, TEXT_COVARIATES


def prepare_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the model cohort from valid source lines, with age bands and a noisy binary label."""
    lines_df = read_dataset(spark, data_dir, "source_lines")
    return jobs.prepare_cohort(spark, lines_df, Workspace(spark).table("cohort"))


def source_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid source lines and return the file, reason and first invalid field of each."""
    lines_df = read_dataset(spark, data_dir, "source_lines")
    rejects_df = jobs.quarantine_lines(
        spark, lines_df, Workspace(spark).table("rejects")
    )
    return rejects_df.select(
        "line_id", "file_name", "reason", "field_no", "field_count"
    )


def label_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model cohort's labels before and after flipping 10% of them, to test model robustness."""
    labels_df = read_dataset(spark, data_dir, "model_cohort").select(
        "row_id", "vax", F.col("vax").alias("noisy_vax")
    )
    return preparation.add_label_noise(labels_df, "row_id", label="noisy_vax")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return an 80/20 train/test split of the model cohort."""
    cohort_df = read_dataset(spark, data_dir, "model_cohort")
    return jobs.store_split(spark, cohort_df, Workspace(spark).table("split"))


def validate_study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations by type for each study cohort, and save the invalid rows."""
    cohort_df = read_dataset(spark, data_dir, "study_cohort")
    return jobs.validate_cohort(spark, cohort_df, Workspace(spark).table("defects"))


def age_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the stored age group matches the band derived from the age."""
    return quality.check_age_bands(read_dataset(spark, data_dir, "study_cohort"))


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects per cohort and arm, by year and overall."""
    return quality.approx_subject_counts(read_dataset(spark, data_dir, "study_cohort"))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study cohort's complete cases, with treatment encoded as a 0/1 label."""
    return preparation.filter_complete_cases(
        read_dataset(spark, data_dir, "study_cohort")
    )


def distinct_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the study rows and count the occurrences of each."""
    cohort_df = read_dataset(spark, data_dir, "study_cohort")
    return selection.deduplicate_with_counts(
        cohort_df.select(*STUDY_SPEC.columns, "age")
    )


def trim_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored rows with 1e-9 <= pscore < 1."""
    return selection.trim_scores(read_dataset(spark, data_dir, "scored_cohort")).select(
        *STUDY_SPEC.scored_columns
    )


def index_day_extract(
    spark: SparkSession, data_dir: str, day: str = "01OCT2018"
) -> DataFrame:
    """Extract all study subjects for one index day (default: the campaign day), with their sort position."""
    return selection.extract_day(read_dataset(spark, data_dir, "study_cohort"), day)


def stack_cohorts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the unscored and scored cohorts by column name."""
    tables = {
        name: read_dataset(spark, data_dir, name)
        for name in ("study_cohort", "scored_cohort")
    }
    return selection.union_by_name(tables).select(
        "source_table", *STUDY_SPEC.columns, "age", STUDY_SPEC.score
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an index to each category of the model cohort's string covariates."""
    return categories.build_category_index(
        read_dataset(spark, data_dir, "model_cohort"), TEXT_COVARIATES
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model cohort row's non-zero features under the ridge model's encoding."""
    cohort_df = read_dataset(spark, data_dir, "model_cohort")
    return categories.build_feature_entries(
        cohort_df, "row_id", RIDGE.categorical, RIDGE.numeric
    )


def class_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model cohort row's non-zero features under the cloglog encoding, where counts are categorical."""
    cohort_df = read_dataset(spark, data_dir, "model_cohort")
    return categories.build_feature_entries(
        cohort_df, "row_id", CLOGLOG.categorical, CLOGLOG.numeric
    )


def class_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the categories in each study cohort's model, flagging those that occur in only one arm."""
    return categories.profile_class_levels(
        read_dataset(spark, data_dir, "study_cohort")
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories in each study cohort that have no estimate in its stored model."""
    cohort_df = read_dataset(spark, data_dir, "study_cohort")
    return categories.find_unseen_categories(
        cohort_df, read_dataset(spark, data_dir, "stored_model")
    )
