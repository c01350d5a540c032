"""Jobs that ingest raw data and quarantine invalid records for review."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from equipoise.operators.preparation import (
    NOISE_RATE,
    add_label_noise,
    prepare_rows,
    get_rejected_lines,
)
from equipoise.operators.quality import count_defects, find_defective_rows
from equipoise.operators.selection import assign_split, count_splits
from equipoise.plans.staging import run_concurrently
from equipoise.sources.catalog import resolve_dataframe, replace_table
from equipoise.sources.datasets import require_cohort_columns
from equipoise.sources.extracts import scan_folder
from equipoise.study import DEFAULT_SEED, STUDY_SPEC, CohortSpec

log = logging.getLogger(__name__)


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of extracts as typed rows and log the number of malformed lines."""
    parsed_df, malformed_df = scan_folder(spark, folder)
    malformed_count = malformed_df.count()
    log.log(
        logging.WARNING if malformed_count else logging.INFO,
        "%d malformed lines in %s",
        malformed_count,
        folder,
    )
    return parsed_df


def quarantine_lines(
    spark: SparkSession, source: DataFrame | str, target: str
) -> DataFrame:
    """Write rejected lines to `target` with their full contents and rejection reason."""
    return replace_table(get_rejected_lines(resolve_dataframe(spark, source)), target)


def prepare_cohort(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    seed: int = DEFAULT_SEED,
    noise_rate: float = NOISE_RATE,
) -> DataFrame:
    """Build the model cohort from raw lines and overwrite `target`. Side output: `_rejects`."""
    raw_df = resolve_dataframe(spark, source)
    cohort_df = add_label_noise(prepare_rows(raw_df), "line_id", seed, noise_rate)
    target_df, _ = run_concurrently(
        spark,
        lambda: replace_table(cohort_df, target),
        lambda: quarantine_lines(spark, raw_df, f"{target}_rejects"),
    )
    return target_df


def store_split(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    seed: int = DEFAULT_SEED,
    key: str = "row_id",
) -> DataFrame:
    """Write each row's train/test split assignment to `target`. Side output: `_counts`."""
    split_df = replace_table(
        assign_split(resolve_dataframe(spark, source).select(key, "vax"), key, seed),
        target,
    )
    counts_df = replace_table(count_splits(split_df), f"{target}_counts")
    log.info("%s: %d training and %d test rows", target, *counts_df.first())
    return split_df


def validate_cohort(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    spec: CohortSpec = STUDY_SPEC,
) -> DataFrame:
    """Write a study table's invalid rows and their defects to `target`, and return defect counts per cohort."""
    df = require_cohort_columns(resolve_dataframe(spark, source), spec)
    return count_defects(df, replace_table(find_defective_rows(df, spec), target), spec)
