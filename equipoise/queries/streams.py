"""Queries that backfill each streaming job from a table in micro-batches and return its final state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from equipoise.jobs.deliveries import CurrentCohort
from equipoise.sources.datasets import read_dataset
from equipoise.sources.day_table import DayTable
from equipoise.sources.workspace import Workspace
from equipoise.streaming import appends, upserts
from equipoise.streaming.running import finish, replay_as_stream
from equipoise.study import STUDY_SPEC


def stream_prepare_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort table from a stream of source lines, without label noise."""
    stream_df, output_dir = _prepare_backfill(spark, data_dir, "source_lines")
    finish(*appends.prepare_arriving_lines(stream_df, output_dir))
    return spark.read.parquet(f"{output_dir}/cohort")


def stream_score_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming study row with its cohort's stored model."""
    stream_df, output_dir = _prepare_backfill(spark, data_dir, "study_cohort")
    finish(
        appends.start_scoring_stream(
            stream_df, read_dataset(spark, data_dir, "stored_model"), output_dir
        )
    )
    return spark.read.parquet(f"{output_dir}/scores")


def stream_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's arm counts and matching method, handling late and duplicate rows."""
    stream_df, output_dir = _prepare_backfill(
        spark, data_dir, "study_cohort", [*STUDY_SPEC.identity, STUDY_SPEC.treatment]
    )
    finish(upserts.count_arriving_days(stream_df, output_dir))
    return DayTable(spark, output_dir).read()


def stream_singleton_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each day's singleton fallback matches as closer controls or a second treated row arrive."""
    stream_df, output_dir = _prepare_backfill(
        spark, data_dir, "scored_cohort", STUDY_SPEC.matching_columns
    )
    finish(upserts.match_arriving_singletons(stream_df, output_dir))
    return (
        DayTable(spark, output_dir)
        .read()
        .select(*STUDY_SPEC.identity, "vax", "pscore", "match_weight")
    )


def stream_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries and return the latest version of each row, regardless of arrival order."""
    stream_df, output_dir = _prepare_backfill(spark, data_dir, "late_deliveries")
    finish(upserts.upsert_arriving_deliveries(stream_df, output_dir))
    return CurrentCohort(spark, output_dir).read().drop("outcome")


def _prepare_backfill(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ("*",)
) -> tuple[DataFrame, str]:
    """Return a streaming DataFrame that replays the named table, and a new output directory for the job."""
    workspace = Workspace(spark)
    source_df = read_dataset(spark, data_dir, name).select(*columns)
    return replay_as_stream(source_df, workspace.path("arrivals")), workspace.path(
        "output"
    )
