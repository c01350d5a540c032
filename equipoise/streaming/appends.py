"""Append-only streams. Spark's file sink logs each committed batch, which guarantees exactly-once output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from equipoise.models.scoring import score_subjects
from equipoise.operators.preparation import prepare_rows, get_rejected_lines
from equipoise.streaming.running import start
from equipoise.study import STUDY_SPEC, CohortSpec


def prepare_arriving_lines(
    lines: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start streams that append prepared rows to the `cohort` dataset and invalid lines to `rejects`."""
    return [
        _start_append_stream(prepare_rows(lines), folder, "cohort", every),
        _start_append_stream(get_rejected_lines(lines), folder, "rejects", every),
    ]


def start_scoring_stream(
    df: DataFrame,
    coefficients_df: DataFrame,
    folder: str,
    spec: CohortSpec = STUDY_SPEC,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming rows with the stored model coefficients and append them to the `scores` dataset."""
    return _start_append_stream(
        score_subjects(df, coefficients_df, spec), folder, "scores", every
    )


def _start_append_stream(
    df: DataFrame, folder: str, dataset: str, every: str | None
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", f"{folder}/{dataset}")
    return start(writer, f"{folder}/progress/{dataset}", every)
