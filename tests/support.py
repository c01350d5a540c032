"""Test helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "source_lines",
    "model_cohort",
    "cloglog_scores",
    "logit_scores",
    "study_cohort",
    "scored_cohort",
    "late_deliveries",
    "stored_model",
    "pages",
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table found in `folder`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 2e-9,
) -> None:
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            _close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Collect Spark metrics for the enclosed block: the number of `jobs`, rows `read` from files and rows `shuffled`.

    `shuffled_bytes` is the compressed shuffle write size, and `task_memory` is the peak execution
    memory in bytes that any single task used for sorting and hashing.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group_id)
    totals["jobs"] = len(job_ids)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update(
            read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
        )
        totals.update(shuffled_bytes=metrics.shuffleWriteBytes())
        if metrics.peakExecutionMemory() > totals["task_memory"]:
            tasks = (
                sc._jsc.sc()
                .statusStore()
                .taskList(stage_id, metrics.attemptId(), metrics.numTasks())
            )
            task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
            memory_peaks = [
                task.get().peakExecutionMemory()
                for task in task_metrics
                if task.isDefined()
            ]
            totals["task_memory"] = max([totals["task_memory"], *memory_peaks])


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, then by floats, so rounding errors don't misalign compared rows."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        float_keys = [
            (True, 0.0) if math.isnan(v) else (False, v)
            for v in row
            if isinstance(v, float)
        ]
        return exact_keys, float_keys

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
