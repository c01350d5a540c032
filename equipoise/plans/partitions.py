"""Shuffles that scale the partition count with the row count to keep per-task load bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from equipoise.session import task_rows

_MIN_ROWS_PER_PARTITION = 5_000
# Target and maximum partition sizes, as multiples of `task_rows`.
_TARGET_LOAD_FACTOR = 0.25
_MAX_LOAD_FACTOR = 3


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count that uses all cores and lets each task sort or hash its rows in memory.

    Up to the bypass merge threshold, Spark writes shuffle output directly; above it, rows are buffered
    and spilled. Partitions therefore grow to their maximum size before the count exceeds that threshold.
    """
    cores = spark.sparkContext.defaultParallelism
    max_task_rows = task_rows(spark)
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    target_count = min(
        cores * math.ceil(row_count / (cores * max_task_rows * _TARGET_LOAD_FACTOR)),
        row_count // _MIN_ROWS_PER_PARTITION,
        bypass_threshold,
    )
    return max(
        target_count, math.ceil(row_count / (max_task_rows * _MAX_LOAD_FACTOR)), 1
    )


def colocate_duplicates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition into partitions of bounded size with duplicate rows colocated. Triggers a count.

    Grouping by all columns then needs no further shuffle. Without this step, Spark would first build a
    hash table for each entire file split, and a highly compressed split can expand to gigabytes.
    `by` may list a few high-cardinality columns to partition on. A constant among them causes a second shuffle.
    """
    return df.repartition(
        choose_partition_count(df.sparkSession, df.count()), *(by or df.columns)
    )


def deduplicate_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop duplicates like `distinct`, with a bounded number of distinct rows per task."""
    return colocate_duplicates(df, by).distinct()
