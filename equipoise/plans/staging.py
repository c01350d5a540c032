"""Stage intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import json
import sys
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.session import is_local
from equipoise.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="equipoise-")
    shared_dir = shared_dir.rstrip("/")
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect small aggregates in the same pass. Null metrics are returned as 0."""
    metrics_column = F.to_json(
        F.struct(*(metric.alias(name) for name, metric in metrics.items()))
    )
    observed_df = rows.observe("stored", metrics_column)
    materialized_df = materialize(observed_df)
    # Read the metrics from the query execution. An `Observation` waits for a listener event that a busy
    # application may drop, and in Spark 4.1 it leaves the session unable to serialize Spark ML models.
    metrics_json = (
        observed_df._jdf.queryExecution().observedMetrics().apply("stored").getString(0)
    )
    return materialized_df, dict.fromkeys(metrics, 0) | json.loads(metrics_json)


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet so that readers of wide rows benefit from column pruning.

    The data is written to a new scratch directory, which is removed when the application ends.
    """
    spark = rows.sparkSession
    staging_path = f"{Folder(spark, get_shared_dir(spark)).new_scratch()}/rows"
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


def ensure_min_partitions(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are fewer partitions than cores. Use before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, key) if rows.rdd.getNumPartitions() < cores else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it doesn't need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
