"""SparkSession defaults and the settings that limit rows per task and broadcast size."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.equipoise.taskRows"
BROADCAST_BYTES_KEY = "spark.equipoise.broadcastBytes"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active `default_setting` blocks that rely on each (session, config key) default.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_lock = threading.Lock()


def create_session_builder(app_name: str = "equipoise") -> SparkSession.Builder:
    """Return a SparkSession builder with the recommended settings. The library also runs without them."""
    return SparkSession.builder.appName(app_name).config(map=_DEFAULTS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session config values within a `with` block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Apply a default to an unset config key within a `with` block. Blocks may overlap across threads."""
    with _default_lock:
        use_default = (
            _default_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if use_default:
            spark.conf.set(key, str(value))
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if use_default:
            with _default_lock:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def task_rows(spark: SparkSession) -> int:
    """Return the approximate per-task row limit for a single group. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
