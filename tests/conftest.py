from __future__ import annotations

from collections.abc import Iterator

import pytest
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from equipoise.session import (
    BROADCAST_BYTES_KEY,
    TASK_ROWS_KEY,
    create_session_builder,
    settings,
)
from equipoise.sources.workspace import Workspace
from tests.made_up import write_tables

hypothesis_settings.register_profile(
    "repeatable", derandomize=True, deadline=None, database=None
)
hypothesis_settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        # Above this limit Spark evicts stages, skipped ones first, before `rows_moved` can read them.
        .config("spark.ui.retainedStages", "100000")
        # A small page size makes a task's memory usage reflect how many rows it holds.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("made_up")
    write_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so a few hundred rows exercise the code paths meant for billions."""
    limits = {
        TASK_ROWS_KEY: 40,
        BROADCAST_BYTES_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, limits):
        yield
