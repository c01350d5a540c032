"""Set up the catalog namespace shared by a study's jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from equipoise.plans.staging import run_concurrently
from equipoise.sources.catalog import (
    create_namespace,
    describe_namespace,
    drop_table,
    replace_table,
)


def refresh_namespace(
    spark: SparkSession,
    namespace: str,
    tables: Mapping[str, DataFrame],
    location: str | None = None,
) -> DataFrame:
    """Load tables into a namespace, replacing any with the same name, and list its contents."""

    def load_table(name: str) -> None:
        drop_table(spark, f"{namespace}.{name}")
        replace_table(tables[name], f"{namespace}.{name}")

    create_namespace(spark, namespace, location)
    run_concurrently(spark, *(partial(load_table, name) for name in tables))
    return describe_namespace(spark, namespace)
