"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

State = TypeVar("State")

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def string_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by empty strings."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        string_or_empty("text").alias("text"),
    )


def with_row_struct(docs_df: DataFrame) -> DataFrame:
    """Like `select_id_and_text`, but also keep all input columns in a `row` struct to avoid name collisions."""
    return docs_df.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        string_or_empty("text").alias("text"),
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MiB unless a limit is already set, and return `df` unchanged.

    Spark's default of 10,000 rows is tens of megabytes of text, and both the executor and its
    Python worker hold several copies of each batch.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, 4 << 20)
    return df


class WorkerState(Generic[State]):
    """State that is lazily built from broadcast data, once per Python worker.

    The state lives as long as the worker keeps the broadcast, so it can hold a cache across
    tasks. A new worker rebuilds it, so results must not depend on the cache contents.
    """

    def __init__(
        self, spark: SparkSession, data: Any, factory: Callable[[Any], State]
    ) -> None:
        self._broadcast = spark.sparkContext.broadcast({"data": data})
        self._build = factory

    def get(self) -> State:
        cache = self._broadcast.value
        if "state" not in cache:
            cache["state"] = self._build(cache["data"])
        return cache["state"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call only when no query plan still needs it."""
        self._broadcast.destroy()
