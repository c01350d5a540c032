"""Helpers for creating streaming sources and running streaming queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

_FILES_PER_BATCH = 4


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read existing and new Parquet files in `folder` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(df: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Stage `df` in a new directory and replay it as a stream of about `num_batches` micro-batches."""
    spark = df.sparkSession
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
    ).parquet(folder)
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_parquet_stream(
        spark, folder, df.schema, max(math.ceil(num_files / num_batches), 1)
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as '1 minute'. Without one, process available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_dir).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for each query to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
