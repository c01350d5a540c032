"""Parquet storage partitioned by cohort, where each partition can be read and overwritten independently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equipoise.plans.staging import stage_as_parquet
from equipoise.session import default_setting
from equipoise.sources.files import Folder
from equipoise.study import STUDY_SPEC

_PARTITION_COLUMN = "cohort"
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32


@dataclass(frozen=True)
class CohortFolder:
    """A directory with one partition per cohort, such as `cohort=RA_2018`.

    The cohort key columns are kept in the data files, because partition discovery would read a code
    such as '007' as a number and an empty string as null.
    """

    spark: SparkSession
    folder: str
    key: tuple[str, ...] = STUDY_SPEC.cohort

    def publish_all(self, df: DataFrame, source: DataFrame | None = None) -> None:
        """Overwrite the partition of every cohort in `df` in one job. If it fails, none is overwritten.

        `source` is the input that `df` was derived from. Cohorts that appear in `source` but not in
        `df` have their partitions emptied so that no stale rows remain.
        """
        empty_cohorts = []
        if source is not None and Folder(self.spark, self.folder).names():
            df = stage_as_parquet(df)
            empty_cohorts = (
                source.select(*self.key)
                .distinct()
                .subtract(df.select(*self.key).distinct())
                .collect()
            )
        self._swap_in(df, _build_dataset_name([F.col(name) for name in self.key]))
        for cohort in empty_cohorts:
            self._empty(df, cohort)

    def publish_one(self, df: DataFrame, cohort: Sequence[object]) -> None:
        """Overwrite one cohort's partition with its rows from `df`, emptying it if there are none.

        The existing partition is preserved if computing or writing the rows fails.
        """
        partition_dir = Folder(self.spark, self.dataset(cohort))
        files_before = partition_dir.names()
        self._swap_in(
            select_cohort(df, self.key, cohort),
            _build_dataset_name([F.lit(value) for value in cohort]),
        )
        if partition_dir.names() == files_before:
            self._empty(df, cohort)

    def dataset(self, cohort: Sequence[object]) -> str:
        """Return the path of a cohort's partition."""
        return (
            f"{self.folder}/{_PARTITION_COLUMN}={get_cohort_name(self.spark, cohort)}"
        )

    def read(
        self, cohort: Sequence[object] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read one cohort, or all cohorts by default. `schema` is required if there are no partitions."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(
            self.folder if cohort is None else self.dataset(cohort)
        ).drop(_PARTITION_COLUMN)

    def _swap_in(self, df: DataFrame, partition_expr: Column) -> None:
        """Write with dynamic partition overwrite, which replaces the affected partitions only on job commit.

        Concurrent writers let each task keep one file open per cohort, which avoids sorting its rows by cohort.
        """
        writer = (
            df.withColumn(_PARTITION_COLUMN, partition_expr)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        with default_setting(
            df.sparkSession, _CONCURRENT_WRITERS_KEY, _MAX_CONCURRENT_WRITERS
        ):
            writer.partitionBy(_PARTITION_COLUMN).parquet(self.folder)

    def _empty(self, df: DataFrame, cohort: Sequence[object]) -> None:
        df.limit(0).write.mode("overwrite").parquet(self.dataset(cohort))


def get_cohort_name(spark: SparkSession, cohort: Sequence[object]) -> str:
    """Return a cohort's directory or table name, such as `RA_2018`. Names are unique even ignoring case."""
    return (
        spark.sql("VALUES (0)")
        .select(_build_dataset_name([F.lit(value) for value in cohort]))
        .first()[0]
    )


def select_cohort(
    df: DataFrame, key_cols: Sequence[str], cohort: Sequence[object]
) -> DataFrame:
    """Filter to the rows whose `key_cols` equal the values in `cohort`."""
    for name, value in zip(key_cols, cohort, strict=True):
        df = df.where(F.col(name) == value)
    return df


def _build_dataset_name(values: Sequence[Column]) -> Column:
    """Build a name that is safe on any file system, hashing all but short uppercase alphanumeric values."""
    string_cols = [value.cast("string") for value in values]
    parts = [
        F.when(col.rlike(r"\A[A-Z0-9]{1,40}\z"), col).otherwise(F.sha2(col, 256))
        for col in string_cols
    ]
    return F.concat_ws("_", *(F.coalesce(part, F.lit("null")) for part in parts))
