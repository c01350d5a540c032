"""A Parquet table that is updated incrementally by replacing whole index days.

Each update appends its rows as a new batch directory, then writes a ledger: a manifest mapping each
day to the batch that holds its current rows. Readers use the latest committed ledger. As a result, an
update writes data only for the affected days, a day can be replaced with zero rows, and an interrupted
update leaves the previous snapshot readable. Files are never modified or deleted. Each batch is
clustered by date, so date-filtered scans can skip unrelated files and pages.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equipoise.functions.days import within_days
from equipoise.plans.joins import Lookup
from equipoise.plans.staging import materialize
from equipoise.sources.files import Folder
from equipoise.study import DAY_COLUMN, STUDY_SPEC

_BATCH_COLUMN = "batch"
# Small pages keep page skipping effective even for days with few rows.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class DayTable:
    """A table stored in `folder`, with days identified by `key`. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str] = STUDY_SPEC.day_key
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = tuple(key)
        self._commits = Folder(spark, f"{folder}/committed")
        self._schemas: dict[str, StructType] = {}
        # A struct makes the join key null-safe, so a null date is handled like any other day.
        self._day = F.struct(*key)

    def exists(self) -> bool:
        return bool(self._commits.names())

    def days(self) -> DataFrame:
        """Return the committed days and their metadata, including days with no rows."""
        return self._ledger().drop(_BATCH_COLUMN)

    def unfinished(self, days: DataFrame) -> DataFrame:
        """Return the subset of `days` that has not been committed yet."""
        return self._among(days, self._ledger(), "anti") if self.exists() else days

    def read(self, days: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to `days`."""
        batch_ids = self._batches()
        if days is None and len(batch_ids) == 1:
            return self._rows(batch_ids).drop(_BATCH_COLUMN)
        ledger_df = (
            self._ledger()
            if days is None
            else self._among(self._ledger(), days, "semi")
        )
        lookup = Lookup(
            ledger_df.select(self._day.alias("_day"), _BATCH_COLUMN),
            batches=F.collect_set(_BATCH_COLUMN),
            dates=F.collect_set(F.col("_day")[DAY_COLUMN]),
            undated=F.count_if(F.col("_day")[DAY_COLUMN].isNull()),
        )
        df = self._rows(lookup.metrics["batches"] or batch_ids[-1:])
        if days is not None:
            date_filter = within_days(
                F.col(DAY_COLUMN), map(date.fromisoformat, lookup.metrics["dates"])
            )
            df = df.where(
                date_filter | F.isnull(DAY_COLUMN)
                if lookup.metrics["undated"]
                else date_filter
            )
        current_df = lookup.attach(
            df.withColumn("_day", self._day), ["_day", _BATCH_COLUMN], "semi"
        )
        return current_df.drop("_day", _BATCH_COLUMN)

    def replace(
        self,
        rows: DataFrame,
        days: DataFrame | None = None,
        keep_others: bool = True,
        in_date_ranges: bool = False,
    ) -> DataFrame:
        """Replace the contents of `days` with `rows` and return the rows as written.

        `days` defaults to the days in `rows`. It must have one row per day and cover every day in `rows`;
        its non-key columns are stored as metadata. If `keep_others` is false, all other days are dropped.
        Set `in_date_ranges` to skip the shuffle when `rows` is already range-partitioned by date.
        """
        batch_id = f"{len(self._commits.names()):010d}_{uuid.uuid4().hex}"
        sort_cols = list(dict.fromkeys([DAY_COLUMN, *self.key]))
        if not in_date_ranges:
            # Materialize so that range sampling doesn't recompute the input. The hash splits up skewed days.
            rows = materialize(rows).repartitionByRange(
                *sort_cols, F.xxhash64(*rows.columns)
            )
        self._write("rows", batch_id, rows.sortWithinPartitions(*sort_cols))
        written_df = self._rows([batch_id]).drop(_BATCH_COLUMN)
        if days is None:
            days = written_df.select(*self.key).distinct()
        ledger_df = days.withColumn(_BATCH_COLUMN, F.lit(batch_id))
        if keep_others and self.exists():
            ledger_df = ledger_df.unionByName(self._among(self._ledger(), days, "anti"))
        self._write("ledgers", batch_id, ledger_df.hint("rebalance"))
        self._commits.add_marker(batch_id)
        return written_df

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned directories, which are safe to delete while no job is running."""
        in_use = {
            self._path("ledgers", self._batches()[-1]),
            self._path("rows", self._batches()[-1]),
        }
        in_use |= {
            self._path("rows", batch_id)
            for (batch_id,) in self._ledger().select(_BATCH_COLUMN).distinct().collect()
        }
        roots = [f"{self.folder}/{subdir}" for subdir in ("rows", "ledgers")]
        return sorted(
            {
                f"{root}/{name}"
                for root in roots
                for name in Folder(self.spark, root).names()
            }
            - in_use
        )

    def _batches(self) -> list[str]:
        if committed := self._commits.names():
            return committed
        raise FileNotFoundError(f"no table has been written to {self.folder}")

    def _ledger(self) -> DataFrame:
        return self._read("ledgers", self._batches()[-1:])

    def _rows(self, batch_ids: Sequence[str]) -> DataFrame:
        return self._read("rows", batch_ids, basePath=f"{self.folder}/rows")

    def _among(self, days: DataFrame, other_days: DataFrame, how: str) -> DataFrame:
        return days.join(
            other_days.select(self._day.alias("_day")), self._day == F.col("_day"), how
        )

    def _path(self, subdir: str, batch_id: str) -> str:
        return (
            f"{self.folder}/rows/{_BATCH_COLUMN}={batch_id}"
            if subdir == "rows"
            else f"{self.folder}/{subdir}/{batch_id}"
        )

    def _write(self, subdir: str, batch_id: str, rows: DataFrame) -> None:
        rows.write.options(**_PARQUET_PAGE_OPTIONS).parquet(
            self._path(subdir, batch_id)
        )
        self._schemas[subdir] = rows.schema

    def _read(self, subdir: str, batch_ids: Sequence[str], **options: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schemas[subdir])
            if subdir in self._schemas
            else self.spark.read
        )
        return reader.options(**options).parquet(
            *(self._path(subdir, batch_id) for batch_id in batch_ids)
        )
