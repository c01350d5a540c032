"""Read and write cohorts and scores in a relational database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from equipoise.functions.scores import finite_or_null
from equipoise.session import is_local

log = logging.getLogger(__name__)

_JDBC_CONF_PREFIX = "spark.equipoise.jdbc"
_DEFAULT_LIST_TABLES_SQL = (
    "SELECT table_name FROM information_schema.tables WHERE table_type = 'BASE TABLE'"
)
_LIST_TABLES_SQL_BY_DIALECT = {
    "derby": "SELECT tablename FROM sys.systables WHERE tabletype = 'T'",
    "db2": "SELECT tabname FROM syscat.tables WHERE type = 'T'",
    "oracle": "SELECT table_name FROM user_tables",
}
# Strings up to this many bytes are stored as VARCHAR; longer ones use the database's large text type.
_MAX_VARCHAR_LENGTH = 4000
_MIN_VARCHAR_LENGTH = 255
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection options, such as `user` and `password`.

    Both may contain credentials, so they are excluded from `repr` and never logged.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """The database that the settings `spark.equipoise.jdbc.url`, `.user` and `.password` name.

        Without them, a local session gets a new in-memory database that only its process sees.
        """
        jdbc_conf = {
            name: spark.conf.get(f"{_JDBC_CONF_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        }
        if url := jdbc_conf.pop("url"):
            return cls(
                url,
                {name: value for name, value in jdbc_conf.items() if value is not None},
            )
        if not is_local(spark):
            raise RuntimeError(
                f"set {_JDBC_CONF_PREFIX}.url to a database that every executor can reach"
            )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def list_tables(self, spark: SparkSession) -> list[str]:
        query = _LIST_TABLES_SQL_BY_DIALECT.get(
            self.url.split(":")[1], _DEFAULT_LIST_TABLES_SQL
        )
        table_names = self._reader(spark).option("query", query).load().collect()
        return sorted(name.lower() for (name,) in table_names)

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_col: str,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the integer column `partition_col`.

        The outer ranges are unbounded and the first includes nulls, so every row is read exactly once.
        If `columns` is given, only those columns are fetched.
        """
        reader = self._reader(spark).option("dbtable", table)
        lower_bound, upper_bound = (
            reader.load().agg(F.min(partition_col), F.max(partition_col)).first()
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        df = reader.load()
        return df.select(
            *(F.col(name).alias(name, metadata={}) for name in columns or df.columns)
        )

    def load(self, rows: DataFrame, prefix: str) -> str:
        """Write `rows` to a uniquely named table, so that nothing is overwritten, and return its name."""
        table = f"{prefix}_{uuid.uuid4().hex[:16]}"
        self.replace(rows, table)
        return table

    def replace(self, rows: DataFrame, table: str) -> None:
        """Create or overwrite `table` with `rows`. NaN and infinite values are written as null.

        A task that commits and then loses its executor is retried and inserts duplicates, so the
        row count is verified after each write and the table is rewritten on a mismatch.
        """
        float_cols = [
            f.name
            for f in rows.schema
            if isinstance(f.dataType, (DoubleType, FloatType))
        ]
        string_cols = [
            f.name for f in rows.schema if isinstance(f.dataType, StringType)
        ]
        # Spark binds nulls as its default text type, which some databases reject for a VARCHAR column.
        length_exprs = [
            F.when(F.count(name) == F.count("*"), F.max(F.octet_length(name)))
            for name in string_cols
        ]
        expected_count, *max_lengths = rows.agg(F.count("*"), *length_exprs).first()
        varchar_defs = [
            f"`{name}` VARCHAR({max(length, _MIN_VARCHAR_LENGTH)})"
            for name, length in zip(string_cols, max_lengths)
            if length is not None and length <= _MAX_VARCHAR_LENGTH
        ]
        writer = (
            rows.withColumns({name: finite_or_null(F.col(name)) for name in float_cols})
            .write.format("jdbc")
            .mode("overwrite")
            .options(
                url=self.url,
                dbtable=table,
                numPartitions=self.connections,
                batchsize=10_000,
            )
        )
        if varchar_defs:
            writer = writer.option("createTableColumnTypes", ", ".join(varchar_defs))
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.options(**self.options).save()
            actual_count = self._count(rows.sparkSession, table)
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise RuntimeError(f"{table} did not receive each row exactly once")

    def _count(self, spark: SparkSession, table: str) -> int:
        reader = self._reader(spark).option(
            "query", f"SELECT COUNT(*) AS stored FROM {table}"
        )
        return int(reader.load().first()[0])

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(url=self.url, fetchsize=10_000)
        return reader.options(**self.options)
