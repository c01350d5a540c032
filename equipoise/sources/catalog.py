"""Catalog table helpers. Tables use the session's default format unless one is specified."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it doesn't exist, storing its tables under `location` if given."""
    location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
    )


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(table)}")


def replace_table(
    df: DataFrame, table: str, file_format: str | None = None
) -> DataFrame:
    """Create or overwrite `table` with `df` and return the saved table."""
    spark = df.sparkSession
    namespace = table.rpartition(".")[0]
    if namespace:
        create_namespace(spark, namespace)
    # Overwrite mode drops the existing table, but fails if `df` still reads from it.
    df.write.saveAsTable(table, format=file_format, mode="overwrite")
    return spark.table(table)


def append_to_table(df: DataFrame, table: str) -> DataFrame:
    """Append rows by column position, creating the table if it is missing."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        return replace_table(df, table)
    df.write.insertInto(table)
    return spark.table(table)


def resolve_dataframe(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Resolve a job input, given as a DataFrame or a table name, to a DataFrame."""
    return spark.table(source) if isinstance(source, str) else source


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted table names in a namespace, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(namespace)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the row count and column count of each table in the namespace."""
    summaries = []
    for name in list_tables(spark, namespace):
        table_df = spark.table(f"{namespace}.{name}")
        summaries.append(
            table_df.agg(
                F.lit(name.lower()).alias("table_name"),
                F.count("*").alias("row_count"),
                F.lit(len(table_df.columns)).alias("column_count"),
            )
        )
    if not summaries:
        return spark.createDataFrame(
            [], "table_name string, row_count bigint, column_count int"
        )
    return reduce(DataFrame.union, summaries)


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the table's properties, or an empty dict if it doesn't exist."""
    if not spark.catalog.tableExists(table):
        return {}
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(table)}").collect())


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    assignments = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in properties.items()
    )
    spark.sql(
        f"ALTER TABLE {_quote_identifier(table)} SET TBLPROPERTIES ({assignments})"
    )


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
