"""Read and validate the study's input tables, each stored as a Parquet dataset in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from equipoise.study import STUDY_SPEC, CohortSpec

AllowedTypes = tuple[type[DataType], ...]


class SchemaError(ValueError):
    """Raised when a required column is missing, is ambiguous or has an unsupported type."""


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def require_columns(
    df: DataFrame, required_types: Mapping[str, AllowedTypes]
) -> DataFrame:
    """Validate column names (case-insensitively) and types, and rename columns to the required casing.

    All errors are reported together, before any data is read.
    """
    errors, renames = [], {}
    for name, allowed_types in required_types.items():
        matches = [field for field in df.schema if field.name.lower() == name.lower()]
        if not matches:
            errors.append(f"{name} is missing")
        elif len(matches) > 1:
            errors.append(f"{name} occurs {len(matches)} times")
        elif not isinstance(matches[0].dataType, allowed_types):
            expected = " or ".join(data_type.typeName() for data_type in allowed_types)
            errors.append(
                f"{name} is {matches[0].dataType.simpleString()}, not {expected}"
            )
        else:
            renames[matches[0].name] = name
    if errors:
        raise SchemaError("unusable table: " + "; ".join(errors))
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def require_cohort_columns(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, scored: bool = False
) -> DataFrame:
    """Validate that `df` has the columns defined by `spec`, including the score column if `scored`."""
    required_types: dict[str, AllowedTypes] = dict.fromkeys(spec.columns, (AtomicType,))
    required_types[spec.treatment] = (StringType,)
    required_types[spec.index_time] = (TimestampNTZType, TimestampType, DateType)
    if scored:
        required_types[spec.score] = (DoubleType,)
    return require_columns(df, required_types)
