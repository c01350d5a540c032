"""Filter, sample, split, deduplicate and union rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.functions.days import format_day, is_on_day, parse_day
from equipoise.functions.draws import keyed_uniform
from equipoise.plans.ordered import with_row_number
from equipoise.plans.partitions import colocate_duplicates
from equipoise.study import (
    DEFAULT_SEED,
    DEFAULT_MATCH_RULE,
    STUDY_SPEC,
    CohortSpec,
    MatchRule,
)

TRAIN_SHARE = 0.8


def assign_split(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    train_fraction: float = TRAIN_SHARE,
) -> DataFrame:
    """Add a `split` column, 'train' or 'test', that is deterministic across jobs and runs for a given key and seed."""
    is_train = keyed_uniform("split", seed, [key]) < train_fraction
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def count_splits(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the train and test row counts, plus any extra aggregates."""
    split_counts = [
        F.count_if(F.col("split") == name).alias(f"{name}_rows")
        for name in ("train", "test")
    ]
    return df.agg(*split_counts, *extra_aggs)


def sample_rows(
    df: DataFrame, key: Sequence[str], fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic Bernoulli sample that is independent of row order and partitioning."""
    return df.where(keyed_uniform("sample", seed, key) < fraction)


def trim_scores(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Keep rows whose score satisfies positivity (both arms are possible), as caliper matching requires."""
    return df.where(rule.keeps(spec.score))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `copies`."""
    return (
        colocate_duplicates(df).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )


def extract_day(df: DataFrame, day: str, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Return the distinct rows for a day such as '01OCT2018', numbered in cohort, time and subject order."""
    day_df = df.where(is_on_day(F.col(spec.index_time), parse_day(day))).select(
        *spec.columns
    )
    sort_keys = [*spec.cohort, spec.index_time, spec.subject]
    numbered = with_row_number(day_df.distinct(), [], sort_keys, "sort_position")
    return numbered.select(
        *spec.columns, format_day(spec.day).alias("day_text"), "sort_position"
    )


def union_by_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named tables, matching column names case-insensitively.

    Missing columns are filled with nulls. `source_table` records which table each row came from.
    """
    tagged_dfs = [
        table.toDF(*map(str.lower, table.columns)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
