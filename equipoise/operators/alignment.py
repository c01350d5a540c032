"""Joins that align the scores of two models by case key or by covariate profile."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.functions.scores import (
    abs_difference,
    class_probability,
    finite_or_null,
    is_finite,
)
from equipoise.operators.ranks import with_ranks
from equipoise.plans.joins import tiled_join
from equipoise.study import PROFILE


@dataclass(frozen=True, eq=False)
class ModelScores:
    """One model's score table, with one row per `key`. `name` prefixes its columns in joins."""

    name: str
    rows: DataFrame
    score: Column
    key: str = "case_id"
    profile: Sequence[str] = PROFILE

    @classmethod
    def cloglog(cls, df: DataFrame, key: str = "case_id") -> ModelScores:
        """Wrap a table whose `pscore` is the probability of response 0."""
        return cls("cloglog", df, F.col("pscore"), key)

    @classmethod
    def logit(cls, df: DataFrame, key: str = "case_id") -> ModelScores:
        """Wrap a table with a `probability` per label, using the probability of response 0 as the score."""
        return cls("logit", df, class_probability(df, 0), key)

    @property
    def key_name(self) -> str:
        return f"{self.name}_{self.key}"

    @property
    def score_name(self) -> str:
        return f"{self.name}_score"

    @property
    def rank_name(self) -> str:
        return f"{self.name}_rank"

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the given columns, followed by the score under its prefixed name."""
        return self.rows.select(*columns, self.score.alias(self.score_name))


def align_by_profile(left: ModelScores, right: ModelScores) -> DataFrame:
    """Left join the two score tables on their covariate profile.

    A profile with m left and k right rows produces m * k rows. Statistics over these pairs can be
    computed without materializing them: see `equipoise.operators.profile_pairs`.
    """
    side_dfs = [
        side.select(*left.profile, F.col(side.key).alias(side.key_name))
        for side in (left, right)
    ]
    joined_df = tiled_join(*side_dfs, left.profile, "left")
    return joined_df.select(
        left.key_name, right.key_name, left.score_name, right.score_name
    )


def preview_by_profile(
    left: ModelScores, right: ModelScores, limit: int = 100
) -> DataFrame:
    """Return the first rows of `align_by_profile`, ordered by both keys, without computing the entire join."""
    left_df = (
        left.select(*left.profile, F.col(left.key).alias(left.key_name))
        .orderBy(left.key_name)
        .limit(limit)
    )
    right_df = right.select(*left.profile, F.col(right.key).alias(right.key_name))
    keys = [left.key_name, right.key_name]
    matched_df = (
        right_df.join(F.broadcast(left_df), list(left.profile))
        .orderBy(*keys)
        .limit(limit)
    )
    # Both sides have at most `limit` rows in one partition, so the sort-merge join needs no shuffle.
    joined_df = left_df.join(
        matched_df.select(*keys, right.score_name).hint("merge"), left.key_name, "left"
    )
    return (
        joined_df.select(*keys, left.score_name, right.score_name)
        .orderBy(*keys)
        .limit(limit)
    )


def compute_profile_fanout(left: ModelScores, right: ModelScores) -> DataFrame:
    """Count the profiles and their join output rows for each combination of left and right row counts."""
    count_cols = [f"{side.name}_rows" for side in (left, right)]
    tagged_df = left.rows.select(*left.profile, F.lit(True).alias("is_left"))
    tagged_df = tagged_df.union(right.rows.select(*left.profile, F.lit(False)))
    counts_df = tagged_df.groupBy(*left.profile).agg(
        F.count_if("is_left").alias(count_cols[0]),
        F.count_if(~F.col("is_left")).alias(count_cols[1]),
    )
    joined_rows = (
        F.count("*") * F.col(count_cols[0]) * F.greatest(count_cols[1], F.lit(1))
    )
    return counts_df.groupBy(*count_cols).agg(
        F.count("*").alias("profile_count"), joined_rows.alias("joined_rows")
    )


def pair_cases(
    left: ModelScores, right: ModelScores, carry: Sequence[str] = ()
) -> DataFrame:
    """Join the cases that have a finite score in both tables, keeping the left table's `carry` columns."""
    joined_df = left.select(left.key, *carry).join(
        right.select(F.col(right.key).alias(left.key)), left.key
    )
    return joined_df.where(is_finite(left.score_name) & is_finite(right.score_name))


def rank_cases(left: ModelScores, right: ModelScores) -> DataFrame:
    """Return the paired cases with their rank under each model and the absolute rank difference."""
    rank_cols = {side.score_name: side.rank_name for side in (left, right)}
    ranked_df = with_ranks(pair_cases(left, right), rank_cols)
    return ranked_df.withColumn(
        "rank_diff", abs_difference(left.rank_name, right.rank_name)
    )


def reconcile_cases(left: ModelScores, right: ModelScores) -> DataFrame:
    """Full outer join the cases, adding the absolute score difference and a reconciliation `status`."""
    profiles = [F.col(f"{side.name}_profile") for side in (left, right)]
    left_df, right_df = (
        side.rows.select(
            F.col(side.key).alias(left.key),
            F.struct(*left.profile).alias(f"{side.name}_profile"),
            finite_or_null(side.score).alias(side.score_name),
        )
        for side in (left, right)
    )
    abs_diff = abs_difference(left.score_name, right.score_name)
    status = (
        F.when(profiles[1].isNull(), f"{left.name}_only")
        .when(profiles[0].isNull(), f"{right.name}_only")
        .when(profiles[0] != profiles[1], "profile_differs")
        .when(abs_diff.isNull(), "score_missing")
        .otherwise("paired")
    )
    return left_df.join(right_df, left.key, "full").select(
        left.key,
        left.score_name,
        right.score_name,
        abs_diff.alias("abs_diff"),
        status.alias("status"),
    )
