"""Statistics over all pairs of two models' rows that share a profile, without materializing the pairs.

A profile with a million rows in each table has a trillion pairs. Each row appears in one pair per matching
row in the other table, so ranks and distributions can be computed by weighting rows by their match count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.functions.recode import any_null
from equipoise.functions.scores import abs_difference, is_finite
from equipoise.operators.alignment import ModelScores
from equipoise.operators.distributions import (
    PrecomputedSpreads,
    histogram,
    estimate_kernel_density,
    aggregate_spread,
)
from equipoise.operators.kendall import (
    count_pairs,
    count_ties,
    estimate_tau_from_grid,
    testable_tau,
    with_tau_statistics,
)
from equipoise.operators.ranks import ScoreOrder
from equipoise.operators.wide_profiles import compute_wide_net_concordance
from equipoise.plans.buckets import compute_quantile_cuts, with_buckets
from equipoise.plans.joins import Lookup, tiled_join, with_group_aggregates
from equipoise.plans.ordered import with_row_number
from equipoise.plans.staging import materialize, materialize_with_metrics
from equipoise.session import task_rows

# Maximum points generated per input row, across all profiles, before any profile is treated as wide.
_POINTS_PER_ROW = 8
# Generating, shuffling and sorting one point costs about as much as this many running-count entries.
_ENTRIES_PER_POINT = 16
_BUCKETS_PER_TOLERANCE = 5


class ProfilePairs:
    """Pairs of left and right rows with equal covariates and finite scores on both sides.

    pair_count: the number of pairs.
    joined_rows: the row count of the left join on the profile, regardless of scores.
    """

    def __init__(self, left: ModelScores, right: ModelScores) -> None:
        self.left = left
        self.right = right
        self._spark = left.rows.sparkSession
        weighted, metrics = materialize_with_metrics(
            _union_with_pair_weights(left, right),
            joined=F.sum(F.when(_is_left(), F.greatest("right_rows", F.lit(1)))),
            pairs=F.sum(F.when(_is_left(), F.col("weight"))),
            most_partners=F.max(F.when(F.isnull("only_y"), F.col("weight"))),
            varied_pairs=F.sum(
                F.when(_is_left() & F.isnull("only_y"), F.col("weight"))
            ),
            **{f"{axis}_rows": F.count_if(_is_paired(axis)) for axis in ("x", "y")},
            **{axis: aggregate_spread(_is_paired(axis)) for axis in ("x", "y")},
        )
        self.joined_rows = metrics["joined"]
        self.pair_count = metrics["pairs"]
        self._axis_rows = {axis: metrics[f"{axis}_rows"] for axis in ("x", "y")}
        self._score_rows = sum(self._axis_rows.values())
        self._most_partners = metrics["most_partners"]
        self._varied_pairs = metrics["varied_pairs"]
        self._spreads = PrecomputedSpreads(
            self._spark, "model", {left.name: metrics["x"], right.name: metrics["y"]}
        )
        self._scores = weighted.where("weight > 0").drop("right_rows")

    def histogram(self, bins: int = 20) -> DataFrame:
        """Return a pair-weighted histogram of each model's scores, with equal-width bins over its own range."""
        return histogram(
            self._by_model(), ["model"], bins, self._spreads
        ).withColumnRenamed("weight", "pair_count")

    def density(self, points: int = 200) -> DataFrame:
        """Return a pair-weighted kernel density estimate of each model's scores."""
        return estimate_kernel_density(
            self._by_model(), ["model"], points, spreads=self._spreads
        )

    def agreement(self) -> DataFrame:
        """Return one row with Kendall's `tau` over the pairs, `z` and `p_value`, or nulls if the test is undefined."""
        stats = with_tau_statistics(self._count_couples())
        return stats.select(testable_tau().alias("tau"), "z", "p_value")

    def approx_agreement(self, tolerance: float = 0.01) -> DataFrame:
        """Return one row with `tau` estimated to within `tolerance` by bucketing scores into a fixed-size grid.

        Only pairs of points that become tied by bucketing can be miscounted. The grid's marginals bound
        the error. Falls back to the exact computation if that bound exceeds the tolerance.
        """
        scores = self._scores.withColumns(
            {axis: F.when(F.col("axis") == axis, F.col("score")) for axis in ("x", "y")}
        )
        cuts = compute_quantile_cuts(
            scores, self._axis_rows, math.ceil(_BUCKETS_PER_TOLERANCE / tolerance)
        )
        bucketed = with_buckets(scores, cuts | {"only_y": cuts["y"]})
        quantized = bucketed.withColumns(
            {
                "score": F.coalesce("x_bucket", "y_bucket"),
                "only_y": F.col("only_y_bucket"),
            }
        )
        # After quantization, a profile has at most one distinct score per bucket.
        points = _single_score_points(quantized).union(
            _explode_score_points(
                _count_rows_by_score(quantized.where(F.isnull("only_y")))
            )
        )
        cells = points.groupBy("x", "y").agg(F.sum("weight").alias("weight")).toArrow()
        tau, error_bound = estimate_tau_from_grid(
            *(column.to_numpy() for column in cells.columns)
        )
        if error_bound > tolerance:
            return self.agreement().select("tau")
        return self._spark.range(1, numPartitions=1).select(
            F.lit(tau).cast("double").alias("tau")
        )

    def top_disagreements(self, count: int = 10) -> DataFrame:
        """Return the pairs with the largest rank differences, with their covariates and position (`place`).

        A left row differs most from its profile's lowest or highest right rank. This prunes the input to a
        few candidate profiles, and a few left rows within them, before any pairs are generated.
        """
        left = self.left
        right = self.right
        rank = F.col("rank")
        ranked = self._ranked()
        left_df = ranked.where(_is_left())
        right_df = ranked.where(~_is_left())
        rank_bounds = F.broadcast(_top_disagreeing_profiles(ranked, count))
        max_rank_diff = F.greatest(rank - F.col("lowest"), F.col("highest") - rank)
        candidates = (
            left_df.join(rank_bounds, "profile")
            .orderBy(max_rank_diff.desc(), "key")
            .limit(count)
        )

        sort_keys = [F.desc("rank_diff"), F.asc(left.key_name), F.asc(right.key_name)]
        top_pairs = (
            _rename_for_side(right_df, right)
            .join(F.broadcast(_rename_for_side(candidates, left)), "profile")
            .withColumn("rank_diff", abs_difference(left.rank_name, right.rank_name))
            .orderBy(*sort_keys)
            .limit(count)
            .withColumn("place", F.row_number().over(Window.orderBy(*sort_keys)))
        )
        covariates = left.rows.select(
            F.col(left.key).alias(left.key_name), *left.profile
        )
        return covariates.join(F.broadcast(top_pairs), left.key_name).select(
            *("place", left.key_name, right.key_name, *left.profile),
            *(
                left.score_name,
                right.score_name,
                left.rank_name,
                right.rank_name,
                "rank_diff",
            ),
        )

    def _ranked(self) -> DataFrame:
        scores = self._scores.drop("only_y")
        order = ScoreOrder(
            scores, self._score_rows, ["score"], {"pairs": F.col("weight")}, by=["axis"]
        )
        cumulative = order.with_weight_below(scores, "score")
        return materialize(
            cumulative.select(*scores.columns, (F.col("pairs_below") + 1).alias("rank"))
        )

    def _by_model(self) -> DataFrame:
        return self._scores.withColumn(
            "model", F.when(_is_left(), self.left.name).otherwise(self.right.name)
        )

    def _count_couples(self) -> DataFrame:
        """Compute the concordance and tie counts required for tau.

        A model's score is determined by the profile, so a left row usually maps to one weighted point.
        Other profiles cross join their distinct scores. If that would generate too many points overall,
        a profile is treated as *wide* when its points cost more than comparing it with every row.
        """
        scores = self._scores
        max_task_rows = task_rows(self._spark)
        single_points = _single_score_points(scores)
        multi_scores = scores.where(F.isnull("only_y"))
        max_points = max(_POINTS_PER_ROW * self._score_rows, max_task_rows)
        if self._varied_pairs <= max_points and self._most_partners**2 <= max_task_rows:
            return count_pairs(
                single_points.union(
                    _explode_score_points(multi_scores.withColumn("rows", F.lit(1)))
                )
            )

        multi_scores = materialize(_count_rows_by_score(multi_scores))
        point_count = F.col("points")
        sizes = multi_scores.groupBy("profile").agg(
            (F.count_if(_is_left()) * F.count_if(~_is_left())).alias("points")
        )
        is_costly = point_count * _ENTRIES_PER_POINT > self._score_rows
        sizes, metrics = materialize_with_metrics(
            sizes, points=F.sum(point_count), costly=F.count_if(is_costly)
        )
        if metrics["points"] <= max_points or not metrics["costly"]:
            return count_pairs(single_points.union(_join_score_points(multi_scores)))

        numbered = with_row_number(sizes.where(is_costly), [], ["profile"], "entry")
        wide_lookup = Lookup(
            numbered.select("profile", (F.col("entry") - 1).alias("entry"))
        )
        counts = count_pairs(
            single_points.union(
                _join_score_points(
                    wide_lookup.attach(multi_scores, ["profile"], "anti")
                )
            )
        )
        net_concordance = (
            counts.select("lead")
            .union(
                compute_wide_net_concordance(_count_rows_by_score(scores), wide_lookup)
            )
            .agg(F.sum("lead"))
        )
        return count_ties(scores).withColumn("lead", net_concordance.scalar())


def _union_with_pair_weights(left: ModelScores, right: ModelScores) -> DataFrame:
    """Union both tables, tagging left rows with `axis` 'x' and right rows with 'y'.

    `profile` is the minimum left key in the row's profile, and `weight` is the row's pair count.
    `only_y` is the profile's right score if it has exactly one distinct value, and null otherwise.
    """
    left_df, right_df = (
        side.select(*left.profile, F.lit(axis), side.key).toDF(
            *left.profile, "axis", "key", "score"
        )
        for side, axis in ((left, "x"), (right, "y"))
    )
    x, y = (
        F.when(is_finite("score") & (F.col("axis") == axis), F.col("score"))
        for axis in ("x", "y")
    )
    # Follow join semantics: a null covariate never matches.
    with_stats = with_group_aggregates(
        left_df.union(right_df.where(~any_null(left.profile))),
        left.profile,
        profile=F.min(F.when(_is_left(), F.col("key"))),
        right_rows=F.count_if(~_is_left()),
        x_count=F.count(x),
        y_count=F.count(y),
        y_min=F.min(y),
        y_max=F.max(y),
    )
    return with_stats.select(
        *("profile", "axis", "key", "score", "right_rows"),
        F.when(x.isNotNull(), F.col("y_count"))
        .when(y.isNotNull(), F.col("x_count"))
        .alias("weight"),
        F.when(F.col("y_min") == F.col("y_max"), F.col("y_min")).alias("only_y"),
    )


def _is_left() -> Column:
    return F.col("axis") == "x"


def _is_paired(axis: str) -> Column:
    return (F.col("axis") == axis) & (F.col("weight") > 0)


def _top_disagreeing_profiles(ranked: DataFrame, count: int) -> DataFrame:
    """Return the top `count` profiles by maximum rank difference, with their `lowest` and `highest` right rank."""
    rank = F.col("rank")
    profiles = ranked.groupBy("profile").agg(
        F.min(F.when(~_is_left(), rank)).alias("lowest"),
        F.max(F.when(~_is_left(), rank)).alias("highest"),
        F.min(F.when(_is_left(), F.struct(rank, "key"))).alias("bottom"),
        F.min(F.when(_is_left(), F.struct((-rank).alias("negated"), "key"))).alias(
            "top"
        ),
    )
    # Negate the differences so that the largest sorts first, with ties broken by the smallest key.
    upward_diff = F.struct(
        (F.col("bottom.rank") - F.col("highest")).alias("negated"),
        F.col("bottom.key").alias("key"),
    )
    downward_diff = F.struct(
        (F.col("lowest") + F.col("top.negated")).alias("negated"),
        F.col("top.key").alias("key"),
    )
    return (
        profiles.orderBy(F.least(upward_diff, downward_diff))
        .limit(count)
        .select("profile", "lowest", "highest")
    )


def _count_rows_by_score(scores: DataFrame) -> DataFrame:
    return scores.groupBy("profile", "axis", "score").agg(F.count("*").alias("rows"))


def _select_axis(score_counts: DataFrame, axis: str) -> DataFrame:
    scores = score_counts.where(F.col("axis") == axis)
    return scores.select(
        "profile", F.col("score").alias(axis), F.col("rows").alias(f"{axis}_rows")
    )


def _single_score_points(scores: DataFrame) -> DataFrame:
    return scores.where(_is_left() & F.isnotnull("only_y")).selectExpr(
        "score AS x", "only_y AS y", "weight"
    )


def _join_score_points(score_counts: DataFrame) -> DataFrame:
    """Cross join the left and right scores within each profile to produce weighted points."""
    paired = tiled_join(
        _select_axis(score_counts, "x"),
        _select_axis(score_counts, "y"),
        ["profile"],
        "inner",
    )
    return paired.select("x", "y", (F.col("x_rows") * F.col("y_rows")).alias("weight"))


def _explode_score_points(scores: DataFrame) -> DataFrame:
    """Produce the same points as `_join_score_points` in one shuffle, for profiles known to have few scores."""
    score_lists = (
        F.collect_list(F.when(F.col("axis") == axis, F.struct("score", "rows"))).alias(
            axis
        )
        for axis in "xy"
    )
    paired = (
        scores.groupBy("profile")
        .agg(*score_lists)
        .withColumn("x", F.explode("x"))
        .withColumn("y", F.explode("y"))
    )
    return paired.selectExpr(
        "x.score AS x", "y.score AS y", "x.rows * y.rows AS weight"
    )


def _rename_for_side(ranked: DataFrame, side: ModelScores) -> DataFrame:
    names = ["profile", side.key_name, side.score_name, side.rank_name]
    return ranked.select("profile", "key", "score", "rank").toDF(*names)
