"""Exact Kendall's tau-b without enumerating row pairs.

Both scores are bucketed, which partitions the points into a grid. A discordant pair falls in the same
grid column, in the same grid row but different columns, or in cells that differ on both axes. The first
two cases are counted per strip (grid column or row). The third is solved recursively on the cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.functions.scores import exact_product, is_finite
from equipoise.operators.inversions import count_discordant, count_strip_discordant
from equipoise.plans.buckets import (
    choose_bucket_count,
    is_single_value_bucket,
    compute_quantile_cuts,
    with_buckets,
)
from equipoise.plans.staging import materialize_with_metrics
from equipoise.session import task_rows

PAIR_COUNT_COLUMNS = ("concordant", "discordant", "tied_x", "tied_y", "tied_both")
_COUNT_TYPE = "decimal(38, 0)"


def compute_kendall_tau(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `size`, the `PAIR_COUNT_COLUMNS`, `tau`, `z` and `p_value` for each group.

    Only rows where both scores are finite are included. Pair counts are null if they overflow 64 bits;
    the statistics remain valid at any size.
    """
    points = df.select(
        *by, F.col(x).alias("x"), F.col(y).alias("y"), F.lit(1).alias("weight")
    )
    stats = with_tau_statistics(
        count_pairs(points.where(is_finite("x") & is_finite("y")), by)
    )
    counts = [F.col(name).try_cast("bigint").alias(name) for name in PAIR_COUNT_COLUMNS]
    return stats.select(*by, "size", *counts, "tau", "z", "p_value")


def count_pairs(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count concordant, discordant and tied pairs of (`x`, `y`) points, each point representing `weight` rows.

    Returns the `PAIR_COUNT_COLUMNS`, the `count_ties` totals, and `lead` (concordant minus discordant).
    """
    points, metrics = materialize_with_metrics(
        _merge_duplicate_points(points, by), rows=F.count("*")
    )
    joint_ties = points.where("weight > 1").select(
        *by, _n_choose_2(F.col("weight")).alias("tied_both")
    )
    marginals = points.select(
        *by, "weight", F.expr("stack(2, 'x', x, 'y', y) AS (axis, score)")
    )
    term_dfs = [
        _tie_terms(marginals, by),
        joint_ties,
        _discordant_terms(points, metrics["rows"], by),
    ]
    terms = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), term_dfs
    )
    untied = (
        _n_choose_2(F.col("size"))
        - F.col("tied_x")
        - F.col("tied_y")
        + F.col("tied_both")
    )
    counts = _sum_terms(terms, by).withColumn(
        "concordant", untied - F.col("discordant")
    )
    return counts.withColumn("lead", F.col("concordant") - F.col("discordant"))


def count_ties(marginals: DataFrame) -> DataFrame:
    """Compute `size`, tied pairs and tied triples from the `weight` of each `score` on `axis` 'x' and 'y'."""
    return _sum_terms(_tie_terms(marginals, ()), ())


def with_tau_statistics(counts: DataFrame) -> DataFrame:
    """Add tau-b and its z-test for independence, with Kendall's correction for ties."""
    size = F.col("size").cast("double")
    net_concordance = F.col("lead").cast("double")
    triples = size * (size - 1) * (size - 2)
    untied_triples = (triples - F.col("triples_x")) * (triples - F.col("triples_y"))
    variance = untied_triples / (9 * triples) + 2 * tau_denominator() ** 2 / (
        size * (size - 1)
    )
    z = F.when(
        (size >= 3) & (tau_denominator() > 0), net_concordance / F.sqrt(variance)
    )
    erfc = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.abs("z") / math.sqrt(2),
    )
    stats = counts.withColumns(
        {"tau": F.try_divide(net_concordance, tau_denominator()), "z": z}
    )
    return stats.withColumn("p_value", F.when(F.isnotnull("z"), erfc.cast("double")))


def estimate_tau_from_grid(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float | None, float]:
    """Return a tau-b estimate and its error bound from the grid cell weights of two bucketed scores.

    Pairs within an odd-numbered bucket are tied. The order within an even-numbered bucket is unknown.
    """

    def sum_pair_counts(counts: np.ndarray) -> float:
        return float(counts @ (counts - 1.0) / 2)

    if weights.sum() < 3:
        return None, 0.0
    total_pairs = sum_pair_counts(weights.sum(keepdims=True))
    marginals = [np.bincount(buckets, weights) for buckets in (x, y)]
    cross_bucket = [
        float(marginal @ (marginal.sum() - marginal) / 2) for marginal in marginals
    ]
    unknown = [sum_pair_counts(marginal[::2]) for marginal in marginals]
    min_denom = math.sqrt(math.prod(cross_bucket))
    max_denom = math.sqrt(math.prod(np.add(cross_bucket, unknown)))
    if not min_denom:
        return None, math.inf if max_denom else 0.0
    net_concordance = (
        sum(cross_bucket)
        - total_pairs
        + sum_pair_counts(weights)
        - 2 * count_discordant(x, y, weights)
    )
    tau = min(max(net_concordance / max_denom, -1.0), 1.0)
    return tau, (abs(net_concordance) + sum(unknown)) / min_denom - abs(tau)


def testable_tau() -> Column:
    """Return `tau` where its test is defined, which requires three rows. With two, tau can only be -1 or 1."""
    return F.when(F.isnotnull("z"), F.col("tau"))


def tau_denominator() -> Column:
    """Return the tau-b denominator: the geometric mean of the two scores' untied pair counts."""
    untied_x, untied_y = (
        _n_choose_2(F.col("size")) - F.col(tied) for tied in ("tied_x", "tied_y")
    )
    return F.sqrt(untied_x.cast("double") * untied_y.cast("double"))


def _discordant_terms(
    points: DataFrame, point_count: int, by: Sequence[str]
) -> DataFrame:
    """Return one row per strip, with partial `discordant` counts that sum to the group total."""
    spark, strips = points.sparkSession, []

    def add_strips(df: DataFrame, bucket: Column, x: str = "x") -> None:
        key = F.struct(F.lit(len(strips)).alias("kind"), bucket.alias("bucket")).alias(
            "strip"
        )
        strips.append(
            df.select(*by, key, F.col(x).cast("double").alias("x"), "y", "weight")
        )

    num_buckets = choose_bucket_count(spark, point_count)
    while True:
        bucketed = with_buckets(
            points,
            compute_quantile_cuts(
                points, {"x": point_count, "y": point_count}, num_buckets
            ),
        )
        add_strips(bucketed.where(~is_single_value_bucket("x")), F.col("x_bucket"))
        add_strips(
            bucketed.where(~is_single_value_bucket("y")),
            F.col("y_bucket"),
            x="x_bucket",
        )
        cells = _merge_duplicate_points(
            bucketed.withColumns({"x": F.col("x_bucket"), "y": F.col("y_bucket")}), by
        )
        if num_buckets == 2 or (2 * num_buckets) ** 2 <= task_rows(spark):
            add_strips(cells, F.lit(0))
            break
        points, metrics = materialize_with_metrics(cells, rows=F.count("*"))
        point_count = metrics["rows"]
        num_buckets = max(
            min(choose_bucket_count(spark, point_count), num_buckets // 4), 2
        )

    schema = points.select(
        *by, F.lit(None).cast(_COUNT_TYPE).alias("discordant")
    ).schema.toNullable()
    grouped_strips = reduce(DataFrame.union, strips).groupBy(*by, "strip")
    return grouped_strips.applyInArrow(
        lambda strip: count_strip_discordant(strip, by), schema
    )


def _tie_terms(marginals: DataFrame, by: Sequence[str]) -> DataFrame:
    score_weights = marginals.groupBy(*by, "axis", "score").agg(
        F.sum("weight").alias("weight")
    )
    weight = F.col("weight")
    terms = [F.when(F.col("axis") == "x", weight).alias("size")]
    for axis in ("x", "y"):
        is_tied = (F.col("axis") == axis) & (weight > 1)
        triples = weight.cast("double") * (weight - 1) * (weight - 2)
        terms.append(F.when(is_tied, _n_choose_2(weight)).alias(f"tied_{axis}"))
        terms.append(F.when(is_tied, triples).alias(f"triples_{axis}"))
    return score_weights.select(*by, *terms)


def _merge_duplicate_points(points: DataFrame, by: Sequence[str]) -> DataFrame:
    scores = [F.col(name).cast("double").alias(name) for name in ("x", "y")]
    return points.groupBy(*by, *scores).agg(F.sum("weight").alias("weight"))


def _sum_terms(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in terms.columns
        if name not in by
    ]
    return terms.groupBy(*by).agg(*sums)


def _n_choose_2(count: Column) -> Column:
    """Return count * (count - 1) / 2. The even factor is halved first because division would lose precision."""
    half = F.shiftright(count, 1)
    return exact_product(half, count - 1 + count % 2)
