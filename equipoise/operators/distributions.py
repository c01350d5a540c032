"""Score distributions as plot-ready tables: histograms, kernel densities and quantiles.

Each function takes rows with a finite `score` and summarizes them grouped by the `by` columns.
Where there is a `weight` column, it is treated as a frequency weight.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.functions.scores import is_finite
from equipoise.plans.joins import Lookup
from equipoise.session import get_shuffle_partitions
from equipoise.study import STUDY_SPEC, CohortSpec

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Beyond this many bandwidths the Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39
# Replacing the scores in each bin of 1/64 bandwidth with their mean changes a density by under 0.2% of its peak.
_BINS_PER_BANDWIDTH = 64


def select_arm_scores(df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Select the finite score of every distinct treated or control row, with its cohort and `arm`."""
    valid_df = df.where(spec.has_arm & is_finite(spec.score))
    subjects_df = valid_df.select(*spec.identity, spec.treatment, spec.score).distinct()
    score = F.col(spec.score).alias("score")
    weight = F.lit(1).alias("weight")
    return subjects_df.select(*spec.cohort, spec.arm.alias("arm"), score, weight)


def aggregate_spread(condition: Column | None = None) -> Column:
    """Aggregate the rows matching `condition` into a struct of score statistics.

    The fields are the minimum (`low`), maximum (`high`), total weight (`size`) and sum of squared
    deviations (`squares`). Spark has no weighted variance, so `squares` is derived from two unweighted
    covariances.
    """
    score, weight = (
        F.col(name) if condition is None else F.when(condition, F.col(name))
        for name in ("score", "weight")
    )
    size = F.sum(weight.cast("double"))
    mean = F.try_divide(F.sum(weight * score), size)
    sum_sq = F.count(score) * (
        F.covar_pop(weight * score, score) - mean * F.covar_pop(weight, score)
    )
    return F.struct(
        F.min(score).alias("low"),
        F.max(score).alias("high"),
        size.alias("size"),
        sum_sq.alias("squares"),
    )


class PrecomputedSpreads:
    """`aggregate_spread` results for a few groups from an earlier pass. Attaches like a `Lookup`, without a join."""

    def __init__(
        self, spark: SparkSession, key: str, spreads: Mapping[str, Mapping[str, float]]
    ) -> None:
        non_empty = {name: spread for name, spread in spreads.items() if spread}
        schema = "map<string, struct<low: double, high: double, size: double, squares: double>>"
        self._spreads = F.from_json(F.lit(json.dumps(non_empty)), schema)
        self.table = spark.range(1, numPartitions=1).select(
            F.explode(self._spreads).alias(key, "spread")
        )

    def attach(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        return df.withColumn("spread", F.try_element_at(self._spreads, F.col(*on)))


def histogram(
    df: DataFrame,
    by: Sequence[str],
    bins: int = 20,
    spreads: PrecomputedSpreads | None = None,
) -> DataFrame:
    """Sum `weight` in equal-width bins over each group's score range. The last bin includes its upper edge."""
    spreads = spreads or _build_spread_lookup(df, by)
    padding = F.when(F.col("spread.low") == F.col("spread.high"), 0.5).otherwise(0.0)
    bounds = {
        "low": F.col("spread.low") - padding,
        "high": F.col("spread.high") + padding,
    }
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    score_bin = F.least(
        F.floor(F.try_divide(F.col("score") - low, span) * bins) + 1, F.lit(bins)
    )
    binned_df = (
        spreads.attach(df, by)
        .withColumns(bounds)
        .withColumn("bin_no", score_bin.cast("int"))
    )
    all_bins_df = spreads.table.withColumns(bounds).withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*by, "bin_no", "low", "high")
        .agg(F.zeroifnull(F.sum("weight")).alias("weight"))
        .select(
            *by,
            "bin_no",
            (low + span * (bin_no - 1) / bins).alias("lower_edge"),
            (low + span * bin_no / bins).alias("upper_edge"),
            "weight",
        )
    )


def estimate_kernel_density(
    df: DataFrame,
    by: Sequence[str],
    num_points: int = 200,
    exact: bool = True,
    spreads: PrecomputedSpreads | None = None,
) -> DataFrame:
    """Estimate a Gaussian KDE with Scott's bandwidth, on a grid extending three bandwidths past the score range.

    Unless `exact`, scores are binned first, so that the cost of evaluating the kernel doesn't grow with
    the row count. Groups with fewer than two distinct scores have no density.
    """
    spreads = spreads or _build_spread_lookup(df, by)
    score = F.col("score")
    weight = F.col("weight")
    bandwidth = F.col("bandwidth")
    grid_cols = [*by, "start", "step", "bandwidth"]
    bin_key = (
        score
        if exact
        else F.floor((score - F.col("start")) / bandwidth * _BINS_PER_BANDWIDTH)
    )
    bin_mean = F.min(score) if exact else F.sum(score * weight) / F.sum(weight)
    binned_df = (
        _with_grid(spreads.attach(df, by), num_points)
        .groupBy(*grid_cols, bin_key.alias("pool"))
        .agg(bin_mean.alias("score"), F.sum(weight).alias("weight"))
    )
    if exact:
        # Each row is about to be exploded, which AQE can't account for when it coalesces partitions.
        binned_df = binned_df.repartition(
            get_shuffle_partitions(df.sparkSession), *by, "pool"
        )

    grid_position = (score - F.col("start")) / F.col("step")
    radius = bandwidth * _KERNEL_CUTOFF / F.col("step")
    first_point = F.greatest(F.floor(grid_position - radius), F.lit(0)).cast("int")
    last_point = F.least(F.ceil(grid_position + radius), F.lit(num_points - 1)).cast(
        "int"
    )
    grid_score = F.col("start") + F.col("step") * F.col("point")
    z = (grid_score - score) / bandwidth
    kernels_df = binned_df.withColumn(
        "point", F.explode(F.sequence(first_point, last_point))
    )
    kernels_df = kernels_df.select(
        *by, "point", (weight * F.exp(z * z * -0.5)).alias("kernel")
    )
    all_points_df = spreads.table.select(
        *by, F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))), F.lit(0.0)
    )
    sums_df = (
        kernels_df.union(all_points_df)
        .groupBy(*by, "point")
        .agg(F.sum("kernel").alias("kernel"))
    )
    return _with_grid(spreads.attach(sums_df, by), num_points).select(
        *by,
        (F.col("point") + 1).alias("point_no"),
        "bandwidth",
        grid_score.alias("grid_score"),
        (F.col("kernel") / (F.col("size") * bandwidth * math.sqrt(2 * math.pi))).alias(
            "density"
        ),
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return an observed score for each percentile, within about 0.01% rank error. Weights are ignored."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_df = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.lit(list(percentiles)).alias("percentile_no"),
        F.percentile_approx("score", probabilities, 10_000).alias("score"),
    )
    quantiles_df = summary_df.select(
        *by, "row_count", F.inline(F.arrays_zip("percentile_no", "score"))
    )
    return quantiles_df.select(*by, "percentile_no", "row_count", "score")


def _build_spread_lookup(df: DataFrame, by: Sequence[str]) -> Lookup:
    return Lookup(df.groupBy(*by).agg(aggregate_spread().alias("spread")))


def _with_grid(df: DataFrame, num_points: int) -> DataFrame:
    """Keep the rows whose `spread` has positive variance, and add the size, bandwidth and grid columns."""
    low, high, size, sum_sq = (
        F.col("spread")[name] for name in ("low", "high", "size", "squares")
    )
    start = low - 3 * F.col("bandwidth")
    stop = high + 3 * F.col("bandwidth")
    return (
        df.where((low < high) & (sum_sq > 0))
        .withColumn("bandwidth", F.sqrt(F.try_divide(sum_sq, size - 1)) * size**-0.2)
        .withColumns(
            {"size": size, "start": start, "step": (stop - start) / (num_points - 1)}
        )
    )
