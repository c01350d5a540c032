"""Exact global ranks without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.plans.buckets import (
    choose_bucket_count,
    bucket_of,
    is_single_value_bucket,
    compute_quantile_cuts,
    with_buckets,
)
from equipoise.plans.joins import Lookup
from equipoise.plans.staging import materialize_with_metrics


class ScoreOrder:
    """The ordering of materialized rows by each of their finite `scores`, grouped by the `by` columns.

    The cumulative weight below a row is the total of all lower buckets, read from a small offset table,
    plus a window sum within the row's own bucket.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        scores: Sequence[str],
        weights: Mapping[str, Column],
        by: Sequence[str] = (),
    ) -> None:
        self.weights, self.by = weights, list(by)
        self.buckets = choose_bucket_count(rows.sparkSession, row_count)
        self.cuts = compute_quantile_cuts(
            rows, dict.fromkeys(scores, row_count), self.buckets
        )
        axis_buckets = F.posexplode(F.array(*map(bucket_of, scores))).alias(
            "_axis", "_bucket"
        )
        totals = (
            with_buckets(rows, self.cuts)
            .select("*", axis_buckets)
            .groupBy(*by, "_axis", "_bucket")
        )
        totals = totals.agg(
            *(F.sum(weight).alias(name) for name, weight in weights.items())
        )
        window = Window.partitionBy(*by, "_axis")
        for name in weights:
            weight_below = F.sum(name).over(window.orderBy("_bucket")) - F.col(name)
            totals = totals.withColumns(
                {
                    f"{name}_below": weight_below,
                    f"{name}_total": F.sum(name).over(window),
                }
            )
        self.offsets = Lookup(totals.drop(*weights))

    def with_weight_below(self, rows: DataFrame, score: str) -> DataFrame:
        """Add `<weight>_below`, the weight of rows with a smaller score, and `<weight>_total`."""
        # All rows in a single-value bucket are tied, so they can safely be salted across tasks.
        salt = F.when(
            is_single_value_bucket(score),
            F.pmod(F.xxhash64(*rows.columns), F.lit(self.buckets)),
        )
        bucketed = with_buckets(rows, {score: self.cuts[score]}).select(
            *rows.columns,
            F.lit(list(self.cuts).index(score)).alias("_axis"),
            F.col(bucket_of(score)).alias("_bucket"),
            salt.alias("_share"),
        )
        window = Window.partitionBy(*self.by, "_bucket", "_share").orderBy(score)
        ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        weights_below = {
            f"{name}_below": F.col(f"{name}_below")
            + F.sum(weight).over(window)
            - F.sum(weight).over(ties_window)
            for name, weight in self.weights.items()
        }
        with_offsets = self.offsets.attach(bucketed, [*self.by, "_axis", "_bucket"])
        return with_offsets.withColumns(weights_below).drop(
            "_axis", "_bucket", "_share"
        )


def with_ranks(rows: DataFrame, rank_cols: Mapping[str, str]) -> DataFrame:
    """Add the named rank column for each score column: 1 plus the number of rows with a smaller score."""
    ranked, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    order = ScoreOrder(ranked, metrics["rows"], list(rank_cols), {"rows": F.lit(1)})
    for score_col, rank_col in rank_cols.items():
        cumulative = order.with_weight_below(ranked, score_col)
        ranked = cumulative.select(
            *ranked.columns, (F.col("rows_below") + 1).alias(rank_col)
        )
    return ranked
