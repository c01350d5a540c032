"""Score calibration: predicted probabilities compared with observed event rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.operators.roc import ScoreLevels


def compute_calibration_by_decile(
    df: DataFrame, score: Column, event: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the score range, mean score, event rate and Brier score per group and score decile.

    Only scores between 0 and 1 are included. A row's decile is based on the number of strictly smaller
    scores, so tied scores share a decile and some deciles may be missing.
    """
    levels_df = ScoreLevels(df.where(score.between(0, 1)), score, event, by).levels
    value = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    decile = F.expr(
        "1 + 10 * (positives_below + negatives_below) DIV (positives_total + negatives_total)"
    )
    row_count = F.sum(positives + negatives)
    return levels_df.groupBy(*by, decile.cast("int").alias("decile")).agg(
        row_count.alias("row_count"),
        F.sum(positives).alias("event_rows"),
        F.min(value).alias("min_score"),
        F.max(value).alias("max_score"),
        (F.sum(value * (positives + negatives)) / row_count).alias("mean_score"),
        (F.sum(positives) / row_count).alias("event_rate"),
        (
            F.sum(positives * (1 - value) ** 2 + negatives * value**2) / row_count
        ).alias("brier"),
    )
