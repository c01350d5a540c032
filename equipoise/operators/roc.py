"""ROC curves and AUC for binary classification scores.

Rows with non-finite scores are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.functions.scores import exact_product, is_finite
from equipoise.operators.ranks import ScoreOrder
from equipoise.plans.buckets import bucket_of, with_buckets
from equipoise.plans.staging import materialize_with_metrics

_CLASS_COUNT_COLUMNS = ("positives", "negatives")


class ScoreLevels:
    """Class counts per group and distinct score: at that score, below it and in total."""

    def __init__(
        self,
        rows: DataFrame,
        score: Column,
        is_positive: Column,
        by: Sequence[str] = (),
    ) -> None:
        self.by = by
        levels = (
            _select_finite_scores(rows, score, is_positive, by)
            .groupBy(*by, "score")
            .agg(*_class_counts())
        )
        levels, metrics = materialize_with_metrics(levels, rows=F.count("*"))
        order = ScoreOrder(
            levels,
            metrics["rows"],
            ["score"],
            {name: F.col(name) for name in _CLASS_COUNT_COLUMNS},
            by,
        )
        self.levels = order.with_weight_below(levels, "score")

    def roc_curve(self) -> DataFrame:
        """Return one ROC point per distinct score, counting the rows of each class at or above that threshold."""
        counts_at_or_above = [
            F.col(f"{name}_total") - F.col(f"{name}_below")
            for name in _CLASS_COUNT_COLUMNS
        ]
        return self.levels.select(*self.by, *_roc_columns(*counts_at_or_above))

    def concordance(self) -> DataFrame:
        """Count concordant, discordant and tied positive-negative pairs per group, and derive metrics from them.

        `auc` is the fraction of pairs in which the positive scores higher, with ties counted as half. The
        three counts are null if they overflow 64 bits; the metrics remain valid at any size.
        """
        sums = self.levels.groupBy(*self.by).agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _CLASS_COUNT_COLUMNS),
            F.sum(exact_product("positives", "negatives_below")).alias("concordant"),
            F.sum(exact_product("negatives", "positives_below")).alias("discordant"),
        )
        total_pairs = exact_product(*_CLASS_COUNT_COLUMNS)
        untied = F.col("concordant") + F.col("discordant")
        net_concordance = (F.col("concordant") - F.col("discordant")).cast("double")
        return sums.withColumn("tied", total_pairs - untied).select(
            *self.by,
            *_CLASS_COUNT_COLUMNS,
            *(
                F.col(name).try_cast("bigint").alias(name)
                for name in ("concordant", "discordant", "tied")
            ),
            F.try_divide((net_concordance + total_pairs) / 2, total_pairs).alias("auc"),
            F.try_divide(net_concordance, total_pairs).alias("somers_d"),
            F.try_divide(net_concordance, untied).alias("gamma"),
        )


def stack_scores(scores: Mapping[str, tuple[DataFrame, Column, Column]]) -> DataFrame:
    """Union named (rows, score, is_positive) inputs into `score_name`, `score` and `positive` columns."""
    tagged_dfs = (
        rows.select(F.lit(name), score, is_positive)
        for name, (rows, score, is_positive) in scores.items()
    )
    return reduce(DataFrame.union, tagged_dfs).toDF("score_name", "score", "positive")


def compute_auc_by_score(
    scores: Mapping[str, tuple[DataFrame, Column, Column]],
) -> DataFrame:
    """Return the class counts and `auc` for each named score. Takes the same input as `stack_scores`."""
    stacked = stack_scores(scores)
    auc_df = ScoreLevels(
        stacked, F.col("score"), F.col("positive"), ["score_name"]
    ).concordance()
    score_names = stacked.sparkSession.tvf.explode(F.lit(list(scores))).toDF(
        "score_name"
    )
    counts = [F.zeroifnull(F.max(name)).alias(name) for name in _CLASS_COUNT_COLUMNS]
    grouped = auc_df.unionByName(score_names, allowMissingColumns=True).groupBy(
        "score_name"
    )
    return grouped.agg(*counts, F.max("auc").alias("auc"))


def approx_roc_curve(
    rows: DataFrame, score: Column, is_positive: Column, max_points: int = 1000
) -> DataFrame:
    """Return up to `max_points` exact points on the ROC curve, using two scans and without sorting the input.

    Scores are bucketed at quantiles, and each bucket's minimum score is used as a threshold. Quantiles
    of the positives keep the AUC within about 1.6 / `max_points` of the exact value. Quantiles of all
    rows limit the fraction of rows between adjacent points to about 7 / `max_points`.
    """
    scored = _select_finite_scores(rows, score, is_positive, by=())
    num_quantiles = max((max_points - 1) // 6, 1)
    positive_quantiles, overall_quantiles = scored.agg(
        _quantiles(F.when(F.col("positive"), F.col("score")), 2 * num_quantiles),
        _quantiles(F.col("score"), num_quantiles),
    ).first()
    cuts = sorted({*(positive_quantiles or ()), *(overall_quantiles or ())})
    buckets = with_buckets(scored, {"score": cuts}).groupBy(bucket_of("score"))
    buckets = buckets.agg(F.min("score").alias("score"), *_class_counts())
    # These unpartitioned windows process at most `max_points` rows.
    desc_window = Window.orderBy(F.desc("score"))
    global_window = Window.partitionBy()
    buckets = buckets.withColumns(
        {
            f"{name}_total": F.sum(name).over(global_window)
            for name in _CLASS_COUNT_COLUMNS
        }
    )
    return buckets.select(
        *_roc_columns(*(F.sum(name).over(desc_window) for name in _CLASS_COUNT_COLUMNS))
    )


def _select_finite_scores(
    rows: DataFrame, score: Column, is_positive: Column, by: Sequence[str]
) -> DataFrame:
    return rows.select(*by, score.alias("score"), is_positive.alias("positive")).where(
        is_finite("score")
    )


def _class_counts() -> tuple[Column, Column]:
    return F.count_if("positive").alias("positives"), F.count_if(
        ~F.col("positive")
    ).alias("negatives")


def _quantiles(value: Column, num_quantiles: int) -> Column:
    probabilities = ", ".join(
        f"{step / num_quantiles}D" for step in range(1, num_quantiles + 1)
    )
    return F.percentile_approx(
        value, F.expr(f"array({probabilities})"), 50 * num_quantiles
    )


def _roc_columns(true_positives: Column, false_positives: Column) -> list[Column]:
    return [
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "positives_total").alias("tpr"),
        F.try_divide(false_positives, "negatives_total").alias("fpr"),
    ]
