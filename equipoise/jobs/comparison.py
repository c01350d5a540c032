"""Jobs that check whether one model can replace another."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.functions.scores import abs_difference
from equipoise.jobs.preparation import prepare_cohort
from equipoise.jobs.scoring import fit_cloglog, fit_ridge, score_cloglog, score_ridge
from equipoise.operators.alignment import ModelScores, preview_by_profile
from equipoise.operators.kendall import compute_kendall_tau
from equipoise.operators.profile_pairs import ProfilePairs
from equipoise.plans.staging import run_concurrently
from equipoise.sources.catalog import (
    resolve_dataframe,
    replace_table,
    set_table_properties,
    get_table_properties,
)
from equipoise.study import DEFAULT_SEED

log = logging.getLogger(__name__)

_INPUT_FINGERPRINT_PROPERTY = "equipoise.made_from"
_VERSION_PROPERTY = "equipoise.version"


def compare_scores(
    spark: SparkSession,
    cloglog: DataFrame | str,
    logit: DataFrame | str,
    target: str,
    key: str = "case_id",
) -> DataFrame:
    """Align two score tables by covariates and write a one-row summary of their rank agreement.

    Side outputs: `_preview`, `_disagreements`, `_density` and `_histogram`.
    """
    left = ModelScores.cloglog(resolve_dataframe(spark, cloglog), key)
    right = ModelScores.logit(resolve_dataframe(spark, logit), key)
    pairs = ProfilePairs(left, right)
    agreement_df, disagreements_df, *_ = run_concurrently(
        spark,
        pairs.agreement,
        lambda: replace_table(pairs.top_disagreements(), f"{target}_disagreements"),
        lambda: replace_table(preview_by_profile(left, right), f"{target}_preview"),
        lambda: replace_table(pairs.density(), f"{target}_density"),
        lambda: replace_table(pairs.histogram(), f"{target}_histogram"),
    )
    rank_diffs_df = disagreements_df.select(F.col("rank_diff").alias("max_rank_diff"))
    metrics_df = agreement_df.unionByName(
        rank_diffs_df, allowMissingColumns=True
    ).coalesce(1)
    summary_df = metrics_df.agg(
        F.lit(pairs.joined_rows).cast("bigint").alias("joined_rows"),
        F.lit(pairs.pair_count).cast("bigint").alias("pair_count"),
        *(F.max(name).alias(name) for name in metrics_df.columns),
    )
    return replace_table(summary_df, target)


def compare_on_same_rows(
    spark: SparkSession, source: DataFrame | str, target: str, key: str = "row_id"
) -> DataFrame:
    """Fit both models on all rows, write their probabilities of response 0, and return comparison metrics."""
    cohort_df = resolve_dataframe(spark, source)
    cloglog_model, ridge_model = run_concurrently(
        spark, lambda: fit_cloglog(cohort_df), lambda: fit_ridge(cohort_df)
    )
    predictions_df = ridge_model.transform(
        cloglog_model.transform(cohort_df, "cloglog_score"), "chance"
    )
    scores_df = replace_table(
        predictions_df.select(
            key, "cloglog_score", (1 - F.col("chance")).alias("ridge_score")
        ),
        target,
    )
    stats_df = scores_df.agg(
        F.count("*").alias("row_count"),
        F.avg(abs_difference("cloglog_score", "ridge_score")).alias("mean_abs_diff"),
        F.stddev_samp("cloglog_score").alias("cloglog_sd"),
        F.stddev_samp("ridge_score").alias("ridge_sd"),
    )
    tau = (
        compute_kendall_tau(scores_df, "cloglog_score", "ridge_score")
        .select("tau")
        .scalar()
    )
    return stats_df.select("row_count", tau.alias("tau"), *stats_df.columns[1:])


def check_migration(
    spark: SparkSession,
    source: DataFrame | str,
    namespace: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare raw lines, score them with both models and compare the scores, all in one namespace.

    Each stage reads the tables written by upstream stages. A restart skips completed stages and reruns
    any incomplete stage and everything downstream of it. Use a new namespace for different input data.
    """
    cohort, cloglog, logit, comparison = (
        f"{namespace}.{name}"
        for name in ("cohort", "cloglog_scores", "logit_scores", "comparison")
    )
    cohort_version = _run_stage(
        spark,
        cohort,
        f"seed {seed}",
        lambda: prepare_cohort(spark, source, cohort, seed),
    )
    score_versions = run_concurrently(
        spark,
        lambda: _run_stage(
            spark,
            cloglog,
            cohort_version,
            lambda: score_cloglog(spark, cohort, cloglog),
        ),
        lambda: _run_stage(
            spark,
            logit,
            cohort_version,
            lambda: score_ridge(spark, cohort, logit, seed, "line_id"),
        ),
    )
    _run_stage(
        spark,
        comparison,
        " ".join(score_versions),
        lambda: compare_scores(spark, cloglog, logit, comparison, "line_id"),
    )

    tables_by_metric = {
        "source_rows": source,
        "rejected_rows": f"{cohort}_rejects",
        "prepared_rows": cohort,
        "cloglog_rows": cloglog,
        "logit_rows": logit,
    }
    counts = [
        resolve_dataframe(spark, table).agg(F.count("*")).scalar().alias(name)
        for name, table in tables_by_metric.items()
    ]
    return spark.table(comparison).select(*counts, "joined_rows", "tau")


def _run_stage(
    spark: SparkSession, table: str, made_from: str, run: Callable[[], object]
) -> str:
    """Run a stage unless it already completed with the same input fingerprint; return the table's version.

    The completion properties are set only after all outputs are written. Replacing the table clears them.
    """
    properties = get_table_properties(spark, table)
    if properties.get(_INPUT_FINGERPRINT_PROPERTY) == made_from:
        log.info("%s is finished already", table)
        return properties[_VERSION_PROPERTY]
    run()
    version = uuid.uuid4().hex
    set_table_properties(
        spark,
        table,
        {_INPUT_FINGERPRINT_PROPERTY: made_from, _VERSION_PROPERTY: version},
    )
    return version
