"""Queries for score evaluation: predictive performance, model agreement and score distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.functions.scores import class_probability
from equipoise.jobs import comparison
from equipoise.operators import alignment, calibration, distributions, kendall, roc
from equipoise.operators.alignment import ModelScores
from equipoise.operators.profile_pairs import ProfilePairs
from equipoise.operators.selection import sample_rows
from equipoise.plans.staging import materialize
from equipoise.sources.datasets import read_dataset
from equipoise.sources.workspace import Workspace
from equipoise.study import STUDY_SPEC

_ARM_KEY = (*STUDY_SPEC.cohort, "arm")


def compare_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank agreement of the two stored score tables, joined on covariates."""
    left, right = _models(spark, data_dir)
    return comparison.compare_scores(
        spark, left.rows, right.rows, Workspace(spark).table("comparison")
    )


def source_to_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for each stage from raw lines to scores, plus the agreement between the two models."""
    lines_df = read_dataset(spark, data_dir, "source_lines")
    return comparison.check_migration(spark, lines_df, Workspace(spark).namespace)


def same_rows_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the two models when both are trained on the full model cohort."""
    cohort_df = read_dataset(spark, data_dir, "model_cohort")
    return comparison.compare_on_same_rows(
        spark, cohort_df, Workspace(spark).table("scores")
    )


def align_scores_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complementary log-log score to every logistic score with the same covariate profile."""
    return alignment.align_by_profile(*_models(spark, data_dir))


def sample_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20% sample of the profile-aligned score pairs, for faster comparisons."""
    left, right = _models(spark, data_dir)
    return sample_rows(
        alignment.align_by_profile(left, right), [left.key_name, right.key_name]
    )


def score_pair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 profile-aligned score pairs, ordered by case IDs, for manual inspection."""
    return alignment.preview_by_profile(*_models(spark, data_dir))


def profile_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the join fan-out caused by duplicate covariate profiles, before joining the score tables."""
    return alignment.compute_profile_fanout(*_models(spark, data_dir))


def align_scores_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every case in either score table with its score difference, or the reason it has none."""
    return alignment.reconcile_cases(*_models(spark, data_dir))


def global_score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's exact global rank under both models."""
    return alignment.rank_cases(*_models(spark, data_dir))


def top_rank_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 aligned pairs with the largest rank difference between the models."""
    return ProfilePairs(*_models(spark, data_dir)).top_disagreements()


def kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall's tau between the models and its significance test, counting each case once."""
    pairs_df = alignment.pair_cases(*_models(spark, data_dir))
    rename_map = {
        "size": "case_count",
        "tied_x": "tied_cloglog",
        "tied_y": "tied_logit",
    }
    tau_df = kendall.compute_kendall_tau(pairs_df, "cloglog_score", "logit_score")
    return tau_df.withColumn("tau", kendall.testable_tau()).withColumnsRenamed(
        rename_map
    )


def kendall_tau_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau per age group and medication use, the strata in which matching compares scores."""
    pairs_df = alignment.pair_cases(*_models(spark, data_dir), carry=STUDY_SPEC.exact)
    tau_df = kendall.compute_kendall_tau(
        pairs_df, "cloglog_score", "logit_score", by=STUDY_SPEC.exact
    )
    return tau_df.select(
        *STUDY_SPEC.exact,
        F.col("size").alias("case_count"),
        "concordant",
        "discordant",
        "tau",
    )


def approx_kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate Kendall's tau over the aligned pairs to within 0.01."""
    pairs = ProfilePairs(*_models(spark, data_dir))
    return pairs.approx_agreement().select(
        F.lit(pairs.pair_count).cast("bigint").alias("pair_count"), "tau"
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each model's aligned scores."""
    return ProfilePairs(*_models(spark, data_dir)).histogram()


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exact kernel density of each model's aligned scores at 200 points."""
    return ProfilePairs(*_models(spark, data_dir)).density()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the stored logistic scores."""
    logit_df = read_dataset(spark, data_dir, "logit_scores")
    return roc.ScoreLevels(
        logit_df, class_probability(logit_df, 1), F.col("label") == 1
    ).roc_curve()


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the logistic scores' ROC curve with at most 1,000 points, closely preserving the AUC."""
    logit_df = read_dataset(spark, data_dir, "logit_scores")
    return roc.approx_roc_curve(
        logit_df, class_probability(logit_df, 1), F.col("label") == 1
    )


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of both models' stored scores and of the predicted labels."""
    cloglog_df, logit_df = (
        read_dataset(spark, data_dir, name)
        for name in ("cloglog_scores", "logit_scores")
    )
    return roc.compute_auc_by_score(
        {
            "cloglog_score": (cloglog_df, F.col("pscore"), F.col("vax") == 0),
            "logit_score": (
                logit_df,
                class_probability(logit_df, 1),
                F.col("label") == 1,
            ),
            "logit_prediction": (logit_df, F.col("prediction"), F.col("label") == 1),
        }
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's stored probabilities of response 0 with the observed rates, by score decile."""
    cloglog_df, logit_df = (
        read_dataset(spark, data_dir, name)
        for name in ("cloglog_scores", "logit_scores")
    )
    scores_df = roc.stack_scores(
        {
            "cloglog_score": (cloglog_df, F.col("pscore"), F.col("vax") == 0),
            "logit_score": (
                logit_df,
                class_probability(logit_df, 0),
                F.col("label") == 0,
            ),
        }
    )
    return calibration.compute_calibration_by_decile(
        scores_df, F.col("score"), F.col("positive"), ["score_name"]
    )


def score_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the propensity score discriminates between treated and control rows in each cohort."""
    scores_df = _read_arm_scores(spark, data_dir)
    levels = roc.ScoreLevels(
        scores_df, F.col("score"), F.col("arm") == "treated", STUDY_SPEC.cohort
    )
    rename_map = {
        "positives": "treated_rows",
        "negatives": "control_rows",
        "auc": "c_statistic",
    }
    return levels.concordance().withColumnsRenamed(rename_map)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles of the propensity score per cohort and arm."""
    return distributions.approx_quantiles(_read_arm_scores(spark, data_dir), _ARM_KEY)


def approx_density_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the propensity score density per cohort and arm, for overlap plots."""
    return distributions.estimate_kernel_density(
        materialize(_read_arm_scores(spark, data_dir)), _ARM_KEY, exact=False
    )


def _models(spark: SparkSession, data_dir: str) -> tuple[ModelScores, ModelScores]:
    return (
        ModelScores.cloglog(read_dataset(spark, data_dir, "cloglog_scores")),
        ModelScores.logit(read_dataset(spark, data_dir, "logit_scores")),
    )


def _read_arm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.select_arm_scores(
        read_dataset(spark, data_dir, "scored_cohort")
    )
