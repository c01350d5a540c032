"""Queries for model fitting, scoring and fit diagnostics."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.functions.scores import class_probability
from equipoise.jobs import propensity, scoring
from equipoise.models import reports
from equipoise.models.binomial import fit_models
from equipoise.models.design import RIDGE_CLOGLOG
from equipoise.models.scoring import score_subjects
from equipoise.sources.datasets import read_dataset
from equipoise.sources.workspace import Workspace
from equipoise.study import STUDY_SPEC


def cloglog_score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored model cohort with the complementary log-log (cloglog) probability of response 0."""
    return scoring.score_cloglog(
        spark, _read_model_cohort(spark, data_dir), Workspace(spark).table("scores")
    )


def cloglog_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cloglog estimates with standard errors and Wald tests, or the reason a term has no estimate."""
    model = scoring.fit_cloglog(
        _read_model_cohort(spark, data_dir), with_covariance=True
    )
    return scoring.store_listing(model, Workspace(spark).table("cloglog"))


def cloglog_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a joint Wald test over all categories of each covariate in the cloglog model."""
    return reports.effect_tests(
        scoring.fit_cloglog(_read_model_cohort(spark, data_dir), with_covariance=True)
    )


def ridge_score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model on the training split and return every row's split and class probabilities."""
    scored_df = scoring.score_ridge(
        spark,
        _read_model_cohort(spark, data_dir),
        Workspace(spark).table("predictions"),
    )
    probability_cols = [
        class_probability(scored_df, label).alias(f"probability_{label}")
        for label in (0, 1)
    ]
    return scored_df.select("row_id", "label", "split", *probability_cols, "prediction")


def ridge_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's ROC AUC on the holdout set."""
    return scoring.evaluate_ridge(
        spark, _read_model_cohort(spark, data_dir), Workspace(spark).table("held_out")
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model on the full model cohort and return its coefficients by feature name."""
    return reports.penalised_coefficients(
        scoring.fit_ridge(_read_model_cohort(spark, data_dir))
    )


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four ridge penalties with five-fold cross-validation and save the best model."""
    return scoring.search_penalty(
        spark,
        _read_model_cohort(spark, data_dir),
        Workspace(spark).table("ridge_model"),
    )


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score another population with a saved and reloaded ridge model, and flatten the stored vector columns."""
    workspace = Workspace(spark)
    scoring.save_model(
        scoring.fit_ridge(_read_model_cohort(spark, data_dir)),
        workspace.table("ridge_model"),
    )
    cases_df = read_dataset(spark, data_dir, "cloglog_scores")
    scored_df = scoring.predict(
        spark, workspace.table("ridge_model"), cases_df, workspace.table("predictions")
    )
    features = F.col("features")
    nonzero_indices = F.transform(
        features, lambda value, index: F.when(value != 0, index.cast("string"))
    )
    return scored_df.withColumn("features", vector_to_array(features)).select(
        "case_id",
        "label",
        F.size(features).alias("vector_size"),
        F.array_join(nonzero_indices, ",").alias("feature_positions"),
        *(
            class_probability(scored_df, label, "rawPrediction").alias(f"raw_{label}")
            for label in (0, 1)
        ),
        *(
            class_probability(scored_df, label).alias(f"probability_{label}")
            for label in (0, 1)
        ),
        "prediction",
    )


def ridge_cloglog_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of response 1 using the ridge model's features and penalty with a cloglog link."""
    cohort_df = _read_model_cohort(spark, data_dir)
    model = fit_models(cohort_df, RIDGE_CLOGLOG, F.col("vax") == 1)
    return model.transform(cohort_df).select("row_id", "vax", "pscore")


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the propensity score of each distinct study row using its cohort's model."""
    scored_df = propensity.score_cohorts(
        read_dataset(spark, data_dir, "study_cohort"), Workspace(spark).table("fits")
    )
    return scored_df.select(
        *STUDY_SPEC.identity,
        STUDY_SPEC.treatment,
        F.isnotnull(STUDY_SPEC.score).alias("used"),
        STUDY_SPEC.score,
    )


def cloglog_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviance, AIC and convergence status of each study cohort's propensity model."""
    return propensity.fit_statistics(read_dataset(spark, data_dir, "study_cohort"))


def propensity_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates, standard errors and Wald tests of each study cohort's propensity model."""
    subjects_df = propensity.deduplicate_subjects(
        read_dataset(spark, data_dir, "study_cohort")
    )
    return reports.coefficient_tests(
        propensity.fit_propensity(subjects_df, with_covariance=True)
    )


def propensity_global_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the covariates jointly predict treatment in each study cohort."""
    subjects_df = propensity.deduplicate_subjects(
        read_dataset(spark, data_dir, "study_cohort")
    )
    return reports.global_tests(
        propensity.fit_propensity(subjects_df, with_global_tests=True)
    )


def score_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each study row with its cohort's stored coefficients, or report why it cannot be scored."""
    subjects_df = read_dataset(spark, data_dir, "study_cohort")
    return score_subjects(subjects_df, read_dataset(spark, data_dir, "stored_model"))


def _read_model_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "model_cohort")
