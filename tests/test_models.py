"""Check model fits against a dense NumPy reference, and against Spark ML where it supports the same model."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from equipoise import MatchRule
from equipoise.models import binomial
from equipoise.models.binomial import fit_models
from equipoise.models.design import CLOGLOG, RIDGE, ModelSpec
from equipoise.models.scoring import StoredModels
from equipoise.queries import models as queries
from equipoise.queries.matching import match_agreement_between_models
from equipoise.queries.scores import same_rows_model_agreement
from equipoise.study import STUDY_SPEC
from tests.by_hand import (
    Subject,
    compute_auc,
    match_with_caliper,
    build_design_matrix,
    fit_dense,
    compute_tau_b,
)
from tests.support import assert_same_rows, data_dir

SMALL_SPEC = ModelSpec(("colour", "visits"), ("dose",))
SMALL_SCHEMA = "colour string, visits bigint, dose double, event int"


@pytest.fixture(scope="module", params=["given", "made up"])
def folder(request, made_up_tables) -> str:
    return data_dir("sf0.001") if request.param == "given" else made_up_tables


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def prepare_valid_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    valid_pdf = pdf[pdf.vax.isin(["Vaccinated", "Unvaccinated"])].dropna(
        subset=list(STUDY_SPEC.covariates)
    )
    return valid_pdf.assign(
        index_dt=(valid_pdf.index_dt - pd.Timestamp("2019-01-01"))
        / pd.Timedelta(days=100)
    )


def drop_separated_rows(pdf: pd.DataFrame, events: pd.Series) -> pd.DataFrame:
    while True:
        has_both_classes = [
            events[pdf.index].groupby(pdf[name]).transform("nunique") == 2
            for name in CLOGLOG.categorical
        ]
        remaining = pdf[np.all(has_both_classes, axis=0)]
        if len(remaining) == len(pdf):
            return pdf
        pdf = remaining


def compute_limit_scores(pdf: pd.DataFrame, events: pd.Series) -> pd.Series:
    remaining = drop_separated_rows(pdf, events)
    scores = events.astype(float)
    matrix = build_design_matrix(remaining, CLOGLOG).to_numpy()
    scores[remaining.index] = fit_dense(
        matrix, events[remaining.index].to_numpy(), "cloglog"
    )[1]
    return scores


def generate_rows(num_rows: int = 400) -> list[tuple]:
    rng = np.random.default_rng(5)
    colours = rng.choice(3, num_rows, p=[0.5, 0.3, 0.2])
    visits = rng.poisson(0.5, num_rows)
    doses = rng.random(num_rows)
    events = rng.random(num_rows) < 0.15 + 0.1 * colours + 0.3 * doses
    return [
        (("red", "green", "blue")[colour], min(int(visit), 2), float(dose), int(event))
        for colour, visit, dose, event in zip(colours, visits, doses, events)
    ]


def fit_and_score(
    spark, rows: list[tuple], spec: ModelSpec = SMALL_SPEC
) -> list[float]:
    df = spark.createDataFrame(rows, SMALL_SCHEMA)
    models = fit_models(df, spec, F.col("event") == 1)
    assert all(fit.converged for fit in models.fits)
    return [row.pscore for row in models.transform(df).collect()]


def build_encoder_stages() -> list:
    return [
        StringIndexer(inputCols=["colour", "visits"], outputCols=["c", "v"]),
        OneHotEncoder(inputCols=["c", "v"], outputCols=["colours", "counts"]),
        VectorAssembler(inputCols=["colours", "counts", "dose"], outputCol="vector"),
    ]


@pytest.fixture(scope="module")
def study_scores(folder) -> pd.DataFrame:
    study_pdf = table(folder, "study_cohort").drop_duplicates()
    valid_pdf = prepare_valid_rows(study_pdf)
    scores = [
        compute_limit_scores(cohort, cohort.vax == "Vaccinated")
        for _, cohort in valid_pdf.groupby(["aid", "yr"])
    ]
    return study_pdf.assign(expected=pd.concat(scores))


def test_cloglog_scores_match_mle_or_its_limit_under_separation(spark, folder):
    cohort = table(folder, "model_cohort").set_index("row_id")
    scored_pdf = (
        queries.cloglog_score_cohort(spark, folder)
        .toPandas()
        .set_index("row_id")
        .loc[cohort.index]
    )
    pd.testing.assert_frame_equal(
        scored_pdf.drop(columns="pscore"), cohort.drop(columns="age")
    )
    np.testing.assert_allclose(
        scored_pdf.pscore, compute_limit_scores(cohort, cohort.vax == 0), atol=1e-6
    )


def test_estimates_standard_errors_and_wald_tests_match_reference(spark, folder):
    cohort = table(folder, "model_cohort")
    remaining = drop_separated_rows(cohort, cohort.vax == 0)
    matrix = build_design_matrix(remaining, CLOGLOG)
    estimates, _, information = fit_dense(
        matrix.to_numpy(), remaining.vax.to_numpy() == 0, "cloglog"
    )
    covariance = np.linalg.inv(information)

    coefficients = queries.cloglog_coefficients(spark, folder).collect()
    fitted = [
        (f"{r.covariate}={r.category}", r.estimate, r.std_error)
        for r in coefficients
        if r.status == "fitted"
    ]
    assert_same_rows(
        fitted,
        zip(matrix.columns, estimates, np.sqrt(np.diag(covariance))),
        tolerance=1e-7,
    )
    separated = {
        (r.covariate, r.category) for r in coefficients if r.status == "separated"
    }
    assert separated == {
        (n, str(c))
        for n in CLOGLOG.categorical
        for c in set(cohort[n]) - set(remaining[n])
    }
    assert separated

    expected = []
    for name in (*CLOGLOG.categorical, "index_dt"):
        term_mask = matrix.columns.str.startswith(f"{name}=")
        wald = estimates[term_mask] @ np.linalg.solve(
            covariance[term_mask][:, term_mask], estimates[term_mask]
        )
        expected.append((name, int(term_mask.sum()), wald if term_mask.any() else None))
    assert_same_rows(
        queries.cloglog_effect_tests(spark, folder).drop("p_value"), expected, 1e-7
    )


def test_fits_separate_model_per_study_cohort(spark, folder, study_scores):
    scored_pdf = queries.propensity_scores(spark, folder).toPandas()
    joined_pdf = study_scores.merge(
        scored_pdf, on=list(STUDY_SPEC.identity), validate="1:1"
    )
    assert len(joined_pdf) == len(study_scores) == len(scored_pdf)
    assert (joined_pdf.used == joined_pdf.expected.notna()).all()
    np.testing.assert_allclose(joined_pdf.pscore, joined_pdf.expected, atol=1e-6)


def test_fit_statistics_and_global_tests_match_reference_likelihood(
    spark, folder, study_scores
):
    statistics = queries.cloglog_fit_statistics(spark, folder).collect()
    global_tests = (
        queries.propensity_global_tests(spark, folder)
        .toPandas()
        .set_index(["aid", "yr", "test"])
    )
    terms = (
        queries.propensity_coefficients(spark, folder).toPandas().groupby(["aid", "yr"])
    )
    cohorts = study_scores.groupby(["aid", "yr"])
    assert len(statistics) == cohorts.ngroups
    for row in statistics:
        cohort = cohorts.get_group((row.aid, row.yr))
        valid_pdf = cohort.dropna(subset="expected")
        is_treated = valid_pdf.vax == "Vaccinated"
        deviance, null_deviance = (
            -2 * np.log(np.where(is_treated, prob, 1 - prob)).sum()
            for prob in (valid_pdf.expected, is_treated.mean())
        )
        num_params = 2 + sum(
            valid_pdf[name].nunique() - 1 for name in STUDY_SPEC.categories
        )
        assert row[2:6] == (
            len(valid_pdf),
            is_treated.sum(),
            len(cohort) - len(valid_pdf),
            num_params,
        )
        assert row[6:9] == pytest.approx(
            (null_deviance, deviance, deviance + 2 * num_params), rel=1e-8
        )
        assert row.converged
        assert global_tests.chi2[row.aid, row.yr, "likelihood_ratio"] == pytest.approx(
            null_deviance - deviance
        )
        assert len(terms.get_group((row.aid, row.yr))) == num_params + len(
            STUDY_SPEC.categories
        )


def test_saved_model_scores_new_population(spark):
    folder = data_dir("sf0.001")
    cohort, cases = table(folder, "model_cohort"), table(folder, "cloglog_scores")
    cases = cases[
        np.all([cases[name].isin(cohort[name]) for name in RIDGE.categorical], axis=0)
    ]
    matrix = build_design_matrix(cases, RIDGE, learned_on=cohort).to_numpy()
    logits = (
        matrix
        @ fit_dense(
            build_design_matrix(cohort, RIDGE).to_numpy(), cohort.vax == 1, "logit", 1
        )[0]
    )
    vectors = np.roll(matrix[:, 1:], -3, axis=1)
    probs = 1 / (1 + np.exp(-logits))
    expected = [
        (
            case_id,
            label,
            len(vector),
            ",".join(map(str, np.flatnonzero(vector))),
            -logit,
            logit,
            1 - p,
            p,
            float(p > 0.5),
        )
        for case_id, label, vector, logit, p in zip(
            cases.case_id, cases.vax, vectors, logits, probs
        )
    ]
    assert_same_rows(
        queries.saved_model_predictions(spark, folder), expected, tolerance=1e-7
    )


def test_match_agreement_between_models_equals_reference(spark, made_up_tables):
    study_pdf = (
        table(made_up_tables, "study_cohort")
        .drop_duplicates()
        .dropna(subset="index_dt")
    )
    expected = []
    for key, cohort in study_pdf.groupby(["aid", "yr"]):
        valid_pdf = prepare_valid_rows(cohort)
        is_treated = valid_pdf.vax == "Vaccinated"
        ridge = pd.Series(
            fit_dense(
                build_design_matrix(valid_pdf, RIDGE).to_numpy(), is_treated, "logit", 1
            )[1],
            valid_pdf.index,
        )
        pairs_by_model = []
        for scores in (compute_limit_scores(valid_pdf, is_treated), ridge):
            scored = cohort.assign(pscore=scores)[list(Subject._fields)].itertuples(
                index=False
            )
            pairs_by_model.append(
                [
                    (pair[2], pair[4])
                    for pair in match_with_caliper(
                        map(Subject._make, scored), MatchRule()
                    )
                ]
            )
        for unit, id_slice in (
            ("treated", slice(1)),
            ("control", slice(1, 2)),
            ("pair", slice(2)),
        ):
            a, b = ({pair[id_slice] for pair in pairs} for pairs in pairs_by_model)
            expected.append(
                (
                    key[0],
                    int(key[1]),
                    unit,
                    len(a),
                    len(b),
                    len(a & b),
                    len(a & b) / len(a | b),
                )
            )
    assert_same_rows(match_agreement_between_models(spark, made_up_tables), expected)


def test_ridge_coefficients_minimise_standardised_objective(spark, folder):
    cohort = table(folder, "model_cohort")
    matrix = build_design_matrix(cohort, RIDGE)
    estimates = fit_dense(
        matrix.to_numpy(), cohort.vax.to_numpy() == 1, "logit", penalty=1
    )[0]
    coefficients = queries.ridge_coefficients(spark, folder).collect()
    actual = [
        (f"{row.covariate}={row.category}", row.feature_sd, row.estimate)
        for row in coefficients
    ]
    assert_same_rows(
        actual,
        zip(matrix.columns, [None, *matrix.std().iloc[1:]], estimates),
        tolerance=1e-8,
    )


def test_ridge_penalty_supports_cloglog_link(spark, folder):
    cohort = table(folder, "model_cohort")
    expected = fit_dense(
        build_design_matrix(cohort, RIDGE).to_numpy(),
        cohort.vax.to_numpy() == 1,
        "cloglog",
        penalty=1,
    )[1]
    scored_df = queries.ridge_cloglog_scores(spark, folder)
    assert_same_rows(
        scored_df, zip(cohort.row_id, cohort.vax, expected), tolerance=1e-8
    )


def test_same_rows_model_agreement_matches_reference(spark, folder):
    cohort = table(folder, "model_cohort")
    cloglog = compute_limit_scores(cohort, cohort.vax == 0).round(13)
    ridge = pd.Series(
        1
        - fit_dense(
            build_design_matrix(cohort, RIDGE).to_numpy(), cohort.vax == 1, "logit", 1
        )[1]
    ).round(13)
    expected = (
        len(cohort),
        compute_tau_b(cloglog, ridge),
        (cloglog - ridge).abs().mean(),
        cloglog.std(),
        ridge.std(),
    )
    assert_same_rows(
        same_rows_model_agreement(spark, folder), [expected], tolerance=1e-4
    )


def test_ridge_scores_and_features_match_spark_ml(spark):
    df = spark.createDataFrame(generate_rows(), SMALL_SCHEMA)
    regression = LogisticRegression(
        featuresCol="vector", labelCol="event", regParam=1.0, tol=1e-12
    )
    spark_ml_df = (
        Pipeline(stages=[*build_encoder_stages(), regression]).fit(df).transform(df)
    )
    model = fit_models(
        df, replace(SMALL_SPEC, link="logit", penalty=1.0), F.col("event") == 1
    )
    for row in model.with_features(model.transform(spark_ml_df)).collect():
        assert row.pscore == pytest.approx(row.probability[1], abs=1e-7)
        assert row.features == row.vector


def test_separation_cascades_across_categories(spark):
    # Dropping the pink row leaves visits=9 with a single class; dropping those rows does the same for colour="".
    separated_rows = [("pink", 9, 0.5, 1), ("", 9, 0.5, 0), ("", 0, 0.5, 1)]
    scores = fit_and_score(spark, separated_rows + generate_rows())
    assert scores[:3] == [1.0, 0.0, 1.0]
    assert scores[3:] == pytest.approx(fit_and_score(spark, generate_rows()), abs=1e-8)


def test_separation_on_numeric_covariate_returns_limit_scores(spark):
    rows = [("red", 0, float(dose), int(dose > 4)) for dose in range(9)] + [
        ("red", 0, 4.0, 1)
    ]
    assert fit_and_score(spark, rows) == pytest.approx(
        [0, 0, 0, 0, 0.5, 1, 1, 1, 1, 0.5], abs=1e-6
    )


def test_outlier_consistent_with_trend_does_not_affect_fit(spark):
    scores = fit_and_score(spark, [("red", 0, 1e12, 1), *generate_rows()])
    assert scores == pytest.approx(
        [1.0, *fit_and_score(spark, generate_rows())], abs=1e-7
    )


def test_constant_and_collinear_covariates_predict_group_means(spark):
    rows = [("red", 0, 0.1, event) for event in (0, 0, 0, 1)] + [
        ("blue", 1, 0.1, event) for event in (0, 1)
    ]
    assert fit_and_score(spark, rows) == pytest.approx([0.25] * 4 + [0.5] * 2, abs=1e-8)


@pytest.mark.parametrize("penalty", [0.0, 1.0])
@pytest.mark.parametrize("event", [0, 1])
def test_single_class_input_predicts_that_class(spark, event, penalty):
    rows = [("red", 0, 0.1, event), ("blue", 1, 0.7, event)]
    assert fit_and_score(spark, rows, replace(SMALL_SPEC, penalty=penalty)) == [
        event,
        event,
    ]


def test_rows_with_missing_covariates_are_excluded_and_unscored(spark):
    incomplete_rows = [
        (None, 0, 0.5, 1),
        ("red", None, 0.5, 1),
        ("red", 0, None, 1),
        ("red", 0, math.nan, 1),
    ]
    scores = fit_and_score(spark, incomplete_rows + generate_rows())
    assert scores[:4] == [None] * 4
    assert scores[4:] == pytest.approx(fit_and_score(spark, generate_rows()), abs=1e-9)


def test_empty_input_returns_no_scores(spark):
    assert fit_and_score(spark, []) == []


def test_stored_coefficients_reproduce_fitted_model_scores(spark, tmp_path):
    df = spark.createDataFrame([("pink", 0, 0.5, 1), *generate_rows()], SMALL_SCHEMA)
    model = fit_models(df, SMALL_SPEC, F.col("event") == 1)
    model.coefficients().write.parquet(str(tmp_path / "model"))
    stored_model = StoredModels(spark.read.parquet(str(tmp_path / "model")), SMALL_SPEC)
    assert_same_rows(stored_model.transform(df).drop("status"), model.transform(df))
    invalid_df = spark.createDataFrame(
        [("Red", 0, 0.5, 1), ("red", None, 0.5, 1)], SMALL_SCHEMA
    )
    results = [
        (row.pscore, row.status) for row in stored_model.transform(invalid_df).collect()
    ]
    assert results == [(None, "unseen_category"), (None, "missing_value")]


def test_sums_too_large_to_collect_are_merged_on_executors(spark, monkeypatch):
    df = spark.createDataFrame(generate_rows(), SMALL_SCHEMA).repartition(6)
    spec = ModelSpec((), ("dose",), link="logit", penalty=1.0, by=("colour",))
    expected = fit_models(df, spec, F.col("event") == 1).coefficients().collect()
    monkeypatch.setattr(binomial, "_COLLECTED_DOUBLES", 25)
    assert_same_rows(fit_models(df, spec, F.col("event") == 1).coefficients(), expected)


def test_unique_category_per_row_predicts_observed_labels(spark):
    df = spark.range(5000)
    scored_df = fit_models(df, ModelSpec(("id",), ()), F.col("id") % 2 == 1).transform(
        df
    )
    assert_same_rows(scored_df, [(i, float(i % 2)) for i in range(5000)], tolerance=0)
