"""Tests for models with high-cardinality covariates. The data is synthetic, and most passes run without Spark."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from equipoise.jobs.propensity import score_cohorts
from equipoise.models import curvature
from equipoise.models.design import INTERCEPT, ModelSpec
from equipoise.models.likelihood import LikelihoodSums, pack_blocks, sum_blocks
from equipoise.models.newton import NewtonFit
from equipoise.sources.datasets import read_dataset
from tests.by_hand import build_design_matrix, fit_dense
from tests.support import assert_same_rows, data_dir

SPEC = ModelSpec(("clinic", "colour", "town"), ("dose",))


def generate_rows(num_rows: int, num_clinics: int, num_towns: int) -> pd.DataFrame:
    rng = np.random.default_rng(1)
    cardinalities = {"clinic": num_clinics, "colour": 3, "town": num_towns}
    pdf = pd.DataFrame(
        {
            name: rng.integers(cardinality, size=num_rows)
            for name, cardinality in cardinalities.items()
        }
    )
    dose = rng.random(num_rows)
    events = rng.random(num_rows) < 0.2 + 0.2 * dose + 0.1 * (pdf.clinic % 3) + 0.1 * (
        pdf.town % 2
    )
    return pdf.astype(str).assign(dose=dose, _event=events)


def fit_in_process(
    pdf: pd.DataFrame, spec: ModelSpec, *extra_steps
) -> tuple[NewtonFit, int]:
    """Fit the model without Spark, run any extra steps, and return the fit and the number of passes over the data."""
    table = pa.Table.from_pandas(pdf.assign(**{INTERCEPT: 1.0}))
    (block,) = pack_blocks(
        table.to_batches(), (), (INTERCEPT, *spec.numeric), spec.categorical, None
    )
    fit = NewtonFit(
        spec,
        (),
        [Row(**term, centre=term["median"]) for term in block["_terms"][0].as_py()],
    )
    num_passes = 0
    for step in (NewtonFit.search, *extra_steps):
        coroutine, sums = step(fit), None
        with pytest.raises(StopIteration):
            while trial := coroutine.send(sums):
                (sums_batch,), num_passes = (
                    sum_blocks([block], (), {(): trial}),
                    num_passes + 1,
                )
                sums = LikelihoodSums.of(
                    np.frombuffer(sums_batch["sums"][0].as_py()), trial
                )
    assert fit.converged
    return fit, num_passes


@pytest.mark.parametrize("core", [3, 30])
def test_small_hessian_core_preserves_estimates_and_test_statistics(monkeypatch, core):
    pdf = generate_rows(3000, 40, 20)
    test_steps = (NewtonFit.test_terms, NewtonFit.test_whole_model)
    dense_fit, _ = fit_in_process(pdf, SPEC, *test_steps)
    monkeypatch.setattr(curvature, "_LARGEST_CORE", core)
    wide_fit, _ = fit_in_process(pdf, SPEC, *test_steps)

    expected = fit_dense(
        build_design_matrix(pdf, SPEC).to_numpy(), pdf._event.to_numpy(), "cloglog"
    )[0]
    assert sorted(wide_fit.estimates[wide_fit.is_fitted]) == pytest.approx(
        sorted(expected), abs=1e-7
    )
    assert wide_fit.effect_walds == pytest.approx(dense_fit.effect_walds, rel=1e-5)
    assert_same_rows(
        wide_fit.global_tests.values(), dense_fit.global_tests.values(), 1e-5
    )
    assert (
        np.isnan(wide_fit.variances).all()
        if core == 3
        else wide_fit.variances == pytest.approx(dense_fit.variances)
    )


@pytest.mark.parametrize(
    "spec", [SPEC, replace(SPEC, link="logit", penalty=0.01)], ids=["cloglog", "ridge"]
)
@pytest.mark.parametrize(("towns", "most_passes"), [(5, 12), (1500, 150)])
def test_high_cardinality_fit_converges_to_optimum(spec, towns, most_passes):
    pdf = generate_rows(65_000, 5000, towns)
    fit, num_passes = fit_in_process(pdf, spec)
    assert num_passes <= most_passes

    terms = pd.DataFrame(
        {"estimate": fit.estimates, "sd": fit.feature_sds, "round": fit.limit_rounds}
    )
    terms = terms.set_axis(pd.MultiIndex.from_tuples(fit.terms))
    row_terms = [
        terms.loc[name].loc[pdf[name]].reset_index(drop=True)
        for name in spec.categorical
    ]
    exp_eta = np.exp(
        fit.estimates[0] + fit.estimates[1] * pdf.dose + sum(row_terms).estimate
    )
    row_gradients = (
        exp_eta / (1 + exp_eta) - pdf._event
        if spec.penalty
        else exp_eta.where(~pdf._event, -exp_eta / np.expm1(exp_eta))
    )
    clinic_terms = terms[fit.is_fitted].loc["clinic"]
    gradient = (
        row_gradients[sum(row_terms)["round"] == 0]
        .groupby(pdf.clinic)
        .sum()[clinic_terms.index]
    )
    assert len(clinic_terms) > 4900
    assert (
        gradient + spec.penalty * len(pdf) * clinic_terms.sd**2 * clinic_terms.estimate
    ).abs().max() < 1e-5


def test_separation_detection_has_no_round_limit():
    # The rows form a path graph over clinics and towns with alternating responses, so each round separates only its ends.
    edges = np.arange(600)
    pdf = (
        pd.DataFrame({"clinic": edges // 2, "town": (edges + 1) // 2})
        .astype(str)
        .assign(_event=edges % 2 == 0)
    )
    fit, _ = fit_in_process(pdf, ModelSpec(("clinic", "town"), ()))
    assert (fit.rows_set_aside, fit.limit_rounds.max()) == (600, 300)


def test_fully_separated_cohort_is_scored_without_affecting_other_cohorts(
    spark, workspace
):
    study_df = read_dataset(spark, data_dir("sf0.001"), "study_cohort")
    control_df = study_df.dropna().where("vax = 'Unvaccinated'").limit(1)
    replicated_df = control_df.withColumn(
        "enrolid", F.expr("explode(sequence(1L, 4200))")
    )
    separated_df = replicated_df.withColumns(
        {"aid": F.lit("NEW"), "nb_outpt_er": F.col("enrolid")}
    )
    scored = score_cohorts(
        study_df.union(separated_df), workspace.table("fits")
    ).collect()
    assert [row.pscore for row in scored if row.aid == "NEW"] == [0.0] * 4200
    other_fits = (
        spark.table(workspace.table("fits"))
        .where("aid != 'NEW'")
        .drop("iterations")
        .collect()
    )
    assert_same_rows(
        [row for row in scored if row.aid != "NEW"],
        score_cohorts(study_df, workspace.table("fits")),
        1e-6,
    )
    assert_same_rows(
        other_fits, spark.table(workspace.table("fits")).drop("iterations"), 1e-6
    )
