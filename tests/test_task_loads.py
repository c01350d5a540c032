"""Tests that per-task memory does not grow with the size of the cohort table."""

import pytest

from equipoise.jobs import propensity
from equipoise.jobs.propensity import RIDGE_PROPENSITY, fit_propensity, pack_subjects
from equipoise.models.design import build_propensity_spec
from equipoise.models.scoring import StoredModels
from equipoise.queries import cohorts, matching, models
from equipoise.session import TASK_ROWS_KEY, default_setting, settings
from equipoise.sources.datasets import read_dataset
from equipoise.study import COUNT_COVARIATES, TEXT_COVARIATES
from tests.support import assert_same_rows, rows_moved

NUM_ROWS = 40_000
# Sorting or hashing all rows of `one_split` in a single task exceeds this limit.
TASK_MEMORY_BYTES = 12 << 20


@pytest.fixture(scope="module")
def one_split(spark, tmp_path_factory):
    """Return a directory containing a synthetic single-file cohort table in which 10% of rows are duplicates."""
    dataset_dir = tmp_path_factory.mktemp("one_split")
    cohort_df = (
        spark.range(NUM_ROWS, numPartitions=1)
        .selectExpr(f"id % {NUM_ROWS * 9 // 10} AS enrolid")
        .selectExpr(
            *(
                "enrolid",
                "if(enrolid % 4 = 0, 'IBD', 'RA') AS aid",
                "2018 AS yr",
                "50L AS age",
            ),
            "if(pmod(hash(enrolid), 5) = 0, 'Vaccinated', 'Unvaccinated') AS vax",
            "TIMESTAMP_NTZ '2018-01-01 00:00:00' + make_dt_interval(int(enrolid % 49)) AS index_dt",
            *(
                f"repeat(string(pmod(xxhash64('{name}', enrolid), 3)), 30) AS {name}"
                for name in TEXT_COVARIATES
            ),
            *(
                f"pmod(xxhash64('{name}', enrolid), 3) AS {name}"
                for name in COUNT_COVARIATES
            ),
        )
    )
    cohort_df.write.parquet(str(dataset_dir / "study_cohort.parquet"))
    model_df = spark.sql(
        "SELECT 'RA' aid, 2018 yr, 'intercept' covariate, string(NULL) category, 0D estimate"
    )
    model_df.write.parquet(str(dataset_dir / "stored_model.parquet"))
    return str(dataset_dir)


@pytest.fixture
def in_small_tasks(spark, one_split):
    """Provide a function that runs a query, checks its per-task memory usage, and returns its result."""

    def run_query(query):
        with settings(spark, {TASK_ROWS_KEY: 2000}), rows_moved(spark) as metrics:
            result = query(spark, one_split).toArrow().to_pandas()
        assert 0 < metrics["task_memory"] < TASK_MEMORY_BYTES
        return result

    return run_query


def test_coefficient_fitting_uses_bounded_task_memory(in_small_tasks):
    assert len(in_small_tasks(models.propensity_coefficients)) == 2 * (2 + 11 * 3)


def test_global_tests_use_bounded_task_memory(in_small_tasks):
    assert len(in_small_tasks(models.propensity_global_tests)) == 2 * 3


def test_scoring_uses_bounded_task_memory(in_small_tasks):
    scored = in_small_tasks(models.propensity_scores)
    assert (
        sorted(scored.enrolid) == list(range(NUM_ROWS * 9 // 10)) and scored.used.all()
    )


def test_fit_statistics_use_bounded_task_memory(in_small_tasks):
    stats = in_small_tasks(models.cloglog_fit_statistics)
    assert (stats.rows_used.sum(), stats.rows_left_out.sum()) == (
        NUM_ROWS * 9 // 10,
        0,
    ) and stats.converged.all()


def test_unseen_category_detection_uses_bounded_task_memory(in_small_tasks):
    unseen = in_small_tasks(cohorts.unseen_categories)
    assert (
        unseen.groupby("covariate").row_count.sum().tolist()
        == [NUM_ROWS * 9 // 10 * 3 // 4] * 11
    )


def test_class_level_profiling_uses_bounded_task_memory(in_small_tasks):
    levels = in_small_tasks(cohorts.class_level_profile).groupby("covariate")
    assert (levels.treated_rows.sum() + levels.control_rows.sum()).tolist() == [
        NUM_ROWS * 9 // 10
    ] * 11


def test_duplicate_counting_uses_bounded_task_memory(in_small_tasks):
    occurrence_counts = in_small_tasks(cohorts.distinct_cohort_rows).copies
    assert occurrence_counts.value_counts().to_dict() == {
        1: NUM_ROWS * 8 // 10,
        2: NUM_ROWS // 10,
    }


def test_default_setting_persists_until_last_context_exits_and_respects_explicit_value(
    spark,
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = default_setting(spark, key, 32)
    first_context.__enter__()
    with default_setting(spark, key, 32):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "32"
    assert spark.conf.get(key, None) is None
    with settings(spark, {key: 0}), default_setting(spark, key, 32):
        assert spark.conf.get(key) == "0"


def test_single_cohort_table_is_deduplicated_in_one_shuffle(spark, one_split):
    cohort_df = (
        read_dataset(spark, one_split, "study_cohort")
        .drop("aid", "yr")
        .selectExpr("*", "'RA' aid", "2018 yr")
    )
    with rows_moved(spark) as metrics:
        assert propensity.stage_subjects(cohort_df).count() == NUM_ROWS * 9 // 10
    assert metrics["shuffled"] < 1.1 * NUM_ROWS


def test_scoring_does_not_attach_full_models_to_rows(spark, one_split):
    cohort_df = read_dataset(spark, one_split, "study_cohort").where("enrolid < 1000")
    fitted_models = fit_propensity(cohort_df.where("aid = 'RA'"))
    assert "map<" not in fitted_models.attach(cohort_df).rows.schema.simpleString()
    stored_models = StoredModels(fitted_models.coefficients(), fitted_models.spec)
    assert_same_rows(
        fitted_models.transform(cohort_df),
        stored_models.transform(cohort_df).drop("status"),
        tolerance=0,
    )


def test_matching_uses_bounded_task_memory_with_one_shuffle_partition(
    spark, in_small_tasks
):
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        matched = in_small_tasks(matching.matched_cohort)
    weights = matched.groupby("vax").match_weight.sum()
    assert matched.enrolid.is_unique and weights["Unvaccinated"] == pytest.approx(
        weights["Vaccinated"]
    )


def test_match_agreement_uses_bounded_task_memory(spark, in_small_tasks):
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        overlap = in_small_tasks(matching.match_agreement_between_models)
    assert len(overlap) == 2 * 3 and overlap.jaccard.between(0, 1).all()


@pytest.mark.parametrize("model", [build_propensity_spec(), RIDGE_PROPENSITY])
def test_fit_on_prepacked_rows_matches_standalone_fit(spark, one_split, model):
    cohort_df = read_dataset(spark, one_split, "study_cohort").where("enrolid < 2000")
    prepacked_fit = fit_propensity(
        cohort_df, model=model, packed=pack_subjects(cohort_df)
    )
    assert_same_rows(
        prepacked_fit.coefficients(),
        fit_propensity(cohort_df, model=model).coefficients(),
    )
    assert (
        pack_subjects(cohort_df.withColumn("nb_inpat", cohort_df.nb_inpat / 2)) is None
    )
