import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from equipoise.operators.alignment import ModelScores
from equipoise.operators.distributions import histogram, estimate_kernel_density
from equipoise.operators.kendall import PAIR_COUNT_COLUMNS, compute_kendall_tau
from equipoise.operators.profile_pairs import ProfilePairs
from equipoise.operators.quality import approx_subject_counts
from equipoise.operators.ranks import with_ranks
from equipoise.operators.roc import ScoreLevels, approx_roc_curve, compute_auc_by_score
from equipoise.queries import cohorts
from equipoise.queries import scores as queries
from equipoise.session import TASK_ROWS_KEY, settings
from equipoise.sources.datasets import read_dataset
from tests import by_hand
from tests.support import assert_same_rows, data_dir, connect_duckdb, rows_moved

SIX_PAIRS = [
    (1, 0.125, 0.125, 0),
    (2, 0.25, 0.375, 0),
    (3, 0.25, 0.25, 1),
    (4, 0.5, 0.25, 0),
    (5, 0.625, 0.75, 1),
    (6, 0.625, 0.75, 1),
]
ARM_SCORES_SQL = """
    SELECT aid, yr, if(vax = 'Vaccinated', 'treated', 'control'), list(pscore ORDER BY pscore)
    FROM (SELECT DISTINCT * FROM scored_cohort)
    WHERE vax IN ('Vaccinated', 'Unvaccinated') AND isfinite(pscore) GROUP BY ALL"""


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX_PAIRS, "id int, x double, y double, label int")


@pytest.fixture(params=["given", "made up"])
def folder(request, made_up_tables) -> str:
    return data_dir("sf0.01") if request.param == "given" else made_up_tables


def make_scores_df(spark, scores):
    return spark.createDataFrame(
        [("all", score, 1) for score in scores], "name string, score double, weight int"
    )


def make_profile_pairs(spark, left_rows, right_rows) -> ProfilePairs:
    def make_model_scores(name, rows):
        rows_with_ids = [(case_id, *row) for case_id, row in enumerate(rows)]
        df = spark.createDataFrame(
            rows_with_ids, "case_id bigint, kind int, value double"
        )
        return ModelScores(name, df, F.col("value"), profile=["kind"])

    return ProfilePairs(
        make_model_scores("a", left_rows), make_model_scores("b", right_rows)
    )


def test_score_statistics_match_hand_computed_values(spark, six):
    kendall = compute_kendall_tau(six, "x", "y").first()
    assert (kendall.concordant, kendall.discordant, kendall.tau) == (
        11,
        1,
        pytest.approx(10 / 13),
    )
    assert kendall.p_value == pytest.approx(
        math.erfc(kendall.z / math.sqrt(2)), abs=1e-12
    )
    ranks_df = (
        with_ranks(six, {"x": "x_rank", "y": "y_rank"})
        .orderBy("id")
        .select("x_rank", "y_rank")
    )
    assert [tuple(row) for row in ranks_df.collect()] == [
        (1, 1),
        (2, 4),
        (2, 2),
        (4, 2),
        (5, 5),
        (5, 5),
    ]
    assert ScoreLevels(
        six, F.col("x"), F.col("label") == 1
    ).concordance().first().auc == pytest.approx(5 / 6)
    bins_df = histogram(
        make_scores_df(spark, [x for _, x, _, _ in SIX_PAIRS]), ["name"], bins=4
    ).orderBy("bin_no")
    assert [row.weight for row in bins_df.collect()] == [1, 2, 0, 3]


def test_kendall_tau_is_exact_on_skewed_data(spark, tight_limits):
    rng = np.random.default_rng(8)
    x = np.where(rng.random(900) < 0.35, 0.5, rng.random(900))
    y = np.where(rng.random(900) < 0.35, 0.0, (x + rng.normal(0, 0.3, 900)).round(2))
    invalid_pairs = [(None, 0.1), (0.1, math.nan), (math.inf, 0.2)]
    df = spark.createDataFrame(
        [*zip(x.tolist(), y.tolist()), *invalid_pairs], "x double, y double"
    )
    actual_df = compute_kendall_tau(df, "x", "y").select(
        "size", *PAIR_COUNT_COLUMNS, "tau"
    )
    assert_same_rows(
        actual_df,
        [(900, *by_hand.count_kendall_pairs(x, y), by_hand.compute_tau_b(x, y))],
    )


@pytest.mark.parametrize(
    "pairs",
    [[], [(0.1, 0.2)], [(0.1, 0.2), (0.3, 0.4)], [(0.5, 0.1), (0.5, 0.2), (0.5, 0.3)]],
)
def test_kendall_tau_is_null_for_too_few_pairs_or_constant_score(
    spark, tmp_path, pairs
):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "case_id long, pscore double, p double",
    )
    df.write.parquet(str(tmp_path / "cloglog_scores.parquet"))
    df.selectExpr("case_id", "array(p, 1 - p) AS probability").write.parquet(
        str(tmp_path / "logit_scores.parquet")
    )
    (row,) = queries.kendall_tau(spark, str(tmp_path)).collect()
    assert (row.case_count, row.discordant, row.tau, row.z, row.p_value) == (
        len(pairs),
        0,
        None,
        None,
        None,
    )


def test_kendall_tau_is_exact_for_profiles_with_many_scores(spark):
    rng = np.random.default_rng(9)

    def generate_rows():
        kinds = [0] * 30 + [1] * 22 + rng.integers(2, 25, 40).tolist()
        return [
            (kind, round(kind % 5 / 10 + rng.random() / 2, 2)) for kind in kinds
        ] + [(0, None), (1, math.nan)]

    left_rows = generate_rows()
    right_rows = generate_rows()
    x, y = zip(
        *(
            (a, b)
            for left_key, a in left_rows[:-2]
            for right_key, b in right_rows[:-2]
            if left_key == right_key
        )
    )
    with settings(
        spark,
        {TASK_ROWS_KEY: 40, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        pairs = make_profile_pairs(spark, left_rows, right_rows)
        assert pairs.pair_count == len(x)
        assert pairs.agreement().first().tau == pytest.approx(
            by_hand.compute_tau_b(x, y), abs=1e-12
        )


def test_kendall_tau_on_large_profiles_does_not_shuffle_pairs(spark):
    rng = np.random.default_rng(12)
    x, y = (rng.random((12, 500)) + np.arange(12)[:, None] / 20 for _ in range(2))
    sign_sums = [
        [[np.sign(a[:, None] - b).sum() for a in axis] for b in axis] for axis in (x, y)
    ]
    untied_count = math.comb(3_000_000, 2) - 6000 * math.comb(500, 2)
    inputs = (
        [(kind, score) for kind, scores in enumerate(axis.tolist()) for score in scores]
        for axis in (x, y)
    )
    with rows_moved(spark) as metrics:
        pairs = make_profile_pairs(spark, *inputs)
        tau = pairs.agreement().first().tau
    assert (
        tau
        == pytest.approx(np.multiply(*sign_sums).sum() / 2 / untied_count, abs=1e-12)
        and metrics["shuffled"] < 200_000
    )
    assert pairs.approx_agreement().first().tau == pytest.approx(tau, abs=0.01)


def test_approx_kendall_tau_runs_fewer_jobs_than_exact(spark):
    score_dfs = (
        read_dataset(spark, data_dir("sf0.01"), name)
        for name in ("cloglog_scores", "logit_scores")
    )
    pairs = ProfilePairs(
        ModelScores.cloglog(next(score_dfs)), ModelScores.logit(next(score_dfs))
    )
    with rows_moved(spark) as exact_metrics:
        tau = pairs.agreement().first().tau
    with rows_moved(spark) as approx_metrics:
        assert pairs.approx_agreement().first().tau == pytest.approx(tau, abs=0.01)
    assert approx_metrics["jobs"] < exact_metrics["jobs"]


def test_profile_join_matches_equal_non_null_keys_and_keeps_duplicates(spark):
    # Synthetic profiles; only the first one matches across both sides.
    shared_rows = [
        (1, "a", "b", 0.1),
        (1, "a", "b", 0.1),
        (2, None, "b", 0.2),
        (3, None, None, 0.3),
    ]
    inputs = {
        "a": [*shared_rows, (4, "a|", "b", 0.4)],
        "b": [*shared_rows, (4, "a", "|b", 0.4), (5, "", "b", 0.5)],
    }
    schema = "case_id bigint, race string, region string, value double"
    left, right = (
        ModelScores(
            name,
            spark.createDataFrame(rows, schema),
            F.col("value"),
            profile=["race", "region"],
        )
        for name, rows in inputs.items()
    )
    pairs = ProfilePairs(left, right)
    assert (pairs.joined_rows, pairs.pair_count) == (7, 4)


def test_disjoint_profiles_produce_no_pairs(spark):
    pairs = make_profile_pairs(spark, [(1, 0.5), (1, 0.6)], [(2, 0.5)])
    assert (pairs.joined_rows, pairs.pair_count) == (2, 0)
    assert tuple(pairs.agreement().first()) == (None, None, None)
    assert pairs.approx_agreement().first().tau is None
    assert (
        pairs.histogram().isEmpty()
        and pairs.density().isEmpty()
        and pairs.top_disagreements().isEmpty()
    )


@pytest.mark.parametrize("tied_share", [0.0, 0.998])
def test_approx_kendall_tau_is_within_tolerance_under_heavy_ties(spark, tied_share):
    rng = np.random.default_rng(10)
    x = np.where(rng.random(4000) < tied_share, 0.0, rng.random(4000))
    y = x + rng.normal(0, 0.2, 4000) * (x > 0)
    pairs = make_profile_pairs(
        spark, list(enumerate(x.tolist())), list(enumerate(y.tolist()))
    )
    assert pairs.approx_agreement().first().tau == pytest.approx(
        by_hand.compute_tau_b(x, y), abs=0.01
    )


def test_approx_kendall_tau_is_close_to_exact_on_stored_scores(spark):
    exact = queries.compare_model_scores(spark, data_dir("sf0.001")).first()
    estimate = queries.approx_kendall_tau(spark, data_dir("sf0.001")).first()
    assert tuple(estimate) == (exact.pair_count, pytest.approx(exact.tau, abs=0.01))


def test_constant_score_widens_histogram_range_and_has_no_density(spark):
    scores_df = make_scores_df(spark, [0.25] * 3)
    assert_same_rows(
        histogram(scores_df, ["name"], 2),
        [("all", 1, -0.25, 0.25, 0), ("all", 2, 0.25, 0.75, 3)],
    )
    assert estimate_kernel_density(scores_df, ["name"]).isEmpty()


def test_fpr_and_auc_are_null_when_class_is_missing(six):
    x, all_positive = F.col("x"), F.lit(True)
    assert {
        row.fpr for row in ScoreLevels(six, x, all_positive).roc_curve().collect()
    } == {None}
    auc_df = compute_auc_by_score(
        {
            "one class": (six, x, all_positive),
            "no scores": (six, x * math.nan, all_positive),
        }
    )
    assert_same_rows(auc_df, [("one class", 6, 0, None), ("no scores", 0, 0, None)])


def test_approx_roc_curve_has_exact_points_and_auc_within_tolerance(spark):
    rng = np.random.default_rng(11)
    scores = np.where(rng.random(6000) < 0.3, 0.4, rng.random(6000))
    labels = (rng.random(6000) < scores**3).astype(int)
    df = spark.createDataFrame(
        zip(scores.tolist(), labels.tolist()), "score double, label int"
    )
    curve = approx_roc_curve(df, F.col("score"), F.col("label") == 1).toPandas()
    curve = curve.sort_values("threshold", ascending=False)

    assert (
        len(curve) <= 1000
        and curve.threshold.min() == scores.min()
        and curve.threshold.isin(scores).all()
    )
    assert list(curve.true_positives) == [
        labels[scores >= threshold].sum() for threshold in curve.threshold
    ]
    auc = np.trapezoid([0, *curve.tpr], [0, *curve.fpr])
    assert auc == pytest.approx(by_hand.compute_auc(scores, labels), abs=0.002)
    threshold_intervals = zip(curve.threshold, [math.inf, *curve.threshold])
    assert (
        max(
            ((low < scores) & (scores < high)).sum()
            for low, high in threshold_intervals
        )
        <= 60
    )


def test_approx_roc_curve_is_subset_of_exact_on_stored_scores(spark):
    approx_points = queries.approx_roc_curve(spark, data_dir("sf0.01")).collect()
    assert 100 < len(approx_points) <= 1000
    assert set(approx_points) <= set(
        queries.roc_curve(spark, data_dir("sf0.01")).collect()
    )


def test_approx_quantiles_are_observed_scores_within_rank_error(spark, folder):
    groups = {
        tuple(key): scores
        for *key, scores in connect_duckdb(folder).sql(ARM_SCORES_SQL).fetchall()
    }
    quantiles = queries.approx_score_quantiles(spark, folder).collect()
    assert len(quantiles) == 7 * len(groups)
    for row in quantiles:
        scores = groups[row[:3]]
        ranks = np.flatnonzero(np.array(scores) == row.score) + 1
        assert row.row_count == len(scores)
        assert min(
            abs(ranks - len(scores) * row.percentile_no / 100)
        ) <= 1 + 0.001 * len(scores)


def test_approx_densities_are_close_to_exact(spark, folder):
    curves = (
        queries.approx_density_by_arm(spark, folder)
        .toPandas()
        .groupby(["aid", "yr", "arm"])
    )
    groups = connect_duckdb(folder).sql(ARM_SCORES_SQL).fetchall()
    assert curves.ngroups == len(groups)
    for *key, scores in groups:
        curve = curves.get_group(tuple(key)).sort_values("point_no")
        bandwidth = np.std(scores, ddof=1) * len(scores) ** -0.2
        grid = np.linspace(scores[0] - 3 * bandwidth, scores[-1] + 3 * bandwidth, 200)
        exact = np.exp(-(((grid[:, None] - scores) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.grid_score, grid, atol=1e-12)
        np.testing.assert_allclose(curve.density, exact, atol=0.002 * exact.max())


def test_subject_counts_are_exact_for_small_groups(spark):
    expected = connect_duckdb(data_dir("sf0.001")).sql(
        """SELECT aid, yr, CASE vax WHEN 'Vaccinated' THEN 'treated' WHEN 'Unvaccinated' THEN 'control'
            ELSE 'other' END AS arm, count(*), count(DISTINCT enrolid)
        FROM study_cohort GROUP BY GROUPING SETS ((aid, yr, arm), (aid, arm))"""
    )
    assert_same_rows(
        cohorts.approx_distinct_subjects(spark, data_dir("sf0.001")),
        expected.fetchall(),
    )


def test_subject_counts_for_large_groups_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    cohort_df = spark.range(300_000).selectExpr(
        "id % 200000 AS enrolid",
        "'RA' AS aid",
        "2018 + id DIV 150000 AS yr",
        "'Unvaccinated' AS vax",
    )
    counts, counts_with_duplicates = (
        {row.yr: row.subject_count for row in approx_subject_counts(df).collect()}
        for df in (cohort_df, cohort_df.union(cohort_df).repartition(5))
    )
    assert (
        counts
        == counts_with_duplicates
        == pytest.approx({2018: 150_000, 2019: 150_000, None: 200_000}, rel=0.03)
    )
