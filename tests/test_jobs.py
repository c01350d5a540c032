import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equipoise import cli
from equipoise.jobs import comparison
from equipoise.jobs.deliveries import CurrentCohort, CurrentMatches
from equipoise.jobs.matching import (
    build_matched_cohort,
    match_by_day,
    match_cohort_table,
    match_scored_cohort,
    store_cohort_tables,
)
from equipoise.jobs.preparation import prepare_cohort
from equipoise.matching.caliper import CaliperMatch
from equipoise.queries import cohorts, scores
from equipoise.queries.cohorts_sql import NOISELESS_COHORT_SQL
from equipoise.queries.matching import match_agreement_between_models
from equipoise.queries.matching_sql import (
    MATCH_BY_DAY_SQL,
    MATCHED_COHORT_WITHOUT_SET_IDS_SQL,
)
from equipoise.sources.catalog import list_tables
from equipoise.sources.datasets import read_dataset
from equipoise.sources.day_table import DayTable
from equipoise.study import PROFILE, STUDY_SPEC
from tests import by_hand
from tests.by_hand import subject
from tests.made_up import make_cohort_df, make_deliveries_df
from tests.support import assert_matches_sql, assert_same_rows, data_dir, connect_duckdb

ARMS = (STUDY_SPEC.treated_level, STUDY_SPEC.control_level)


def read_smallest_dataset(spark, name):
    return read_dataset(spark, data_dir("sf0.001"), name)


def test_prepare_cohort_is_idempotent_and_accounts_for_every_line(spark):
    lines_df = read_smallest_dataset(spark, "source_lines")
    first_run_rows = prepare_cohort(spark, lines_df, "new_namespace.cohort").collect()
    assert_same_rows(
        prepare_cohort(spark, lines_df.repartition(3), "new_namespace.cohort"),
        first_run_rows,
    )
    assert (
        len(first_run_rows) + spark.table("new_namespace.cohort_rejects").count()
        == lines_df.count()
    )


def test_prepare_cohort_only_flips_ten_percent_of_labels(spark):
    noisy = (
        cohorts.prepare_cohort(spark, data_dir("sf0.01"))
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    noiseless = (
        connect_duckdb(data_dir("sf0.01"))
        .sql(NOISELESS_COHORT_SQL)
        .df()
        .set_index("line_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        noisy.drop(columns="vax"), noiseless.drop(columns="vax")
    )
    for _, flipped in (noisy.vax != noiseless.vax).groupby(
        [noiseless.vax, noiseless.agegrp]
    ):
        assert abs(flipped.sum() - len(flipped) / 10) <= 2 + 1.5 * math.sqrt(
            len(flipped)
        )


def test_split_label_noise_and_sampling_select_expected_fractions(spark):
    input_dir = data_dir("sf0.01")
    cohort_df = read_dataset(spark, input_dir, "model_cohort").select("row_id", "vax")
    split_df = cohorts.train_test_split(spark, input_dir)
    noisy_df = cohorts.label_noise(spark, input_dir)
    assert_same_rows(split_df.drop("split"), cohort_df)
    assert_same_rows(noisy_df.drop("noisy_vax"), cohort_df)
    sample_df = scores.sample_score_pairs(spark, input_dir)
    population_df = scores.align_scores_by_profile(spark, input_dir)
    assert sample_df.exceptAll(population_df).isEmpty()
    for subset_df, full_df, fraction in (
        (split_df.where("split = 'train'"), cohort_df, 0.8),
        (noisy_df.where("vax <> noisy_vax"), cohort_df, 0.1),
        (sample_df, population_df, 0.2),
    ):
        total_rows = full_df.count()
        assert abs(subset_df.count() - fraction * total_rows) <= 4 * math.sqrt(
            total_rows * fraction * (1 - fraction)
        )


def test_check_migration_resumes_from_failed_stage(spark, workspace, monkeypatch):
    def simulate_failure(*_):
        raise RuntimeError("stopped on purpose")

    lines_df = read_smallest_dataset(spark, "source_lines")
    namespace = workspace.namespace
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(comparison, "score_ridge", simulate_failure)
        comparison.check_migration(spark, lines_df, namespace)
    spark.range(1).write.saveAsTable(f"{namespace}.logit_scores")
    monkeypatch.setattr(comparison, "prepare_cohort", simulate_failure)
    monkeypatch.setattr(comparison, "score_cloglog", simulate_failure)
    result = comparison.check_migration(spark, lines_df, namespace).first()

    cloglog, logit = (
        spark.table(f"{namespace}.{name}_scores").toPandas()
        for name in ("cloglog", "logit")
    )
    joined = cloglog.merge(logit, on=list(PROFILE))
    pairs = joined.dropna(subset="prediction")
    tau = by_hand.compute_tau_b(pairs.pscore, pairs.probability.str[0])
    assert_same_rows(
        [result],
        [
            (
                lines_df.count(),
                lines_df.count() - len(logit),
                *[len(logit)] * 3,
                len(joined),
                tau,
            )
        ],
    )
    side_outputs = {
        f"comparison_{name}"
        for name in ("preview", "disagreements", "density", "histogram")
    }
    assert side_outputs | {"cloglog_scores_fit", "cloglog_scores_estimates"} <= set(
        list_tables(spark, namespace)
    )
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        comparison.check_migration(spark, lines_df, namespace, seed=7)


def test_build_matched_cohort_matches_on_persisted_scores(spark, tmp_path):
    source_df = read_smallest_dataset(spark, "study_cohort")
    matched_df = build_matched_cohort(
        spark,
        source_df.toDF(*map(str.upper, source_df.columns)),
        str(tmp_path / "study"),
    )
    scored_df = spark.read.parquet(str(tmp_path / "study" / "scored"))
    assert scored_df.count() == source_df.distinct().count()
    assert all(
        fit.converged
        for fit in spark.read.parquet(str(tmp_path / "study" / "fits")).collect()
    )
    scored_df.write.parquet(str(tmp_path / "scored_cohort.parquet"))
    assert_matches_sql(
        matched_df.drop("matched_id"), MATCHED_COHORT_WITHOUT_SET_IDS_SQL, str(tmp_path)
    )


def test_table_without_cohort_columns_is_matched_using_given_cohort_key(
    spark, workspace
):
    df = read_smallest_dataset(spark, "study_cohort").where("aid = 'RA' AND yr = 2018")
    stored_cohorts = store_cohort_tables(
        df.union(df.withColumn("aid", F.lit(" ra")).limit(5)), workspace.namespace
    )
    assert sorted(stored_cohorts) == [(" ra", 2018), ("RA", 2018)]
    assert not {"aid", "yr"} & set(
        spark.table(workspace.table("cohort_ra_2018")).columns
    )

    counts = match_cohort_table(
        spark, workspace.namespace, workspace.path("study"), ("RA", 2018)
    ).first()
    scored, matched = (
        pd.read_parquet(workspace.path(f"study/{name}/cohort=RA_2018"))
        for name in ("scored", "matched")
    )
    arm_counts = [
        sum((matched.iteration > 0).eq(is_caliper) & matched.vax.eq(arm))
        for is_caliper in (False, True)
        for arm in ARMS
    ]
    assert (
        tuple(counts) == ("RA", 2018, df.count(), scored.pscore.count(), *arm_counts)
        and min(arm_counts) > 0
    )
    assert set(zip(matched.aid, matched.yr)) == {("RA", 2018)}


def test_single_cohort_rerun_overwrites_only_its_partition(spark, tmp_path):
    source_df = read_smallest_dataset(spark, "scored_cohort")
    matched_df = match_scored_cohort(spark, source_df, str(tmp_path))
    assert_matches_sql(
        matched_df.drop("matched_id"),
        MATCHED_COHORT_WITHOUT_SET_IDS_SQL,
        data_dir("sf0.001"),
    )
    rows_before = matched_df.collect()
    files_before = set(tmp_path.rglob("*.parquet"))

    rerun_df = match_scored_cohort(
        spark, source_df.repartition(3), str(tmp_path), ("RA", 2020)
    )
    assert_same_rows(
        rerun_df, [row for row in rows_before if (row.aid, row.yr) == ("RA", 2020)]
    )
    assert {
        path.parent.name for path in files_before ^ set(tmp_path.rglob("*.parquet"))
    } == {"cohort=RA_2020"}


def test_match_by_day_resumes_without_missing_or_duplicate_days(spark, tmp_path):
    source_df = read_smallest_dataset(spark, "scored_cohort")
    partial_report_df = match_by_day(spark, source_df, str(tmp_path), max_days=1)
    assert {row.iteration for row in partial_report_df.collect()} == {1}
    initial_files = set(tmp_path.rglob("*.parquet"))

    report_df = match_by_day(spark, source_df, str(tmp_path), rows_per_commit=400)
    assert_matches_sql(report_df, MATCH_BY_DAY_SQL, data_dir("sf0.001"))
    all_files = set(tmp_path.rglob("*.parquet"))
    match_by_day(spark, source_df, str(tmp_path))
    assert initial_files < all_files == set(tmp_path.rglob("*.parquet"))
    matcher = CaliperMatch(source_df, carry=STUDY_SPEC.categories)
    assert_same_rows(
        DayTable(spark, str(tmp_path)).read(), matcher.sets(matcher.numbered_days())
    )


def test_interrupted_default_run_preserves_completed_commits(
    spark, tmp_path, monkeypatch
):
    def fail_after_first_commit(table, *args):
        if table.exists():
            raise RuntimeError("stopped on purpose")
        return original_replace(table, *args)

    original_replace = DayTable.replace
    source_df = read_smallest_dataset(spark, "scored_cohort")
    monkeypatch.setattr(DayTable, "replace", fail_after_first_commit)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        match_by_day(spark, source_df, str(tmp_path))
    assert (
        0
        < DayTable(spark, str(tmp_path)).days().count()
        < CaliperMatch(source_df).days().count()
    )


def test_upsert_keeps_latest_delivery_despite_reordering_and_replay(spark, tmp_path):
    undated = subject(3, False, 0.3)._replace(index_dt=None)
    cohort = CurrentCohort(spark, str(tmp_path))
    cohort.load(
        make_cohort_df(
            spark,
            [
                subject(1, True, 0.1),
                subject(2, False, 0.2),
                subject(2, False, 0.2),
                undated,
            ],
        )
    )
    newer_df = make_deliveries_df(
        spark,
        {(5, 11): subject(1, False, None), (5, 12): undated._replace(pscore=math.nan)},
    )
    older_df = make_deliveries_df(
        spark,
        {
            (5, 10): subject(1, True, 0.9),
            (4, 20): undated,
            (1, 21): subject(4, True, 0.4),
        },
    )
    for deliveries_df in (newer_df, older_df, newer_df):
        cohort.upsert(deliveries_df)
    assert_same_rows(
        cohort.read().select("enrolid", "pscore", "delivery_id", "outcome"),
        [
            (1, None, 11, "updated"),
            (2, 0.2, None, "kept"),
            (3, math.nan, 12, "updated"),
            (4, 0.4, 21, "inserted"),
        ],
    )


def test_rematch_moves_days_between_caliper_and_fallback_and_renumbers_iterations(
    spark, tmp_path
):
    treated_per_day = {1: 1, 2: 2, 3: 1, 4: 2}
    rows = [
        subject(10 * day + i, i < treated_per_day[day], 0.5, day)
        for day in treated_per_day
        for i in range(4)
    ]
    changes = {
        (1, 1): subject(11, True, 0.5, day=1),
        (1, 2): subject(30, False, 0.5, day=3),
        (1, 3): subject(41, True, 0.5, day=4)._replace(vax=None),
    }
    matches = CurrentMatches(spark, str(tmp_path))
    matches.publish(make_cohort_df(spark, rows))
    for _ in range(2):
        matches.rematch(make_cohort_df(spark, rows), make_deliveries_df(spark, changes))
        day_counts_df = (
            matches.read()
            .groupBy(F.day("index_day"), "iteration", "fallback", "rematched")
            .count()
        )
        assert_same_rows(
            day_counts_df,
            [(1, 1, False, True, 3), (2, 2, False, False, 3), (4, 0, True, True, 3)],
        )

    matches.publish(make_cohort_df(spark, rows[:8]))
    assert {row.index_day.day for row in matches.read().collect()} == {1, 2}


def test_models_share_more_matched_controls_than_pairs(spark):
    overlap = match_agreement_between_models(spark, data_dir("sf0.001")).toPandas()
    assert (
        overlap.shared_count <= overlap[["cloglog_count", "ridge_count"]].min(axis=1)
    ).all()
    totals = overlap.groupby("unit").sum(numeric_only=True)
    assert totals.cloglog_count["pair"] == totals.cloglog_count["control"]
    assert 0 < totals.shared_count["pair"] < totals.shared_count["control"]


def test_cli_runs_prepare_and_query_commands(spark, workspace, tmp_path, capsys):
    (tmp_path / "extracts").mkdir()
    lines = pd.read_parquet(f"{data_dir('sf0.001')}/source_lines.parquet").line
    (tmp_path / "extracts" / "all.csv").write_text(
        "".join(lines + "\n"), encoding="utf-8"
    )
    target_table = workspace.table("cohort")
    cli.main(["prepare", "--csv", str(tmp_path / "extracts"), target_table])
    assert spark.table(target_table).count() + spark.table(
        f"{target_table}_rejects"
    ).count() == len(lines)

    cli.main(
        [
            "query",
            "match_day_counts",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "days"),
        ]
    )
    assert "singleton_days" in capsys.readouterr().out
    assert len(pd.read_parquet(tmp_path / "days")) == 5
