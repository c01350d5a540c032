"""Tests for shuffle volume and edge-case handling in cohort loads and upserts. All rows are synthetic."""

import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from equipoise.jobs.deliveries import CurrentCohort
from equipoise.session import TASK_ROWS_KEY, settings
from equipoise.study import DAY_COLUMN, STUDY_SPEC
from tests.by_hand import subject
from tests.made_up import make_cohort_df, make_deliveries_df
from tests.support import assert_same_rows, rows_moved

NUM_ROWS = 20_000


def scored(spark, enrolid=f"{NUM_ROWS - 1} - id", day="enrolid % 20"):
    return (
        spark.range(NUM_ROWS)
        .selectExpr(f"{enrolid} AS enrolid")
        .selectExpr(
            *(
                "enrolid",
                "'RA' AS aid",
                "2021 AS yr",
                "'Vaccinated' AS vax",
                "0.5D AS pscore",
            ),
            f"TIMESTAMP_NTZ '2021-01-01 00:00:00' + make_dt_interval(int({day})) AS index_dt",
            *(f"string(enrolid % 3) AS {name}" for name in STUDY_SPEC.categories),
        )
    )


def add_delivery_metadata(df):
    return df.selectExpr(
        "*",
        "enrolid AS delivery_id",
        "TIMESTAMP_NTZ '2021-06-01 00:00:00' AS received_at",
    )


def test_each_version_is_shuffled_once(spark, tmp_path):
    cohort = CurrentCohort(spark, str(tmp_path))
    df = scored(spark)
    with rows_moved(spark) as load_metrics:
        cohort.load(df)
    with rows_moved(spark) as upsert_metrics:
        cohort.upsert(add_delivery_metadata(df.where("enrolid < 100")))
    assert_same_rows(
        cohort.read().groupBy("outcome").count(),
        [("kept", NUM_ROWS - 100), ("updated", 100)],
    )
    assert (
        load_metrics["shuffled"] < 1.1 * NUM_ROWS
        and upsert_metrics["shuffled"] < 1.1 * NUM_ROWS
    )


def test_hot_key_versions_are_merged_before_shuffle(spark, tmp_path):
    cohort = CurrentCohort(spark, str(tmp_path))
    df = scored(spark, enrolid="id * (id % 2)")
    with settings(spark, {TASK_ROWS_KEY: NUM_ROWS}):
        with rows_moved(spark) as load_metrics:
            cohort.load(df)
        with rows_moved(spark) as upsert_metrics:
            cohort.upsert(add_delivery_metadata(df.where("enrolid = 0")))
    assert_same_rows(
        cohort.read().groupBy("outcome").count(),
        [("kept", NUM_ROWS // 2), ("updated", 1)],
    )
    assert (
        load_metrics["shuffled"] < 0.6 * NUM_ROWS
        and upsert_metrics["shuffled"] < 0.1 * NUM_ROWS
    )


def test_files_are_range_partitioned_by_date_and_split_skewed_day(spark, tmp_path):
    cohort = CurrentCohort(spark, str(tmp_path))
    df = scored(spark, day="greatest(enrolid % 50, 35)")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for write_fn, versions_df in (
            (cohort.load, df),
            (cohort.upsert, add_delivery_metadata(df)),
        ):
            write_fn(versions_df)
            batch_df = spark.read.parquet(str(max(tmp_path.glob("rows/*")))).withColumn(
                "file", F.input_file_name()
            )
            file_stats = (
                batch_df.groupBy("file")
                .agg(F.min(DAY_COLUMN), F.max(DAY_COLUMN), F.count("*"))
                .drop("file")
                .collect()
            )
            assert all(
                earlier[1] <= later[0]
                for earlier, later in pairwise(sorted(file_stats))
            )
            assert max(row_count for _, _, row_count in file_stats) < 0.4 * NUM_ROWS


@pytest.mark.parametrize("copies", [2, 100])
def test_drops_only_exact_duplicates_and_matches_null_keys(
    spark, tmp_path, tight_limits, copies
):
    null_key_row = subject(None, True, 0.1, stratum=None)._replace(
        aid=None, yr=None, index_dt=None
    )
    conflicting_rows = [
        subject(1, True, 0.1),
        subject(1, True, None),
        subject(1, True, 0.1, stratum=""),
    ]
    special_float_rows = [
        subject(2, True, math.nan),
        subject(3, True, -0.0),
        subject(3, True, 0.0),
    ]
    cohort = CurrentCohort(spark, str(tmp_path))
    cohort.load(
        make_cohort_df(
            spark, [null_key_row, *conflicting_rows, *special_float_rows] * copies
        )
    )
    cohort.upsert(
        make_deliveries_df(
            spark,
            {
                (1, delivery_id): null_key_row._replace(pscore=0.9)
                for delivery_id in range(copies)
            },
        )
    )
    current_df = cohort.read().select(
        "enrolid", F.col("pscore").cast("string"), "delivery_id", "outcome"
    )
    unchanged_rows = [(1, "0.1"), (1, "0.1"), (1, None), (2, "NaN"), (3, "0.0")]
    assert_same_rows(
        current_df,
        [
            (None, "0.9", copies - 1, "updated"),
            *((*row, None, "kept") for row in unchanged_rows),
        ],
    )


def test_handles_empty_cohort_and_deliveries(spark, tmp_path):
    cohort = CurrentCohort(spark, str(tmp_path))
    cohort.load(make_cohort_df(spark, []))
    assert cohort.read().isEmpty()
    for versions in ({(1, 7): subject(1, True, 0.5)}, {}):
        cohort.upsert(make_deliveries_df(spark, versions))
        assert_same_rows(
            cohort.read().select("enrolid", "delivery_id", "outcome"),
            [(1, 7, "inserted")],
        )
