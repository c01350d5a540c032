import math
from itertools import accumulate, product
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Window
from pyspark.sql import functions as F

from equipoise.operators.selection import extract_day
from equipoise.plans import joins
from equipoise.plans.buckets import with_buckets
from equipoise.plans.joins import Lookup, tiled_join, with_group_aggregates
from equipoise.plans.ordered import (
    RunningAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from equipoise.plans.staging import materialize_with_metrics, get_shared_dir
from equipoise.queries import cohorts
from equipoise.sources.datasets import read_dataset
from tests.support import assert_same_rows, data_dir, rows_moved


@pytest.fixture
def skewed(spark):
    """Return 600 skewed rows: half have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 25 != 1, F.col("id") % 37)
    return spark.range(600).select(key.alias("key"), "id")


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_small_lookup_uses_broadcast_join(spark, skewed, capsys):
    lookup_df = spark.range(20).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    assert "BroadcastHashJoin" in get_query_plan(
        Lookup(lookup_df).attach(skewed, ["key"]), capsys
    )


def test_lookup_size_accounts_for_string_length(spark):
    assert not Lookup(
        spark.range(40).select("id", F.repeat(F.lit("x"), 1 << 20).alias("text"))
    ).is_small


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_is_salted_and_matches_standard_join(
    spark, skewed, tight_limits, capsys, how
):
    lookup_df = spark.range(20).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = Lookup(lookup_df).attach(skewed, ["key"], how)
    assert "_salt" in get_query_plan(joined_df, capsys)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("right_filter", ["id < 300", "id < 3", "key > 0"])
def test_tiled_join_matches_standard_join(skewed, tight_limits, how, right_filter):
    right_df = skewed.where(right_filter).toDF("key", "other")
    assert_same_rows(
        tiled_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_tiled_join_distributes_hot_key_across_partitions(skewed, tight_limits):
    joined_df = tiled_join(skewed, skewed.toDF("key", "other"), ["key"], "inner")
    assert get_max_partition_rows(joined_df) < joined_df.count() / 8


def test_salting_is_consistent_across_integer_key_types(spark, skewed, tight_limits):
    lookup_df = spark.range(20).select(F.col("id").cast("int").alias("key"))
    expected_df = skewed.join(lookup_df, "key")
    assert_same_rows(Lookup(lookup_df).attach(skewed, ["key"]), expected_df)
    assert_same_rows(tiled_join(skewed, lookup_df, ["key"], "inner"), expected_df)


def test_keys_beyond_hot_key_limit_still_join(spark, tight_limits, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", 2)
    df = spark.range(500).withColumn("key", F.col("id") % 5)
    lookup_df = spark.range(5).toDF("key")
    assert_same_rows(Lookup(lookup_df).attach(df, ["key"]), df.join(lookup_df, "key"))


def test_group_aggregates_do_not_shuffle_hot_key_to_one_partition(skewed, tight_limits):
    totals_df = with_group_aggregates(skewed, ["key"], total=F.sum("id"))
    assert_same_rows(
        totals_df,
        skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key"))),
    )
    assert get_max_partition_rows(totals_df.where("total > 0")) < 300


def test_group_aggregates_match_window_on_edge_case_keys(spark):
    # Synthetic keys that would collide if naively concatenated.
    strings = [
        None,
        "",
        " ",
        "a",
        "A",
        "1",
        "|",
        "a|",
        "|a",
        "\\",
        "\\\\",
        "\\|",
        "\\N",
        "\0",
        "é",
    ]
    keys = list(product(strings, strings, [None, 1, -1, 11], [0.0, -0.0, math.nan]))
    keys_df = spark.createDataFrame(
        keys + keys[:50], "a string, b string, n int, real double"
    )
    for df in (keys_df, keys_df.where("n = 0")):
        expected_df = df.withColumn(
            "size", F.count("*").over(Window.partitionBy(*df.columns))
        )
        assert_same_rows(
            with_group_aggregates(df, df.columns, size=F.count("*")), expected_df
        )


def test_group_aggregates_shuffle_fewer_bytes_than_window_for_wide_string_keys(spark):
    group_cols = [f"covariate_{i}" for i in range(12)]
    labels = F.lit(["low", "moderate", "high", "not recorded"])
    df = spark.range(20_000).select(
        "id", *(labels[F.pmod(F.hash("id", F.lit(c)), 4)].alias(c) for c in group_cols)
    )
    with rows_moved(spark) as window_metrics:
        expected = df.select(
            "id", F.count("*").over(Window.partitionBy(*group_cols))
        ).collect()
    with rows_moved(spark) as aggregate_metrics:
        assert_same_rows(
            with_group_aggregates(df, group_cols, size=F.count("*")).select(
                "id", "size"
            ),
            expected,
        )
    assert aggregate_metrics["shuffled_bytes"] < 0.7 * window_metrics["shuffled_bytes"]
    assert aggregate_metrics["task_memory"] <= window_metrics["task_memory"]


def test_running_aggregates_span_partitions_and_split_hot_key(skewed, tight_limits):
    value = F.when(F.col("id") % 7 == 0, F.col("id") * 31 % 101)
    running_df = with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        total=RunningAggregate("sum", F.col("id")),
        highest=RunningAggregate("max", F.zeroifnull(value)),
        lowest_ahead=RunningAggregate(
            "min", F.coalesce(value, F.lit(101)), backward=True
        ),
    )
    rows, expected = skewed.collect(), []
    for key in {row.key for row in rows}:
        ids = sorted(row.id for row in rows if row.key == key)
        running_max = accumulate((i * 31 % 101 if i % 7 == 0 else 0 for i in ids), max)
        backward_min = list(
            accumulate(
                (i * 31 % 101 if i % 7 == 0 else 101 for i in reversed(ids)), min
            )
        )
        expected += [
            (key, *values)
            for values in zip(ids, accumulate(ids), running_max, reversed(backward_min))
        ]
    assert_same_rows(running_df, expected)
    assert get_max_partition_rows(running_df) < 300


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    plan = get_query_plan(top_n_per_group(skewed, ["key"], ["id"], 3), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_each_cut_point_has_its_own_bucket_even_when_adjacent(spark):
    next_after_half = math.nextafter(0.5, 1)
    values = [-1.0, -0.0, 0.0, 0.2, 0.5, next_after_half, 0.7]
    df = spark.createDataFrame([(value,) for value in values], "score double")
    bucketed_df = with_buckets(df, {"score": [0.0, 0.5, next_after_half]})
    assert [row.score_bucket for row in bucketed_df.collect()] == [0, 1, 1, 2, 3, 5, 6]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    trim_plan = get_query_plan(cohorts.trim_scores(spark, data_dir("sf0.001")), capsys)
    assert (
        "GreaterThanOrEqual(pscore,1.0E-9)" in trim_plan and "Exchange" not in trim_plan
    )
    assert "race" not in get_query_plan(
        cohorts.age_band_check(spark, data_dir("sf0.001")), capsys
    )


def test_extract_day_is_empty_for_day_without_rows(spark):
    assert extract_day(
        read_dataset(spark, data_dir("sf0.001"), "study_cohort"), "29feb1904"
    ).isEmpty()


def test_collecting_metrics_does_not_break_spark_ml(spark):
    assert materialize_with_metrics(
        spark.range(5), total=F.sum("id"), none=F.max(F.lit(None))
    )[1] == {"total": 10, "none": 0}
    df = spark.createDataFrame(
        [(i % 2, Vectors.dense(i)) for i in range(6)], ["label", "features"]
    )
    assert len(LogisticRegression(maxIter=1).fit(df).transform(df).collect()) == 6


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
