"""Tests for score bucketing with sample-based quantile cut points."""

from equipoise.plans.buckets import compute_quantile_cuts, with_buckets
from tests.support import rows_moved


def test_quantile_cuts_balance_dense_and_sparse_columns_and_isolate_heavy_hitter(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 7.5, sqrt(id)) AS x", "if(id % 1000 = 0, id, NULL) AS y"
    )
    with rows_moved(spark) as metrics:
        cuts = compute_quantile_cuts(df, {"x": 300_000, "y": 300}, 30)
    assert (metrics["jobs"], metrics["shuffled"]) == (1, 0)
    assert cuts["y"] == [10_000.0 * step for step in range(1, 30)]

    bucket_sizes = dict(
        with_buckets(df, {"x": cuts["x"]}).groupBy("x_bucket").count().collect()
    )
    assert bucket_sizes.pop(2 * cuts["x"].index(7.5) + 1) == 100_000
    assert max(bucket_sizes.values()) < 12_000


def test_column_without_valid_values_has_no_cuts(spark):
    df = spark.range(3).selectExpr("double(NULL) AS x", "double('NaN') AS y", "1 AS z")
    assert compute_quantile_cuts(df, {"x": 0, "y": 3, "z": 3}, 4) == {
        "x": [],
        "y": [],
        "z": [1.0],
    }
    assert compute_quantile_cuts(df.limit(0), {"z": 0}, 4) == {"z": []}
