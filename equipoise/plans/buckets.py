"""Range bucketing of scores, with cut points at sample quantiles.

The cut points only affect load balancing; results computed from the buckets are exact. A score equal
to a cut point gets its own odd-numbered bucket, which isolates heavily skewed values so that callers
can skip or salt them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.session import get_shuffle_partitions, task_rows

_MAX_BUCKETS = 200_000
_BUCKETS_PER_PARTITION = 4
_MIN_ROWS_PER_BUCKET = 5_000
# With this many samples, bucket sizes vary by about a sixth, and the largest sample takes 50 MB per column.
_SAMPLES_PER_BUCKET = 32
_MIN_SAMPLE_SIZE = 20_000


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Choose a bucket count so that each bucket fits in a task and, given enough rows, partitions are balanced."""
    balanced_count = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
        row_count // _MIN_ROWS_PER_BUCKET,
    )
    return min(
        max(math.ceil(row_count / task_rows(spark)), balanced_count, 2), _MAX_BUCKETS
    )


def compute_quantile_cuts(
    df: DataFrame, counts: Mapping[str, int], num_buckets: int
) -> dict[str, list[float]]:
    """Compute cut points that divide each score column's non-null values into roughly equal-sized buckets.

    `counts` holds each column's measured non-null count. Only a sample is collected to the driver, and its
    size depends on the number of buckets rather than the number of rows or partitions.
    """
    sample_size = max(
        _SAMPLES_PER_BUCKET * min(num_buckets, _MAX_BUCKETS), _MIN_SAMPLE_SIZE
    )
    sampled = (
        F.when(F.rand(0) * count < sample_size, F.col(score).cast("double"))
        for score, count in counts.items()
    )
    sample_table = df.select(*sampled).toDF(*counts).dropna(how="all").toArrow()
    return {
        score: _cuts_from_sample(sample_table[score].to_numpy(), num_buckets)
        for score in counts
    }


def with_buckets(df: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add `<score>_bucket` for each score column, whose values must be finite or null."""
    for score, score_cuts in cuts.items():
        bucket_col = bucket_of(score)
        edges, bucket_ids = _bucket_edges(score_cuts)
        # Adding zero normalizes -0.0 to 0.0, which the binary search would otherwise treat as distinct.
        bucketizer = Bucketizer(
            splits=[*edges, math.inf], inputCol="_searched", outputCol=bucket_col
        )
        bucketed = bucketizer.transform(df.withColumn("_searched", F.col(score) + 0.0))
        bucket = F.col(bucket_col).cast("int")
        if bucket_ids != list(range(len(bucket_ids))):
            bucket = F.from_json(F.lit(str(bucket_ids)), "array<int>")[bucket]
        df = bucketed.select(*df.columns, bucket.alias(bucket_col, metadata={}))
    return df


def bucket_of(score: str) -> str:
    return f"{score}_bucket"


def is_single_value_bucket(score: str) -> Column:
    """Return whether the row's bucket is reserved for a single score value."""
    return F.col(bucket_of(score)) % 2 == 1


def _cuts_from_sample(sample: np.ndarray, num_buckets: int) -> list[float]:
    values = np.sort(sample[~np.isnan(sample)])
    return (
        np.unique(
            values[np.arange(1, num_buckets) * len(values) // num_buckets]
        ).tolist()
        if values.size
        else []
    )


def _bucket_edges(cuts: Sequence[float]) -> tuple[list[float], list[int]]:
    """Return the lower edges and IDs of the buckets whose range contains at least one representable double."""
    bucket_id_by_edge = {-math.inf: 0}
    for index, cut in enumerate(cuts or [0.0]):
        bucket_id_by_edge[cut + 0.0] = 2 * index + 1
        bucket_id_by_edge[math.nextafter(cut, math.inf) + 0.0] = 2 * index + 2
    bucket_id_by_edge.pop(math.inf, None)
    return list(bucket_id_by_edge), list(bucket_id_by_edge.values())
