"""Net concordance (concordant minus discordant pairs) between profiles with many scores and all other profiles.

A profile's points are the Cartesian product of its left and right scores. The net concordance between two
profiles is therefore a product of one factor per axis: increasing minus decreasing score pairs. Within a
profile it is zero. A single scan over the sorted scores computes these factors, maintaining a vector of
running counts with an entry per wide profile. Score pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equipoise.plans.joins import Lookup
from equipoise.plans.staging import materialize_with_metrics, register_module_by_value

register_module_by_value(__name__)

_MAX_CELLS_PER_BATCH = 1 << 20
# A wide profile's scores are counted both before and after queries (`_ASKS`) at the same score, so ties cancel.
_CARRIED, _BEFORE, _ASKS, _AFTER = range(4)


def compute_wide_net_concordance(
    score_counts: DataFrame, wide_lookup: Lookup
) -> DataFrame:
    """Return partial `lead` values that sum to the net concordance of all pairs involving a wide profile.

    `score_counts` holds the row count (`rows`) per `profile`, `axis` and `score`. `wide_lookup` maps each
    wide profile to a zero-based index in `entry`.
    """
    width = wide_lookup.row_count
    is_wide = F.isnotnull("entry")
    steps = F.explode(
        F.when(is_wide, F.lit([_BEFORE, _ASKS, _AFTER])).otherwise(F.lit([_ASKS]))
    )
    events = wide_lookup.attach(score_counts, ["profile"], "left").withColumn(
        "step", steps
    )
    events = events.withColumn(
        "entry", F.col("entry") + F.when(F.col("axis") == "x", 0).otherwise(width)
    )
    partitioned, metrics = materialize_with_metrics(
        events.repartitionByRange("axis", "score", "step", "profile").withColumn(
            "slice", F.spark_partition_id()
        ),
        last=F.max("slice"),
    )
    scan_input = partitioned.unionByName(
        _compute_slice_offsets(partitioned, metrics["last"]), allowMissingColumns=True
    )
    scan_input = scan_input.repartitionById(
        metrics["last"] + 1, "slice"
    ).sortWithinPartitions("axis", "score", "step")
    schema = score_counts.select(
        "profile", F.lit(None).cast("array<double>").alias("rising")
    ).schema.toNullable()
    partials = scan_input.mapInArrow(partial(_scan_slices, width=width), schema)

    factors = F.col("rising")
    totals = partials.groupBy("profile").agg(
        vector_to_array(Summarizer.sum(array_to_vector(factors))).alias("rising")
    )
    products = F.zip_with(
        F.slice(factors, 1, width),
        F.slice(factors, width + 1, width),
        lambda x, y: x * y,
    )
    return totals.select(
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("lead")
    )


def _compute_slice_offsets(events: DataFrame, last_slice: int) -> DataFrame:
    """Compute the initial running count (rows below minus rows above) for each entry and range partition (`slice`)."""
    counts = (
        events.where(F.col("step") != _ASKS)
        .groupBy("entry", "slice")
        .agg(F.sum("rows").alias("rows"))
    )
    slice_ids = F.explode(F.sequence(F.lit(0), F.lit(last_slice)))
    zero_counts = counts.select("entry").distinct().select("entry", slice_ids, F.lit(0))
    dense_counts = (
        counts.union(zero_counts)
        .groupBy("entry", "slice")
        .agg(F.sum("rows").alias("rows"))
    )
    window = Window.partitionBy("entry")
    offset = (
        F.sum("rows").over(window.orderBy("slice"))
        - F.col("rows")
        - F.shiftright(F.sum("rows").over(window), 1)
    )
    return dense_counts.select(
        "entry", "slice", offset.alias("rows"), F.lit(_CARRIED).alias("step")
    )


def _scan_slices(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk of a slice, each profile's net increasing pairs against every wide profile on both axes."""
    offset = np.zeros(2 * width)
    chunk_size = max(_MAX_CELLS_PER_BATCH // (2 * width), 1)
    for events in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        row_counts = events["rows"].to_numpy()
        entries = events["entry"].fill_null(-1).to_numpy()
        is_query = events["step"].to_numpy() == _ASKS
        running_counts = np.zeros((len(events), 2 * width))
        running_counts[~is_query, entries[~is_query]] = row_counts[~is_query]
        running_counts = offset + running_counts.cumsum(axis=0)
        offset = running_counts[-1]

        queries = events.filter(is_query)
        is_x_axis = queries["axis"].to_numpy(zero_copy_only=False) == "x"
        # A pair of wide profiles is counted once from each side, so halve the weight to avoid double counting.
        weights = row_counts[is_query] * np.where(
            is_x_axis & (entries[is_query] >= 0), 0.5, 1.0
        )
        axis_mask = is_x_axis[:, None] == (np.arange(2 * width) < width)
        profiles = queries["profile"].dictionary_encode()
        factors = np.zeros((len(profiles.dictionary), 2 * width))
        np.add.at(
            factors,
            profiles.indices.to_numpy(),
            running_counts[is_query] * axis_mask * weights[:, None],
        )
        vectors = pa.FixedSizeListArray.from_arrays(factors.ravel(), 2 * width).cast(
            pa.list_(pa.float64())
        )
        yield pa.record_batch({"profile": profiles.dictionary, "rising": vectors})
