"""Bucket skewed strata into small cells by score range, and pack the cells into blocks.

Cells are assigned once. Each pass then plans its blocks from a summary with one row per cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from equipoise.functions.draws import keyed_uniform
from equipoise.matching.settling import ROUNDING_TOLERANCE, BOUNDARY_COLUMNS
from equipoise.plans.joins import Lookup
from equipoise.study import DEFAULT_SEED

# Caps a cell's weight at 1/N of a block, so a block's centre is several cells from its boundaries.
MIN_CELLS_PER_BLOCK = 8


def with_cells(rows: DataFrame, identity: Sequence[str], cell_rows: int) -> DataFrame:
    """Add a `cell` id that increases with score, sampling about one in `cell_rows` rows as split points.

    Each split point gets its own even-numbered cell, and the scores between two split points share
    an odd-numbered cell. A frequent score is almost certain to be sampled, so only even-numbered
    cells can be large.
    """
    # Bucket scores into equal-width ranges to keep each row's list of split points short.
    bucketed = rows.withColumn(
        "span", F.floor(F.col("score") * F.ceil(F.col("size") / (256 * cell_rows)))
    )
    sampled = bucketed.where(
        keyed_uniform("cut", DEFAULT_SEED, identity) < 1 / cell_rows
    )
    split_points = sampled.groupBy("stratum", "span").agg(
        F.sort_array(F.collect_set("score")).alias("cuts")
    )
    split_points = Lookup(split_points, longest=F.max(F.size("cuts")))

    position = F.col("passed")
    indexed = split_points.attach(bucketed, ["stratum", "span"], "left").withColumn(
        "passed", F.lit(0)
    )
    for power in reversed(range(split_points.metrics["longest"].bit_length())):
        next_position = position + (1 << power)
        can_advance = F.get("cuts", next_position - 1) <= F.col("score")
        indexed = indexed.withColumn(
            "passed", F.when(can_advance, next_position).otherwise(position)
        )
    is_between_splits = ~F.get("cuts", position - 1).eqNullSafe(F.col("score"))
    cell_id = F.col("span") * (1 << 32) + position * 2 + is_between_splits.cast("int")
    return indexed.select(*rows.columns, cell_id.alias("cell"))


def is_single_score_cell() -> Column:
    return F.col("cell") % 2 == 0


def cell_window(
    direction: int, *partition_columns: str, own: bool = False
) -> WindowSpec:
    """Return a window over a stratum's cells below (-1) or above (+1) the current cell, inclusive if `own`."""
    window = Window.partitionBy("stratum", *partition_columns).orderBy(
        F.asc("cell") if direction < 0 else F.desc("cell")
    )
    return window.rowsBetween(Window.unboundedPreceding, 0 if own else -1)


def plan_blocks(
    rows: DataFrame, load: Column, block_rows: int, offset: int, max_task_rows: int
) -> DataFrame:
    """Return one row per matchable cell, with its `block` and that block's `BOUNDARY_COLUMNS`.

    Cells are packed into a block until their total `load` reaches `block_rows`. Contention is highest
    at the earliest pending `turn`, so packing proceeds outwards from that point, shifted by `offset`
    rows, and the first blocks on either side are merged. A stratum with at most `max_task_rows` rows
    left becomes a single block. Tied scores are consumed in tie-break order, so only the first
    `ration` rows of a large cell need to be loaded.
    """
    stratum_window = Window.partitionBy("stratum")
    block_window = Window.partitionBy("stratum", "block")
    max_cell_load = block_rows // MIN_CELLS_PER_BLOCK

    # Rows at the same rounded distance must be processed together, so no block boundary may split them.
    tolerance = F.col("width") * (2 * ROUNDING_TOLERANCE)
    gap_below = F.least("treated_min", "control_min") - F.greatest(
        "treated_floor", "control_floor"
    )
    gap_above = F.least("treated_ceiling", "control_ceiling") - F.greatest(
        "treated_max", "control_max"
    )
    weight = F.when(gap_below > tolerance, F.least(load, F.lit(max_cell_load)))
    cells = _matchable_cells(rows).withColumn(
        "load_below", F.zeroifnull(F.sum(weight).over(cell_window(-1)))
    )
    start = (
        F.col("load_below")
        - F.min_by("load_below", "first_turn").over(stratum_window)
        + offset
    )
    must_split = (
        F.sum(F.col("treated_rows") + F.col("control_rows")).over(stratum_window)
        > max_task_rows
    )
    cells = cells.withColumns(
        {
            "opened": F.when(
                must_split & (gap_below > tolerance),
                (start / block_rows).cast("bigint"),
            ),
            "supply": F.when(
                F.least(gap_below, gap_above) > tolerance, F.col("control_rows")
            ).otherwise(0),
            "first_turn": F.min("first_turn").over(stratum_window),
            "last_turn": F.max("last_turn").over(stratum_window),
        }
    )
    cells = cells.withColumn("block", F.max("opened").over(cell_window(-1, own=True)))

    is_large = is_single_score_cell() & (load > max_cell_load) & F.isnotnull("block")
    row_limit = F.when(
        is_large,
        F.greatest(
            F.floor(max_task_rows / F.count_if(is_large).over(block_window)), F.lit(1)
        ),
    )
    boundaries = [
        (F.min if name.endswith("floor") else F.max)(name)
        .over(block_window)
        .alias(name)
        for name in BOUNDARY_COLUMNS
    ]
    # A stratum's cells have consecutive ids, which leaves room to number its blocks consecutively.
    block_id = F.min("id").over(stratum_window) + F.dense_rank().over(
        stratum_window.orderBy("block")
    )
    return cells.withColumn("id", F.monotonically_increasing_id()).select(
        *("stratum", "cell", "width", "supply", "first_turn", "last_turn"),
        *("treated_rows", "treated_front", "control_rows", "control_front"),
        *boundaries,
        row_limit.alias("ration"),
        (F.min("cell").over(block_window) == F.col("cell")).alias("opens_block"),
        block_id.alias("block"),
    )


def _matchable_cells(rows: DataFrame) -> DataFrame:
    """Summarise the cells, counting an arm's rows only if the other arm is within the caliper."""
    aggregates = [
        F.max("caliper").alias("width"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
    ]
    boundaries, counts = {}, {}
    for arm, other_arm, in_arm in (
        ("treated", "control", F.col("is_treated")),
        ("control", "treated", ~F.col("is_treated")),
    ):
        aggregates += [
            F.count_if(in_arm).alias(f"{arm}_rows"),
            F.min(F.when(in_arm, F.col("seat"))).alias(f"{arm}_front"),
            F.min(F.when(in_arm, F.col("score"))).alias(f"{arm}_min"),
            F.max(F.when(in_arm, F.col("score"))).alias(f"{arm}_max"),
        ]
        boundaries[f"{arm}_floor"] = F.coalesce(
            F.max(f"{arm}_max").over(cell_window(-1)), F.lit(-math.inf)
        )
        boundaries[f"{arm}_ceiling"] = F.coalesce(
            F.min(f"{arm}_min").over(cell_window(1)), F.lit(math.inf)
        )
        gap = F.least(
            F.col(f"{arm}_min") - F.col(f"{other_arm}_floor"),
            F.col(f"{other_arm}_ceiling") - F.col(f"{arm}_max"),
        )
        is_matchable = (F.col(f"{other_arm}_rows") > 0) | (gap <= F.col("width"))
        counts[f"{arm}_rows"] = F.when(is_matchable, F.col(f"{arm}_rows")).otherwise(0)
    cells = rows.groupBy("stratum", "cell").agg(*aggregates)
    return (
        cells.withColumns(boundaries)
        .withColumns(counts)
        .where("treated_rows + control_rows > 0")
    )
