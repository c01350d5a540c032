"""Count-based upper bounds on how many of a block's controls other blocks consume by each turn.

A treated row matches across a block boundary only when all controls in between are used. Cross-block
matches are therefore bounded by the maximum excess of demand over supply in any contiguous range of
cells ending at that boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.matching.cells import cell_window, is_single_score_cell
from equipoise.matching.settling import BOUNDARY_COLUMNS

_SLOTS_PER_DOUBLING = 8


def turn_to_slot(turn_column: str, rows_per_cell: int) -> Column:
    """Bucket turns into log-scale slots. Slot 0 holds only the first turn, so it is never deferred."""
    scaled_offset = (F.col(turn_column) - F.col("first_turn")) / rows_per_cell
    return F.ceil(F.log2(scaled_offset + 1) * _SLOTS_PER_DOUBLING)


def compute_block_contention(
    treated_df: DataFrame, cells_df: DataFrame, rows_per_cell: int
) -> DataFrame:
    """Compute cumulative `turns` and upper bounds on matches from either side, per block and slot."""
    cell_slot_key = ["stratum", "cell", "slot"]
    demand_df = treated_df.groupBy(*cell_slot_key).agg(
        F.sum("wanted").alias("demand"), F.count("*").alias("turns")
    )
    slots = F.explode(F.sequence(F.lit(0), turn_to_slot("last_turn", rows_per_cell)))
    cumulative_window = Window.partitionBy("stratum", "cell").orderBy("slot")
    grid_df = cells_df.withColumn("slot", slots).join(demand_df, cell_slot_key, "left")
    grid_df = grid_df.withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(cumulative_window))
            for name in ("demand", "turns")
        }
    )

    excess_demand = F.col("demand") - F.col("supply")
    # In a range's farthest cell, all controls may lie beyond the treated rows and so meet no demand.
    unmet_demand = F.when(is_single_score_cell(), 0).otherwise(F.col("demand"))
    for name, side in (("from_below", -1), ("from_above", 1)):
        grid_df = grid_df.withColumn(
            name, F.sum(excess_demand).over(cell_window(side, "slot", own=True))
        )
        min_prefix_sum = F.least(
            F.min(F.col(name) - unmet_demand).over(cell_window(side, "slot")), F.lit(0)
        )
        grid_df = grid_df.withColumn(name, F.col(name) - excess_demand - min_prefix_sum)
    return grid_df.groupBy("stratum", "slot", "block").agg(
        F.sum("turns").alias("turns"),
        F.min_by("from_below", "cell").alias("from_below"),
        F.max_by("from_above", "cell").alias("from_above"),
        F.max("width").alias("caliper"),
        *(F.max(name).alias(name) for name in BOUNDARY_COLUMNS),
    )


def build_placeholder_rows(contention_df: DataFrame, max_turns: int) -> DataFrame:
    """Build placeholder treated rows that reserve controls for other blocks.

    At the start of each slot, they reserve all controls that other blocks could consume during it.
    A block that exceeds `max_turns` is truncated and ends with placeholders flagged `last_loaded`.
    """
    slot_window = Window.partitionBy("block").orderBy("slot")
    exceeds_limit = F.col("turns") > max_turns
    placeholders = [
        F.struct(
            F.lit(side).alias("stands_in_for"),
            F.when(exceeds_limit, 0)
            .otherwise(
                F.col(demand_column) - F.lag(demand_column, 1, 0).over(slot_window)
            )
            .alias("wanted"),
            F.col(boundary_column).alias("score"),
        )
        for side, demand_column, boundary_column in (
            (-1, "from_below", "treated_floor"),
            (1, "from_above", "treated_ceiling"),
        )
    ]
    return (
        contention_df.withColumns(
            {
                "sides": F.array(*placeholders),
                "earlier_turns": F.lag("turns", 1, 0).over(slot_window),
            }
        )
        .where(F.col("earlier_turns") <= max_turns)
        .select(
            "block",
            "slot",
            "caliper",
            *BOUNDARY_COLUMNS,
            exceeds_limit.alias("last_loaded"),
            F.inline("sides"),
        )
        .where("wanted > 0 OR last_loaded")
        .withColumn("is_treated", F.lit(True))
    )
