"""Running aggregates over groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned into evenly
sized slices, regardless of group boundaries. The window is evaluated per slice, and groups that span
multiple slices are then adjusted with the aggregates of their preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.plans.joins import Lookup
from equipoise.plans.staging import materialize, materialize_with_metrics

_SLICE_COLUMN = "_slice"
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from a group's first row (or last, if `backward`) to the current row."""

    kind: Literal["sum", "min", "max"]
    value: Column
    backward: bool = False

    def total(self) -> Column:
        return _AGGREGATES[self.kind](self.value)

    def over(
        self,
        value: Column,
        partition_by: Sequence[str],
        order: Sequence[str],
        frame_end: int,
    ) -> Column:
        ordering = [F.desc(name) if self.backward else F.asc(name) for name in order]
        window = Window.partitionBy(*partition_by).orderBy(*ordering)
        return _AGGREGATES[self.kind](value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def merge(self, partial: Column, offset: Column) -> Column:
        if self.kind == "sum":
            return F.zeroifnull(partial) + F.zeroifnull(offset)
        return (
            F.least(partial, offset)
            if self.kind == "min"
            else F.greatest(partial, offset)
        )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, grouped by `by` and sorted ascending by `order`.

    Rows that tie on `order` land in the same slice, so `order` should end with a unique tiebreaker.
    """
    sliced_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*by, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        ),
        last=F.max(_SLICE_COLUMN),
    )
    partial_df = sliced_df.repartitionById(
        metrics["last"] + 1, _SLICE_COLUMN
    ).withColumns(
        {
            name: agg.over(agg.value, [_SLICE_COLUMN, *by], order, Window.currentRow)
            for name, agg in aggregates.items()
        }
    )
    # Safe to broadcast: only a slice's first and last groups can span slices, giving at most two rows per slice.
    offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, by, aggregates))
    merged_columns = [
        agg.merge(F.col(name), F.col("_carry")[name]).alias(name)
        for name, agg in aggregates.items()
    ]
    return partial_df.join(
        offsets_df, F.struct(_SLICE_COLUMN, *by) == F.col("_piece"), "left"
    ).select(*df.columns, *merged_columns)


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a `row_number` column using a single sort, for groups that may be too large for one task."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    sliced_df = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sliced_df.groupBy(_SLICE_COLUMN, *by).agg(
        F.count("*").alias("rows"), F.max(output_column).alias("last")
    )
    offset = F.sum("rows").over(Window.partitionBy(*by).orderBy(_SLICE_COLUMN)) - F.col(
        "last"
    )
    join_key = F.struct(_SLICE_COLUMN, *by).alias("_piece")
    offsets = Lookup(
        slice_stats.select(join_key, offset.alias("_offset"), "rows"),
        rows_per_key=F.col("rows"),
    )
    joined_df = offsets.attach(
        sliced_df.select("*", join_key), ["_piece"], columns=["_offset"]
    )
    return joined_df.select(
        *df.columns, (F.col(output_column) + F.col("_offset")).alias(output_column)
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in `place`.

    Spark pushes a small limit down to each input partition before the shuffle, which makes this
    window safe for hot groups.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a group that spans multiple slices, aggregate the group's preceding slices."""
    totals_df = sliced_df.groupBy(_SLICE_COLUMN, *by).agg(
        *(agg.total().alias(name) for name, agg in aggregates.items())
    )
    offsets = [
        agg.over(F.col(name), by, [_SLICE_COLUMN], -1).alias(name)
        for name, agg in aggregates.items()
    ]
    return totals_df.select(
        F.struct(_SLICE_COLUMN, *by).alias("_piece"),
        F.struct(*offsets).alias("_carry"),
        F.count("*").over(Window.partitionBy(*by)).alias("_pieces"),
    ).where(F.col("_pieces") > 1)
