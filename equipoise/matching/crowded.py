"""Match skewed strata that are too large for one task, without approximation.

Matching without replacement is sequential, so salting a stratum would change the result. However,
rows compete only with rows of similar score, and removing a finalised pair from a stratum does not
affect other pairs. A skewed stratum can therefore be processed in passes:

1. Partition its rows by score into blocks that fit in a task (`cells`).
2. For random order, add placeholder rows at each block's boundaries to consume as many controls as
   treated rows in other blocks could have matched by that point (`pressure`).
3. Match all blocks in parallel, and finalise the matches that no other block can affect (`settling`).
4. Defer unresolved rows, near boundaries or where controls are exhausted, to the next pass.

Most rows are resolved in the first pass. The number of passes grows only with the number of rows
contending for the same controls, since these must be resolved sequentially. When contention comes
from many controls sharing a score, dedicated passes resolve those rows in bulk (`ties`).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.matching.cells import (
    MIN_CELLS_PER_BLOCK,
    is_single_score_cell,
    plan_blocks,
    with_cells,
)
from equipoise.matching.pressure import (
    compute_block_contention,
    turn_to_slot,
    build_placeholder_rows,
)
from equipoise.matching.settling import BLOCK_COLUMNS, settle_blocks
from equipoise.matching.ties import PICK_COLUMNS, TiedScores
from equipoise.plans.joins import Lookup
from equipoise.plans.ordered import with_row_number
from equipoise.plans.staging import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    stage_as_parquet,
)
from equipoise.session import get_shuffle_partitions

log = logging.getLogger(__name__)

# Row state preserved between passes, in addition to the number of controls still needed (`wanted`).
_STATE_COLUMNS = (
    "stratum",
    "size",
    "cell",
    "seat",
    "turn",
    "caliper",
    "is_treated",
    "score",
    "subject",
)
_PENDING_COLUMNS = (
    "stratum",
    "size",
    "turn",
    "caliper",
    "is_treated",
    "score",
    "subject",
    "wanted",
)
_CELLS_PER_TASK = 128
# To keep all cores busy, a block may be as small as 1/N of the task row limit.
_MAX_BLOCKS_PER_TASK = 4
_MAX_TASKS = 200_000


class SkewedStrataMatcher:
    """Match skewed strata in the given `order`, limiting each task to a small multiple of `max_task_rows`."""

    def __init__(
        self, order: str, tie_break: Sequence[str], max_task_rows: int
    ) -> None:
        self.order, self.tie_break = order, tie_break
        self.budget = max(max_task_rows, _MAX_BLOCKS_PER_TASK * MIN_CELLS_PER_BLOCK)
        self.smallest_block = self.budget // _MAX_BLOCKS_PER_TASK
        self.cell_rows = max(self.budget // _CELLS_PER_TASK, 2)

    def pairs(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs that `pair_strata` would produce if each stratum fit in one task."""
        rows = stage_as_parquet(candidates)
        pending, ties = run_concurrently(
            rows.sparkSession,
            lambda: self._with_turns(rows),
            lambda: TiedScores(
                rows, self.order, self.tie_break, self.budget, self._match_to_the_end
            ),
        )
        matches = [_empty_matches(pending)]
        block_passes = 1
        while ties.exist and _count_matchable_rows(pending):
            if result := ties.settle(pending):
                log.info("crowded strata: a pass over tied scores is done")
                matches.append(result.picks)
                pending = result.waiting
                if result.worthwhile:
                    continue
            # Fall back to block passes when tie resolution stalls. Exponential backoff bounds the retry cost.
            block_matches, pending = self._in_blocks(
                pending, block_passes if result else 4 * block_passes
            )
            matches = [*matches, *block_matches]
            block_passes = 2 * block_passes
        matches += self._in_blocks(pending)[0]

        set_window = Window.partitionBy("stratum", "turn").orderBy(F.desc("wanted"))
        full_set_window = set_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return reduce(DataFrame.union, matches).select(
            "stratum",
            F.col("subject").alias("treated"),
            "control",
            "turn",
            F.row_number().over(set_window).alias("pick_no"),
            F.count("*").over(full_set_window).cast("int").alias("set_size"),
        )

    def _with_turns(self, rows: DataFrame) -> DataFrame:
        treated = with_row_number(
            rows.where("is_treated"), ["stratum"], ["lot", *self.tie_break], "turn"
        )
        return treated.unionByName(
            rows.where(~F.col("is_treated")), allowMissingColumns=True
        ).select(*_PENDING_COLUMNS)

    def _match_to_the_end(self, rows: DataFrame, tie_break: Sequence[str]) -> DataFrame:
        matches, _ = SkewedStrataMatcher(self.order, tie_break, self.budget)._in_blocks(
            rows
        )
        return reduce(DataFrame.union, matches, _empty_matches(rows))

    def _in_blocks(
        self, pending: DataFrame, max_passes: float = math.inf
    ) -> tuple[list[DataFrame], DataFrame]:
        """Run block passes and return each pass's finalised matches, plus the rows still pending."""
        matches, stalled_passes = [], 0
        if row_count := _count_matchable_rows(pending):
            pending = self._with_seats(
                stage_as_parquet(with_cells(pending, self.tie_break, self.cell_rows))
            )
        while row_count and len(matches) < max_passes:
            # Stage as Parquet: a checkpoint would propagate size estimates that multiply each pass until planning stalls.
            result = stage_as_parquet(
                self._run_pass(
                    pending, self._plan(pending, row_count, passes_done=len(matches))
                )
            )
            matches.append(result.where(F.isnotnull("control")).select(*PICK_COLUMNS))
            pending = result.where(F.isnull("control")).drop("control")
            previous_count = row_count
            row_count = _count_matchable_rows(pending)
            log.info(
                "crowded strata: a pass over blocks leaves %d rows in play", row_count
            )
            stalled_passes = stalled_passes + 1 if row_count == previous_count else 0
            if stalled_passes == 2:
                raise RuntimeError(
                    f"matching makes no progress with {row_count} rows in play"
                )
        return matches, pending.select(*_PENDING_COLUMNS)

    def _with_seats(self, rows: DataFrame) -> DataFrame:
        """Add `seat`, a per-arm row number in tie-break order, for cells large enough to need a row limit."""
        cell_key = ["stratum", "cell"]
        sizes = rows.where(is_single_score_cell()).groupBy(*cell_key).count()
        large_cells = Lookup(
            sizes.where(F.col("count") > self.smallest_block // MIN_CELLS_PER_BLOCK),
            F.col("count"),
        )
        if not large_cells.row_count:
            return rows.withColumn("seat", F.lit(None).cast("bigint"))
        numbered_rows, other_rows = run_concurrently(
            rows.sparkSession,
            lambda: with_row_number(
                large_cells.attach(rows, cell_key, "semi"),
                [*cell_key, "is_treated"],
                self.tie_break,
                "seat",
            ),
            lambda: materialize(large_cells.attach(rows, cell_key, "anti")),
        )
        return numbered_rows.unionByName(other_rows, allowMissingColumns=True)

    def _run_pass(self, pending: DataFrame, cells: Lookup) -> DataFrame:
        """Run one pass and return its finalised pairs along with the pending rows, whose `control` is null."""
        assigned = cells.attach(pending, ["stratum", "cell"]).where(
            _own_arm_column("rows") > 0
        )
        remaining_quota = F.col("ration") - (F.col("seat") - _own_arm_column("front"))
        assigned = assigned.withColumns(
            {
                "loaded": F.coalesce(remaining_quota > 0, F.lit(True)),
                "last_loaded": remaining_quota.eqNullSafe(1),
                "stands_in_for": F.lit(0),
            }
        )
        if not cells.is_small:
            assigned = stage_as_parquet(assigned)
        sort_columns = list(self.tie_break)
        has_deferred_rows = cells.metrics["rationed"] > 0
        if self.order == "random":
            assigned, exceeds_budget = self._with_pressure(assigned, cells)
            sort_columns = ["slot", "turn", *sort_columns]
            has_deferred_rows = has_deferred_rows or exceeds_budget

        null_control = (
            F.lit(None).cast(pending.schema["subject"].dataType).alias("control")
        )
        deferred = assigned.where(~F.col("loaded")).select(
            *_STATE_COLUMNS, "wanted", null_control
        )
        num_partitions = min(max(cells.metrics["blocks"], 1), _MAX_TASKS)
        result = (
            assigned.where("loaded")
            .repartitionById(
                num_partitions, F.pmod("block", F.lit(num_partitions)).cast("int")
            )
            .sortWithinPartitions("block", "is_treated", *sort_columns)
            .select(*dict.fromkeys(["block", *_STATE_COLUMNS, *BLOCK_COLUMNS]))
            .mapInArrow(
                partial(settle_blocks, order=self.order, state=_STATE_COLUMNS),
                deferred.schema.toNullable(),
            )
        )
        return result.union(deferred.hint("rebalance")) if has_deferred_rows else result

    def _plan(self, pending: DataFrame, row_count: int, passes_done: int) -> Lookup:
        """Plan the blocks for one pass.

        The first pass has the most rows, so its blocks are sized to use every core. Later passes
        make more progress with full-size blocks.
        """
        rows_per_core = max(
            row_count // get_shuffle_partitions(pending.sparkSession),
            self.smallest_block,
        )
        block_rows = self.budget if passes_done else min(rows_per_core, self.budget)
        total_rows = F.col("treated_rows") + F.col("control_rows")
        if self.order == "random":
            # Count only controls; a block's treated rows are limited separately, by `turn`.
            load, offset = F.col("control_rows"), 0
        else:
            # The closest pair may span a boundary. Alternating the offset puts it inside a block every other pass.
            load = total_rows
            offset = passes_done % 2 * (block_rows // 2)
        return Lookup(
            plan_blocks(pending, load, block_rows, offset, self.budget),
            rows_per_key=total_rows,
            blocks=F.count_if("opens_block"),
            rationed=F.count("ration"),
        )

    def _with_pressure(
        self, assigned: DataFrame, cells: Lookup
    ) -> tuple[DataFrame, bool]:
        """Add placeholder rows, and load only the earliest treated rows of blocks that exceed the row budget.

        Return the rows and whether any block exceeds the budget.
        """
        is_treated = F.col("is_treated")
        assigned = assigned.withColumn("slot", turn_to_slot("turn", self.cell_rows))
        contention, metrics = materialize_with_metrics(
            compute_block_contention(
                assigned.where(is_treated), cells.table, self.cell_rows
            ),
            turns=F.max("turns"),
        )
        within_cutoff = F.lit(True)
        exceeds_budget = metrics["turns"] > self.budget
        if exceeds_budget:
            cutoffs = (
                contention.where(F.col("turns") <= self.budget)
                .groupBy("block")
                .agg(F.max("slot").alias("last"))
            )
            assigned = Lookup(cutoffs).attach(assigned, ["block"])
            within_cutoff = F.col("slot") <= F.col("last")
        assigned = assigned.withColumns(
            {
                "loaded": F.when(is_treated, within_cutoff).otherwise(F.col("loaded")),
                "last_loaded": F.col("last_loaded") & ~is_treated,
            }
        )
        placeholders = build_placeholder_rows(contention, self.budget).withColumn(
            "loaded", F.lit(True)
        )
        return (
            assigned.unionByName(placeholders, allowMissingColumns=True),
            exceeds_budget,
        )


def _count_matchable_rows(pending: DataFrame) -> int:
    """Return the number of pending rows, or 0 if either arm is empty."""
    treated_count, control_count = pending.agg(
        F.count_if("is_treated"), F.count_if(~F.col("is_treated"))
    ).first()
    return treated_count + control_count if treated_count and control_count else 0


def _empty_matches(pending: DataFrame) -> DataFrame:
    return (
        pending.withColumn("control", F.col("subject")).select(*PICK_COLUMNS).limit(0)
    )


def _own_arm_column(name: str) -> Column:
    return F.when(F.col("is_treated"), F.col(f"treated_{name}")).otherwise(
        F.col(f"control_{name}")
    )
