"""Determine which matches are final within one score block of an oversized stratum.

Each block is matched independently, which can be wrong only near its boundaries. Each arm therefore
tracks an uncertain region at either end, which starts at the nearest row of another block and grows
with every match it could have changed. A match is final if all uncertain rows are farther away than
the matched row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from equipoise.matching.picking import (
    MATCH_STRATEGIES,
    ColumnArrays,
    MatchIndices,
    cumulative_count,
    split_blocks,
    iter_complete_blocks,
)
from equipoise.plans.staging import register_module_by_value

register_module_by_value(__name__)

# Scores closer than this fraction of the caliper can round to the same distance from a third score.
ROUNDING_TOLERANCE = 2.0**-51
# The nearest scores of each arm below and above a block, or infinities where there are none.
BOUNDARY_COLUMNS = (
    "control_floor",
    "control_ceiling",
    "treated_floor",
    "treated_ceiling",
)
# Required input columns in addition to arm, block and caliper. `stands_in_for` is the side (-1 or 1)
# of the blocks a placeholder represents, or 0 for real rows. `last_loaded` marks a truncation point:
# subsequent rows, with the same score or later turns, did not fit in the task.
BLOCK_COLUMNS = ("score", "wanted", "stands_in_for", "last_loaded", *BOUNDARY_COLUMNS)
# Boolean masks for final matches, treated rows that may still match, and controls that may still match.
ValidationResult = tuple[np.ndarray, np.ndarray, np.ndarray]


class UncertaintyBounds:
    """The score ranges (<= `floor` and >= `ceiling`) where the availability of an arm's rows is unknown."""

    def __init__(self, floor: float, ceiling: float) -> None:
        self.floor = float(floor)
        self.ceiling = float(ceiling)

    def margins(self, score: float) -> tuple[float, float]:
        return score - self.floor, self.ceiling - score

    def extend(self, score: float, from_below: bool) -> None:
        if from_below:
            self.floor = max(self.floor, score)
        else:
            self.ceiling = min(self.ceiling, score)

    def cover_all(self) -> None:
        self.floor = math.inf

    def within(self, scores: np.ndarray, distance: float) -> np.ndarray:
        return np.minimum(scores - self.floor, self.ceiling - scores) <= distance


def check_turns(
    treated: ColumnArrays, controls: ColumnArrays, caliper: float, picks: MatchIndices
) -> ValidationResult:
    """Validate matches in turn order. Controls that placeholders reserve for other blocks are uncertain."""
    bounds = UncertaintyBounds(
        treated["control_floor"][0], treated["control_ceiling"][0]
    )
    tolerance = caliper * ROUNDING_TOLERANCE
    matched_controls = zip(
        controls["score"][picks[1]].tolist(), controls["last_loaded"][picks[1]].tolist()
    )
    match_counts = np.bincount(picks[0], minlength=len(treated["row"])).tolist()
    is_final, is_pending = [], []
    for score, placeholder_side, count in zip(
        treated["score"].tolist(), treated["stands_in_for"].tolist(), match_counts
    ):
        for _ in range(count):
            control_score, last_loaded = next(matched_controls)
            lower_margin, upper_margin = bounds.margins(score)
            is_final.append(
                not placeholder_side
                and abs(score - control_score) + tolerance
                < min(lower_margin, upper_margin)
            )
            if not is_final[-1]:
                bounds.extend(
                    control_score,
                    (
                        placeholder_side < 0
                        if placeholder_side
                        else lower_margin <= upper_margin
                    ),
                )
            if last_loaded:
                bounds.cover_all()
        is_pending.append(
            not placeholder_side and min(bounds.margins(score)) <= caliper + tolerance
        )
    if treated["last_loaded"].any():
        bounds.cover_all()
    return (
        np.array(is_final, dtype=bool),
        np.array(is_pending),
        bounds.within(controls["score"], tolerance),
    )


def check_closest(
    treated: ColumnArrays, controls: ColumnArrays, caliper: float, picks: MatchIndices
) -> ValidationResult:
    """Validate matches by ascending distance. Either row may have a better match in an uncertain region."""
    treated_bounds = UncertaintyBounds(
        treated["treated_floor"][0], treated["treated_ceiling"][0]
    )
    control_bounds = UncertaintyBounds(
        treated["control_floor"][0], treated["control_ceiling"][0]
    )
    treated_scores = treated["score"][picks[0]]
    control_scores = controls["score"][picks[1]]
    truncation_flags = (
        treated["last_loaded"][picks[0]] | controls["last_loaded"][picks[1]]
    )
    is_final = []
    for treated_score, control_score, last_loaded in zip(
        treated_scores.tolist(), control_scores.tolist(), truncation_flags
    ):
        lower_margin, upper_margin = map(
            min,
            control_bounds.margins(treated_score),
            treated_bounds.margins(control_score),
        )
        is_final.append(
            abs(treated_score - control_score) < min(lower_margin, upper_margin)
        )
        if not is_final[-1]:
            treated_bounds.extend(treated_score, lower_margin <= upper_margin)
            control_bounds.extend(control_score, lower_margin <= upper_margin)
        if last_loaded:
            treated_bounds.cover_all()
            control_bounds.cover_all()
    return (
        np.array(is_final, dtype=bool),
        control_bounds.within(treated["score"], caliper),
        treated_bounds.within(controls["score"], caliper),
    )


_VALIDATORS = {"random": check_turns, "closest": check_closest}


def settle_blocks(
    batches: Iterable[pa.RecordBatch], order: str, state: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Emit the `state` columns for the treated row of each final match and for every pending row.

    `control` is the matched control, or null for a pending row. `wanted` is the number of controls
    a treated row still needs after that match, or after this pass if it is pending.
    """
    for table in iter_complete_blocks(batches):
        is_pending = np.ones(table.num_rows, dtype=bool)
        treated_indices = [np.empty(0, dtype=np.int64)]
        control_indices = [np.empty(0, dtype=np.int64)]
        for treated, controls, caliper in split_blocks(table, BLOCK_COLUMNS):
            if len(treated["row"]):
                matches = MATCH_STRATEGIES[order](treated, controls, caliper)
                validation_result = _VALIDATORS[order](
                    treated, controls, caliper, matches
                )
                is_final, is_pending[treated["row"]], is_pending[controls["row"]] = (
                    validation_result
                )
                treated_indices.append(treated["row"][matches[0][is_final]])
                control_indices.append(controls["row"][matches[1][is_final]])
        treated_indices = np.concatenate(treated_indices)
        control_indices = np.concatenate(control_indices)

        demand = table["wanted"].to_numpy()
        remaining_demand = demand - np.bincount(treated_indices, minlength=len(demand))
        is_pending[control_indices] = False
        pending_indices = np.flatnonzero(is_pending & (remaining_demand > 0))
        padded_control_indices = pa.concat_arrays(
            [pa.array(control_indices), pa.nulls(len(pending_indices), pa.int64())]
        )
        updated_demand = np.concatenate(
            [
                demand[treated_indices] - cumulative_count(treated_indices),
                remaining_demand[pending_indices],
            ]
        )
        result = table.select(list(state)).take(
            np.concatenate([treated_indices, pending_indices])
        )
        result = result.append_column("wanted", pa.array(updated_demand))
        yield from result.append_column(
            "control", table["subject"].take(padded_control_indices)
        ).to_batches()
