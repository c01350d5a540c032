"""Greedy matching without replacement, run sequentially on each block of rows within a Spark task.

Spark assigns rows to blocks and sorts them: controls first, in tie-break order, then treated rows
in processing order. Ties are therefore broken by a row's index within its arm.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from equipoise.plans.staging import register_module_by_value

register_module_by_value(__name__)

ColumnArrays = dict[str, np.ndarray]
# Parallel arrays of treated and control row indices, in the order the pairs are formed.
MatchIndices = tuple[np.ndarray, np.ndarray]


class CandidatePool:
    """The available rows of one arm, stored as a doubly linked list of distinct scores (levels)."""

    def __init__(self, scores: np.ndarray) -> None:
        sort_indices = np.argsort(scores, kind="stable")
        level_starts = np.flatnonzero(np.diff(scores[sort_indices], prepend=-np.inf))
        # The infinite sentinel levels at both ends are never exhausted, so every traversal terminates.
        self._scores = [
            -math.inf,
            *scores[sort_indices[level_starts]].tolist(),
            math.inf,
        ]
        self._left = [1, *np.diff(level_starts, append=len(sort_indices)).tolist(), 1]
        self._front = [0, *level_starts.tolist(), 0]
        self._rows = sort_indices.tolist()
        self._down = list(range(-1, len(level_starts) + 1))
        self._up = list(range(1, len(level_starts) + 3))

    def nearest(self, score: float, caliper: float) -> tuple[int, int] | None:
        """Return (row, level) of the nearest available row within the caliper, breaking ties by index."""
        scores = self._scores
        prev_level = self._down
        next_level = self._up
        low = start = bisect_left(scores, score) - 1
        while not self._left[low]:
            low = prev_level[low]
        while start != low:
            prev_level[start], start = low, prev_level[start]
        high = next_level[low]
        distance = min(score - scores[low], scores[high] - score)
        if distance > caliper:
            return None
        # Floating-point rounding can make several scores on the same side equidistant.
        ties = []
        while score - scores[low] == distance:
            ties.append((self._rows[self._front[low]], low))
            low = prev_level[low]
        while scores[high] - score == distance:
            ties.append((self._rows[self._front[high]], high))
            high = next_level[high]
        return min(ties)

    def remove_first(self, level: int) -> None:
        self._front[level] += 1
        self._left[level] -= 1
        if not self._left[level]:
            self._up[self._down[level]] = self._up[level]
            self._down[self._up[level]] = self._down[level]


def pick_in_turn(
    treated: ColumnArrays, controls: ColumnArrays, caliper: float
) -> MatchIndices:
    """Greedily match each treated row, in order, to at most `wanted` nearest available controls."""
    pool = CandidatePool(controls["score"])
    treated_indices, control_indices = [], []
    for treated_idx, (score, demand) in enumerate(
        zip(treated["score"].tolist(), treated["wanted"].tolist())
    ):
        for _ in range(demand):
            nearest = pool.nearest(score, caliper)
            if nearest is None:
                break
            treated_indices.append(treated_idx)
            control_indices.append(nearest[0])
            pool.remove_first(nearest[1])
    return np.array(treated_indices, dtype=np.int64), np.array(
        control_indices, dtype=np.int64
    )


def pick_closest_first(
    treated: ColumnArrays, controls: ColumnArrays, caliper: float
) -> MatchIndices:
    """Greedily match pairs by ascending distance without enumerating all candidate pairs.

    Uses the nearest-neighbour chain algorithm: mutual nearest neighbours are paired regardless of
    other matches, and following nearest neighbours from any row always leads to such a pair.
    """
    scores = treated["score"].tolist(), controls["score"].tolist()
    pools = CandidatePool(treated["score"]), CandidatePool(controls["score"])
    remaining_demand = treated["wanted"].tolist()
    matches = []
    for start in range(len(remaining_demand)):
        chain: list[tuple[int, int]] = []
        while remaining_demand[start]:
            # The chain begins after `start`, so it alternates control, treated, control, and so on.
            arm = len(chain) % 2
            nearest = pools[1 - arm].nearest(
                scores[arm][chain[-1][0] if chain else start], caliper
            )
            if nearest is None:
                break
            if len(chain) < 2 or nearest != chain[-2]:
                chain.append(nearest)
                continue
            (treated_idx, treated_level), (control_idx, control_level) = (
                (nearest, chain[-1]) if arm else (chain[-1], nearest)
            )
            del chain[-2:]
            matches.append(
                (
                    abs(scores[0][treated_idx] - scores[1][control_idx]),
                    treated_idx,
                    control_idx,
                )
            )
            pools[1].remove_first(control_level)
            remaining_demand[treated_idx] -= 1
            if not remaining_demand[treated_idx]:
                pools[0].remove_first(treated_level)
    pairs = np.array([pair[1:] for pair in sorted(matches)], dtype=np.int64).reshape(
        -1, 2
    )
    return pairs[:, 0], pairs[:, 1]


MATCH_STRATEGIES: dict[
    str, Callable[[ColumnArrays, ColumnArrays, float], MatchIndices]
] = {
    "random": pick_in_turn,
    "closest": pick_closest_first,
}


def pair_strata(
    batches: Iterable[pa.RecordBatch], order: str
) -> Iterator[pa.RecordBatch]:
    """Match blocks that each contain a whole stratum, and emit one row per pair."""
    for table in iter_complete_blocks(batches):
        treated_chunks = []
        control_chunks = []
        turn_chunks = []
        for treated, controls, caliper in split_blocks(table, ["score", "wanted"]):
            treated_indices, control_indices = MATCH_STRATEGIES[order](
                treated, controls, caliper
            )
            treated_chunks.append(treated["row"][treated_indices])
            control_chunks.append(controls["row"][control_indices])
            turn_chunks.append(treated_indices + 1)
        treated_indices = np.concatenate(treated_chunks)
        yield from pa.table(
            {
                "stratum": table["block"].take(treated_indices),
                "treated": table["subject"].take(treated_indices),
                "control": table["subject"].take(np.concatenate(control_chunks)),
                "turn": np.concatenate(turn_chunks),
                "pick_no": cumulative_count(treated_indices).astype(np.int32),
                "set_size": np.bincount(treated_indices)[treated_indices].astype(
                    np.int32
                ),
            }
        ).to_batches()


def iter_complete_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `block` into tables that contain only complete blocks."""
    pending: list[pa.RecordBatch] = []
    current_block = None
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        if len(block_ids) and block_ids[-1] != current_block:
            current_block = block_ids[-1]
            split_idx = int(np.searchsorted(block_ids, current_block))
            complete_blocks = pa.Table.from_batches(
                [*pending, batch.slice(0, split_idx)]
            )
            if complete_blocks.num_rows:
                yield complete_blocks
            pending, batch = [], batch.slice(split_idx)
        pending.append(batch)
    if current_block is not None:
        yield pa.Table.from_batches(pending)


def split_blocks(
    table: pa.Table, column_names: Sequence[str]
) -> Iterator[tuple[ColumnArrays, ColumnArrays, float]]:
    """Yield (treated columns, control columns, caliper) for each block.

    Each arm has `column_names` plus a `row` column holding the row's index in the table.
    """
    columns = {name: table[name].to_numpy() for name in column_names} | {
        "row": np.arange(table.num_rows)
    }
    block_ids, is_treated, calipers = (
        table[name].to_numpy() for name in ("block", "is_treated", "caliper")
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(block_ids)]
    ):
        treated_start = stop - np.count_nonzero(is_treated[start:stop])
        yield (
            {name: values[treated_start:stop] for name, values in columns.items()},
            {name: values[start:treated_start] for name, values in columns.items()},
            float(calipers[start]),
        )


def cumulative_count(values: np.ndarray) -> np.ndarray:
    """Return the running occurrence count of each element's value, starting at 1."""
    sort_indices = np.argsort(values, kind="stable")
    counts = np.empty_like(sort_indices)
    counts[sort_indices] = np.arange(1, len(sort_indices) + 1) - np.searchsorted(
        values[sort_indices], values[sort_indices]
    )
    return counts
