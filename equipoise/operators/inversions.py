"""Counting the discordant pairs (inversions) between two scores for one strip of points, in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa

from equipoise.plans.staging import register_module_by_value

register_module_by_value(__name__)


def count_discordant(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> int:
    """Sum the weight products of all pairs with x1 < x2 and y1 > y2, in O(n log n).

    With points sorted by x, each inversion is counted at the highest bit in which the pair's y ranks
    differ. Starting from the most significant bit, a stable partition keeps the points that share all
    higher bits contiguous.
    """
    order = np.lexsort((y, x))
    unique_y, ranks = np.unique(y[order], return_inverse=True)
    weights = weights[order]
    exact_dtype = np.int64 if int(weights.sum()) < 1 << 32 else object
    total = 0
    for bit in reversed(range((len(unique_y) - 1).bit_length())):
        is_set = (ranks >> bit) & 1 == 1
        set_weight_before = np.cumsum(weights * is_set) - weights * is_set
        is_run_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        set_weight_before -= np.maximum.accumulate(set_weight_before * is_run_start)
        total += int(
            np.dot(
                weights[~is_set].astype(exact_dtype),
                set_weight_before[~is_set].astype(exact_dtype),
            )
        )
        ranks = np.concatenate([ranks[~is_set], ranks[is_set]])
        weights = np.concatenate([weights[~is_set], weights[is_set]])
    return total


def count_strip_discordant(strip: pa.Table, by: Sequence[str]) -> pa.Table:
    """Return one row with the strip's group keys and its `discordant` pair count."""
    count = count_discordant(*(strip[name].to_numpy() for name in ("x", "y", "weight")))
    group_keys = {name: strip[name].slice(0, 1) for name in by}
    return pa.table(
        {**group_keys, "discordant": pa.array([Decimal(count)], pa.decimal128(38, 0))}
    )
