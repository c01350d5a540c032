"""Property-based tests for logic that runs inside a task, using small inputs and no Spark session."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from equipoise.matching.picking import MATCH_STRATEGIES, iter_complete_blocks
from equipoise.operators.inversions import count_discordant

# Covers tied scores, equidistant neighbours on both sides, and distances that tie only after floating-point rounding.
SCORE_STRATEGY = st.one_of(
    st.floats(0, 1),
    st.integers(0, 8).map(lambda step: step / 8),
    st.integers(0, 4).map(lambda step: 1e-9 + step * math.ulp(1e-9)),
)


@settings(max_examples=600)
@given(
    st.lists(st.tuples(SCORE_STRATEGY, st.integers(1, 3)), max_size=10),
    st.lists(SCORE_STRATEGY, max_size=20),
    st.sampled_from([0.0, 0.125, 0.3, 2.0]),
    st.sampled_from(sorted(MATCH_STRATEGIES)),
)
def test_match_strategies_agree_with_brute_force(treated, controls, caliper, order):
    candidates = [
        (abs(treated_score - control_score), treated_idx, control_idx)
        for treated_idx, (treated_score, _) in enumerate(treated)
        for control_idx, control_score in enumerate(controls)
        if abs(treated_score - control_score) <= caliper
    ]
    match_counts, expected = Counter(), {}
    for _, treated_idx, control_idx in sorted(
        candidates, key=lambda x: (x[1], x) if order == "random" else x
    ):
        if (
            control_idx not in expected
            and match_counts[treated_idx] < treated[treated_idx][1]
        ):
            match_counts[treated_idx] += 1
            expected[control_idx] = treated_idx

    treated_arrays = {
        "score": np.array([score for score, _ in treated]),
        "wanted": np.array([n for _, n in treated]),
    }
    treated_indices, control_indices = MATCH_STRATEGIES[order](
        treated_arrays, {"score": np.array(controls)}, caliper
    )
    assert list(zip(control_indices, treated_indices)) == list(expected.items())


@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_blocks_are_not_split_at_batch_boundaries(block_ids, batch_size):
    batches = pa.table({"block": pa.array(block_ids, pa.int64())}).to_batches(
        batch_size
    )
    chunks = [table["block"].to_pylist() for table in iter_complete_blocks(batches)]
    assert [block_id for chunk in chunks for block_id in chunk] == block_ids
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(block_ids))


@given(
    st.lists(
        st.tuples(SCORE_STRATEGY, SCORE_STRATEGY, st.sampled_from([1, 2, 7, 10**12])),
        min_size=1,
        max_size=40,
    )
)
def test_discordant_pair_count_is_exact_beyond_int64_range(points):
    expected = sum(
        w * v
        for x, y, w in points
        for other_x, other_y, v in points
        if x < other_x and y > other_y
    )
    assert count_discordant(*map(np.array, zip(*points))) == expected
