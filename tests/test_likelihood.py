"""Check per-block likelihood sums against those computed from a dense design matrix."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from equipoise.models.curvature import assign_term_columns
from equipoise.models.likelihood import (
    LikelihoodSums,
    TrialPoint,
    pack_blocks,
    sum_blocks,
)


@pytest.mark.parametrize("aside", [[], [3, 20]])
def test_low_cardinality_sums_match_dense_with_fewer_bincounts_than_covariate_pairs(
    aside,
):
    rng, num_rows = np.random.default_rng(3), 2000
    cardinalities = {
        f"c{i}": cardinality
        for i, cardinality in enumerate([2, 7, 3, 1, 5, 4, 2, 6, 3, 9, 2])
    }
    codes = {
        name: rng.integers(cardinality, size=num_rows)
        for name, cardinality in cardinalities.items()
    }
    numeric = {"intercept": np.ones(num_rows), "x": rng.normal(size=num_rows)}
    events = rng.random(num_rows) < 0.3
    batch = pa.record_batch(
        {"_event": events}
        | numeric
        | {name: code.astype(str) for name, code in codes.items()}
    )
    term_type = pa.struct(
        {
            "covariate": pa.string(),
            "category": pa.string(),
            "rows": pa.int64(),
            "events": pa.int64(),
        }
    )
    schema = pa.schema(
        {"_terms": pa.list_(term_type)}
        | dict.fromkeys(["_events", "_numbers", "_codes"], pa.binary())
    )
    blocks = list(pack_blocks([batch], (), list(numeric), list(codes), schema))

    terms = [(name, None) for name in numeric] + [
        (n, str(code)) for n in cardinalities for code in range(cardinalities[n])
    ]
    excluded = np.isin(np.arange(len(terms)), aside)
    coefficients = rng.normal(size=len(terms)) / 4
    columns, core_size = assign_term_columns(
        2, [np.flatnonzero(~excluded)[2:]], len(terms)
    )
    term_indices = {term: index for index, term in enumerate(terms)}
    trial = TrialPoint(
        term_indices,
        coefficients,
        excluded,
        np.zeros(2),
        "logit",
        False,
        columns,
        core_size,
        core_size,
    )
    with mock.patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        (result,) = sum_blocks(blocks, (), {(): trial})
    sums = LikelihoodSums.of(np.frombuffer(result["sums"][0].as_py()), trial)

    design = np.column_stack(
        [
            *numeric.values(),
            *(np.eye(cardinalities[name])[code] for name, code in codes.items()),
        ]
    )
    row_mask = design @ excluded == 0
    design = design[row_mask]
    events = events[row_mask]
    probs = 1 / (1 + np.exp(-design @ coefficients))
    half_hessian = sums.crossed[:core_size, :core_size]
    hessian = (design.T * (probs * (1 - probs)) @ design)[np.ix_(~excluded, ~excluded)]
    np.testing.assert_allclose(
        half_hessian + half_hessian.T + np.diag(sums.diagonal[~excluded]),
        hessian,
        atol=1e-9,
    )
    np.testing.assert_allclose(sums.gradient, (probs - events) @ design, atol=1e-9)
    np.testing.assert_array_equal(sums.squares[2:], design.sum(axis=0)[2:])
    np.testing.assert_array_equal(sums.events[2:], (events @ design)[2:])
    assert bincount_spy.call_count < len(cardinalities) * (len(cardinalities) - 1) // 2
