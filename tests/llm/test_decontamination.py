import itertools
import random

import pyarrow as pa
import pytest

from equipoise.llm.decontamination import drop_contaminated, find_contamination
from equipoise.llm.spaced_seeds import OverlapRule, SeedIndex
from tests.llm import by_hand
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    substitute_words,
    table,
    words,
)
from tests.support import assert_same_rows


def test_seed_index_matches_any_two_substitutions_but_not_three():
    item = [f"w{i}" for i in range(13)]
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    overlaps = SeedIndex(pa.array([" ".join(item)]), OverlapRule()).overlaps(
        pa.array(texts)
    )
    assert overlaps.tolist() == [
        [i, 0, 0, 13, 2]
        for i, positions in enumerate(substitutions)
        if len(positions) == 2
    ]


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_overlaps_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [words(rng, count) for count in (5, 8, 10, 13, 20, 30, 40)]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(80):
        excerpts = [
            substitute_words(rng, item, rng.randint(0, len(item) // 3))[
                rng.choice([0, 0, 4]) :
            ]
            for item in items
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    sum([words(rng, rng.randint(0, 9)), *rng.sample(excerpts, 2)], [])
                ),
            )
        )
    # An item split across two adjacent rows, and a copy with different case and punctuation.
    rows += [
        (100, " ".join(items[3][:7])),
        (100, " ".join(items[3][7:])),
        (101, "“" + "—, ".join(items[3]).upper()),
    ]
    benchmark = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    edge_case_items = [(50, benchmark[4][1]), (51, None), (None, "")]

    result_df = find_contamination(
        make_documents_df(spark, rows),
        table(spark, benchmark + edge_case_items, "item_id", "text"),
        block_bytes=block_bytes,
    )
    expected = [
        (
            doc_id,
            [
                (item_id, *match)
                for item_id, item in benchmark
                if (match := by_hand.find_overlap(text, item))
            ],
        )
        for doc_id, text in rows
    ]
    assert 30 < sum(bool(overlaps) for _, overlaps in expected) < 75
    actual = [
        (row.doc_id, row.contaminated, list(map(tuple, row.overlaps)))
        for row in result_df.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, bool(overlaps), overlaps) for doc_id, overlaps in expected]
    )


def test_drops_long_document_with_overlap_at_end(spark):
    long_doc_words = words(random.Random(1), 300_000)
    docs_df = make_documents_df(spark, [(1, " ".join(long_doc_words)), *EDGE_CASE_ROWS])
    clean_df = drop_contaminated(
        docs_df,
        table(spark, [(None, " ".join(long_doc_words[-13:]))], "item_id", "text"),
    )
    assert_same_rows(clean_df, [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS])
    assert (
        drop_contaminated(docs_df, table(spark, [], "item_id", "text")).count()
        == len(EDGE_CASE_ROWS) + 1
    )
