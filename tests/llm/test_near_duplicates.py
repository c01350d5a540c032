import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from equipoise.llm.components import connected_components
from equipoise.llm.minhash import (
    ExactJaccardPredicate,
    ShingleSets,
    SimilarityRule,
    SketchPredicate,
    band_keys,
    odd_sketches,
)
from equipoise.llm.near_duplicates import (
    BlockSizes,
    drop_near_duplicates,
    near_duplicate_groups,
)
from equipoise.session import TASK_ROWS_KEY, settings
from tests.llm import by_hand
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    substitute_words,
    words,
)
from tests.support import assert_same_rows


def corpus() -> list[tuple]:
    """Build rows with duplicates, variants on both sides of the threshold, a revision chain and a shared passage."""
    rng = random.Random(1)
    base_doc = words(rng, 90)
    passage = words(rng, 60)
    chain_words = words(rng, 260)
    long_doc = words(rng, 30_000)
    texts = [base_doc] * 30 + [
        substitute_words(rng, base_doc, rng.randint(1, 5)) for _ in range(40)
    ]
    texts += [chain_words[start : start + 44] for start in range(0, 216, 3)]
    texts += [words(rng, rng.randint(8, 30)) + passage for _ in range(25)]
    texts += [
        long_doc,
        substitute_words(rng, long_doc, 100),
        ["Two", "WORDS"],
        ["two\n", "words"],
        ["two", "words", "more"],
    ]
    rng.shuffle(texts)
    return (
        [(3 * i, " ".join(text)) for i, text in enumerate(texts)]
        + EDGE_CASE_ROWS
        + [(None, " ".join(base_doc))]
    )


@given(st.lists(st.text("abAÉé \n\x0b ", max_size=60), min_size=1, max_size=5))
def test_shingle_counts_and_jaccard_predicate_match_python_sets(texts):
    sets = [by_hand.shingles(text) for text in texts]
    assert ShingleSets(pa.array(texts), 5).sizes.tolist() == list(map(len, sets))
    is_similar = ExactJaccardPredicate(pa.array(texts), SimilarityRule())(
        0, np.arange(len(texts))
    )
    assert is_similar.tolist() == [
        4 * len(sets[0] & other) >= 3 * len(sets[0] | other) for other in sets
    ]


@pytest.mark.parametrize(("shift", "error"), [(2, 0.013), (10, 0.03), (30, 0.08)])
def test_odd_sketches_estimate_similarity_without_false_negatives_at_threshold(
    shift, error
):
    rng = random.Random(shift)
    rule = SimilarityRule()
    similarity = (70 - shift) / (70 + shift)
    sequences = [words(rng, 74 + shift) for _ in range(400)]
    texts = pa.array(
        [
            " ".join(sequence[start : start + 74])
            for sequence in sequences
            for start in (0, shift)
        ]
    )
    signatures = ShingleSets(texts, rule.words).min_hashes(rule.samples)
    predicate = SketchPredicate(odd_sketches(signatures, rule), rule.sketch_limit())
    distances = np.concatenate(
        [
            predicate.differing_bits(row, np.array([row + 1]))
            for row in range(0, len(texts), 2)
        ]
    )
    assert np.sqrt(np.mean((rule.estimate(distances) - similarity) ** 2)) < error
    assert set(distances <= rule.sketch_limit()) == {similarity >= 0.75}
    shared_bands = band_keys(signatures[0::2], rule) == band_keys(
        signatures[1::2], rule
    )
    assert shared_bands.mean() == pytest.approx(
        similarity**rule.band_samples, abs=0.012
    )


def test_groups_match_brute_force(spark):
    rows = corpus()
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, rows)),
        by_hand.find_near_duplicate_groups(rows),
    )


def test_groups_match_brute_force_when_buckets_and_neighbourhoods_exceed_task_limit(
    spark, tight_limits
):
    rows = corpus()
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows),
        blocks=BlockSizes(sketches=6, texts=3, stray_blocks=15),
    )
    assert_same_rows(groups_df, by_hand.find_near_duplicate_groups(rows))


def test_keeps_exactly_one_row_per_group(spark):
    sequence = words(random.Random(2), 50)
    # The first two share 27 of 36 shingles, exactly the threshold. The third shares 26 of 36 with the second.
    rows = [
        (5, " ".join(sequence[:36])),
        (4, " ".join(sequence[5:40])),
        (3, " ".join(sequence[10:45])),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in set(rows[1:])]
    )


@pytest.mark.parametrize("task_rows", [1000, 1])
def test_connected_components_of_long_path_and_star_graphs(spark, task_rows):
    nodes = random.Random(3).sample(range(1000), 60)
    edges = [
        *zip(nodes[:30], nodes[1:31]),
        *((nodes[-1], node) for node in nodes[35:-1]),
        (nodes[1], nodes[0]),
    ]
    with settings(spark, {TASK_ROWS_KEY: task_rows}):
        components_df = connected_components(
            spark.createDataFrame([*edges, (2000, 2000)], "a long, b long")
        )
    assert dict(components_df.collect()) == by_hand.roots(edges)


def test_rejects_invalid_band_count():
    with pytest.raises(ValueError, match="bands"):
        SimilarityRule(bands=200)
