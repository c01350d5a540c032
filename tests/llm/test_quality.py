import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equipoise.llm.boosting import BoostingParams, fit_calibration, fit_forest, sigmoid
from equipoise.llm.quality import (
    REPORTED_COUNTS,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from equipoise.llm.text_statistics import count_statistics
from equipoise.sources.datasets import read_dataset
from tests.llm import by_hand
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, data_dir

TEXT_FRAGMENTS = [
    "a b c ",
    "a",
    " ",
    "\n",
    "\r",
    "é😀",
    "#|",
    "a-word-of-many-bytes ",
    " ",
    "\x00",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference(texts):
    counts = count_statistics(pa.array(["skipped", *texts])[1:])
    assert list(zip(*(counts[name] for name in REPORTED_COUNTS))) == list(
        map(by_hand.quality_counts, texts)
    )


def generate_noisy_examples(seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(2000, 3))
    return x, rng.random(2000) < sigmoid(
        3 * x[:, 0] + 2 * np.sin(5 * x[:, 0]) - 2 * x[:, 1] + x[:, 2] ** 2
    )


def test_forest_respects_monotonic_constraints():
    x, labels = generate_noisy_examples(0)
    constrained = fit_forest(x, labels, [1, -1, 0])
    unconstrained = fit_forest(x, labels)

    def compute_margin_deltas(forest, feature: int) -> np.ndarray:
        sweep_inputs = [
            np.where(np.arange(3) == feature, value, x[:200])
            for value in np.linspace(-3, 3, 80)
        ]
        return np.diff([forest.margins(rows) for rows in sweep_inputs], axis=0)

    assert (
        compute_margin_deltas(constrained, 0).min() > -1e-12
        and compute_margin_deltas(constrained, 1).max() < 1e-12
    )
    assert compute_margin_deltas(unconstrained, 0).min() < -0.1
    x_test, labels_test = generate_noisy_examples(1)
    assert np.mean((constrained.margins(x_test) > 0) == labels_test) > 0.82


def test_forest_sql_expression_matches_margins(spark):
    x, labels = generate_noisy_examples(0)
    forest = fit_forest(x, labels, rule=BoostingParams(trees=10))
    scored_df = spark.createDataFrame(
        x[:50].tolist(), "a double, b double, c double"
    ).selectExpr(forest.as_sql("abc"))
    assert_same_rows(
        scored_df, [(margin,) for margin in forest.margins(x[:50]).tolist()]
    )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=20_000)
    slope, intercept = fit_calibration(
        4 * logits + 2, rng.random(20_000) < sigmoid(logits)
    )
    assert abs(slope - 0.25) < 0.02 and abs(intercept + 0.5) < 0.06


def test_predictions_match_labels_on_held_out_documents(spark):
    docs_df, labels_df = (
        read_dataset(spark, data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = (
        score_quality(docs_df, model)
        .where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    )
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.1


def test_edge_cases_fall_back_to_base_rules_without_valid_labels(spark):
    # 10 words in repeated 5-grams pass in a 50-word text but fail in a 49-word one.
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(random.Random(0), 300_000)),
        (2, boundary_text),
        (3, boundary_text.replace(" 7 ", " ")),
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(
            [(1, None), (None, 0), (77, 0)], "doc_id long, quality int"
        ),
    )
    counts = [by_hand.quality_counts(text) for _, text in rows]
    base_failed = [
        n_words < 10 or 5 * n_repeated > n_words for n_words, *_, n_repeated in counts
    ]
    assert base_failed[-3:] == [False, False, True]
    expected = [
        (row[0], *row_counts, failed, not failed, 0.5)
        for row, row_counts, failed in zip(rows, counts, base_failed)
    ]
    assert_same_rows(score_quality(docs_df, model), expected)
    passing_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row, failed in zip(rows, base_failed)
        if not failed
    ]
    assert_same_rows(drop_low_quality(docs_df, model), passing_rows)
