"""Document quality filtering with two heuristic rules and boosted trees over document-level text statistics.

Monotonic constraints ensure that more symbols, repetition or uppercase text can never raise a score.
Scoring is a single scan with no shuffle, and only the text column is sent to Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.llm.arrays import list_array, text_blocks
from equipoise.llm.boosting import BoostingParams, Forest, fit_forest, sigmoid
from equipoise.llm.frames import (
    with_row_struct,
    select_id_and_text,
    limit_arrow_batch_size,
)
from equipoise.llm.text_statistics import FEATURES, count_statistics, feature_matrix

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for keeping a document: word count, percentage of words in repeated passages, and model score."""

    fewest_words: int = 10
    most_repeated_percent: int = 20
    lowest_score: float = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on up to `sample_rows` documents, sampled by hash, whose `quality` in `labels` is 0 or 1.

    Labels with a null id or no matching document are ignored, and conflicting labels resolve to the minimum.
    With no labels, the model always scores 0.5, so only the heuristic rules filter documents.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [
                feature_matrix(count_statistics(texts[block]))
                for block in text_blocks(texts)
            ]
        )
        return list_array(matrix.ravel(), len(FEATURES) * np.arange(len(texts) + 1))

    valid_labels = labels.where(
        F.col("quality").cast("int").isin(0, 1) & F.isnotnull("doc_id")
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int")).alias("quality")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    labelled_df = limit_arrow_batch_size(select_id_and_text(docs)).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # A `doc_id` can match multiple rows, so reapply the limit after the join.
    examples_df = labelled_df.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        "quality",
        extract_features("text").alias("x"),
    )
    sample = examples_df.distinct().orderBy("draw").limit(sample_rows).collect()
    return fit_forest(
        np.array([row.x for row in sample]).reshape(-1, len(FEATURES)),
        np.array([row.quality for row in sample]),
        [direction for _, _, direction in FEATURES.values()],
        boosting,
    )


def score_quality(
    docs: DataFrame, model: Forest, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return `doc_id`, five counts, `base_failed` (failed a heuristic rule), `kept` and `quality_score` per row.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols`
    the characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by any repeated word 5-gram. Null or empty text has no words
    and fails.
    """
    scored_df = _with_verdicts(select_id_and_text(docs), model, rule)
    return scored_df.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "quality_score"
    )


def drop_low_quality(
    docs: DataFrame, model: Forest, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`."""
    return (
        _with_verdicts(with_row_struct(docs), model, rule).where("kept").select("row.*")
    )


def _with_verdicts(docs: DataFrame, model: Forest, rule: QualityRule) -> DataFrame:
    metrics_df = limit_arrow_batch_size(docs).withColumn(
        "measured", _compute_quality_metrics(model, F.col("text"))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rule.most_repeated_percent * F.col(
        "n_words"
    )
    fails_heuristics = (F.col("n_words") < rule.fewest_words) | is_repetitive
    return metrics_df.select(*docs.columns, "measured.*").withColumns(
        {
            "base_failed": fails_heuristics,
            "kept": ~fails_heuristics & (F.col("quality_score") >= rule.lowest_score),
        }
    )


def _compute_quality_metrics(model: Forest, text: Column) -> Column:
    @F.arrow_udf(
        ", ".join(f"{name} long" for name in REPORTED_COUNTS) + ", quality_score double"
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = []
        for block in text_blocks(texts):
            counts = count_statistics(texts[block])
            fields = [
                *(counts[name] for name in REPORTED_COUNTS),
                sigmoid(model.margins(feature_matrix(counts))),
            ]
            chunks.append(
                pa.StructArray.from_arrays(fields, [*REPORTED_COUNTS, "quality_score"])
            )
        return pa.concat_arrays(chunks)

    return compute_metrics(text)
