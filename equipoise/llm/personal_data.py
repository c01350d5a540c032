"""Finds and redacts personal data with gradient-boosted trees over candidate spans.

Four certain patterns always count. Beyond them, generators that aim at recall propose overlapping
candidates, boosted trees judge each by its format and context, and a threshold that is calibrated per
kind on held-out texts selects the redactions. The trees are compiled into a SQL expression, so the
scan runs no Python and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.llm.boosting import BoostingParams, Forest, fit_calibration, fit_forest
from equipoise.llm.frames import with_row_struct, select_id_and_text, string_or_empty
from equipoise.llm.personal_patterns import (
    CERTAIN,
    CANDIDATE_PATTERNS,
    KINDS,
    features,
    may_contain_personal_data,
)
from equipoise.llm.spans import (
    bare_span,
    find_matches,
    find_spans,
    sort_spans,
    outermost_spans,
    redact,
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the minimum margin at which a candidate of each kind is redacted."""

    forest: Forest
    thresholds: Mapping[str, float]


def fit_span_model(
    labelled_df: DataFrame,
    min_probability: float = 0.5,
    sample_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(50, 4),
) -> SpanModel:
    """Train on up to `sample_rows` candidates, sampled by hash from rows of `text` and ground-truth `spans`.

    A candidate is positive if its kind and offsets match a ground-truth span. A third of the texts is
    held out to calibrate, per kind, the margin that corresponds to `min_probability`. Lower it when
    false negatives cost more than false positives. A kind with no positive held-out candidates is
    never selected.
    """
    texts_df = labelled_df.select(string_or_empty("text").alias("text"), "spans")
    candidate = F.col("candidate")
    examples_df = texts_df.select(
        "*",
        F.explode(find_matches(F.col("text"), CANDIDATE_PATTERNS)).alias("candidate"),
    ).select(
        F.xxhash64("text", candidate).alias("draw"),
        (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held_out"),
        candidate["kind"].alias("kind"),
        _feature_array(candidate).alias("x"),
        F.exists("spans", lambda span: bare_span(span) == bare_span(candidate))
        .eqNullSafe(True)
        .alias("right"),
    )
    sample = examples_df.orderBy("draw").limit(sample_rows).collect()
    x = np.array([row.x for row in sample]) if sample else np.zeros((0, 1))
    y, held_out = (
        np.array([row[name] for row in sample], dtype=bool)
        for name in ("right", "held_out")
    )
    forest = fit_forest(x[~held_out], y[~held_out], rule=boosting)

    thresholds = {}
    for kind in KINDS:
        calibration_mask = held_out & np.array(
            [row.kind == kind for row in sample], dtype=bool
        )
        slope, intercept = fit_calibration(
            forest.margins(x[calibration_mask]), y[calibration_mask]
        )
        if y[calibration_mask].any() and slope > 0:
            thresholds[kind] = (
                float(np.log(min_probability / (1 - min_probability)) - intercept)
                / slope
            )
    return SpanModel(forest, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id`, high-confidence spans (`certain`) and all `spans` per row, both sorted by kind and start.

    High-confidence spans are email addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    phone numbers with a country code. The model adds obfuscated or local forms of these, national ids,
    bank accounts, birth dates and street addresses, unless another span covers them. Person names are
    not detected. Null or empty text yields no spans.
    """
    spans_df = _with_spans(select_id_and_text(docs), model)
    return spans_df.select(
        "doc_id",
        "certain",
        sort_spans(F.col("spans"), KINDS, by_kind=True).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return all rows with each span replaced by a placeholder such as `[EMAIL]`. Null text stays null."""
    text = redact(
        F.col("row.text"),
        F.col("spans"),
        lambda kind: F.format_string("[%s]", F.upper(kind)),
    )
    redacted_df = _with_spans(with_row_struct(docs), model).select(
        F.col("row").withField("text", text).alias("row")
    )
    return redacted_df.select("row.*")


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    def apply_prefilter(spans: Column) -> Column:
        return F.coalesce(F.when(F.col("promising"), spans), F.array())

    def compare_to_threshold(candidate: Column, margin: Column) -> Column:
        thresholds = (
            F.when(candidate["kind"] == kind, value)
            for kind, value in model.thresholds.items()
        )
        shortfall = F.coalesce(*thresholds, F.lit(float("inf"))) - margin
        return F.struct(
            shortfall.alias("shortfall"), bare_span(candidate).alias("span")
        )

    text = F.col("text")
    margin_sql = model.forest.as_sql(
        [f"x[{i}]" for i in range(int(model.forest.feature.max()) + 1)]
    )
    ranked_candidates = F.sort_array(
        F.zip_with("candidates", "margins", compare_to_threshold)
    )
    selected = F.filter(ranked_candidates, lambda scored: scored["shortfall"] <= 0)[
        "span"
    ]
    return (
        docs.withColumn("promising", may_contain_personal_data(text))
        .withColumn("certain", apply_prefilter(find_spans(text, CERTAIN)))
        .withColumn(
            "candidates", apply_prefilter(find_matches(text, CANDIDATE_PATTERNS))
        )
        .withColumn("features", F.transform("candidates", _feature_array))
        .withColumn("margins", F.expr(f"transform(features, x -> {margin_sql})"))
        .withColumn(
            "spans",
            F.concat("certain", outermost_spans(selected, beside=F.col("certain"))),
        )
    )


def _feature_array(candidate: Column) -> Column:
    return F.array(
        *(feature.cast("double") for feature in features(candidate).values())
    )
