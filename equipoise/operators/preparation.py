"""Prepare raw lines and study rows for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equipoise.functions.draws import keyed_uniform
from equipoise.functions.recode import band_numeric, flip_label, recode_binary
from equipoise.sources.extracts import USED_FIELDS, parse_lines
from equipoise.study import DEFAULT_SEED, STUDY_SPEC, CohortSpec

# The label in the extracts that maps to a response of 1, including its leading space.
POSITIVE_LABEL = " <=50K"
NOISE_RATE = 0.1

# An empty age or label is recoded like any other value; all other fields are required.
_COPIED_FIELDS = tuple(
    name for name in USED_FIELDS if name not in ("age_years", "label_text")
)


def prepare_rows(lines: DataFrame) -> DataFrame:
    """Parse each valid line into a typed row, with the age banded and the response encoded as 0 or 1."""
    return (
        parse_lines(lines, _COPIED_FIELDS)
        .where(F.isnull("reason"))
        .select(
            "line_id",
            band_numeric(F.col("age_years")).alias("agegrp"),
            *_COPIED_FIELDS,
            recode_binary(F.col("label_text"), POSITIVE_LABEL).alias("vax"),
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `prepare_rows` rejects, with their original columns and the rejection reason."""
    rejected = parse_lines(lines, _COPIED_FIELDS).where(F.isnotnull("reason"))
    return rejected.select(*lines.columns, "reason", "field_no", "field_count")


def add_label_noise(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    rate: float = NOISE_RATE,
    label: str = "vax",
) -> DataFrame:
    """Flip a fraction of the 0/1 labels so that a synthetic cohort is not perfectly predictable."""
    return df.withColumn(
        label, flip_label(F.col(label), keyed_uniform("noise", seed, [key]), rate)
    )


def filter_complete_cases(df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Return the treated and control rows with no missing covariates, with the arm encoded as `label`."""
    complete_cases = df.where(spec.has_arm).dropna(subset=list(spec.covariates))
    label = recode_binary(F.col(spec.treatment), spec.treated_level)
    return complete_cases.select(*spec.identity, *spec.categories, label.alias("label"))
