"""Recode raw values into categorical features and labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study's age groups; each edge is the inclusive lower bound of the next group.
AGE_EDGES = (20, 40, 60)
AGE_GROUPS = ("Under 20", "20-39", "40-59", "60+")


def band_numeric(
    value: Column,
    edges: Sequence[float] = AGE_EDGES,
    labels: Sequence[str] = AGE_GROUPS,
) -> Column:
    """Bin values using `edges` as exclusive upper bounds. Remaining values and nulls get the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("bands need one label more than edges")
    bin_exprs = [F.when(value < edge, label) for edge, label in zip(edges, labels)]
    return F.coalesce(*bin_exprs, F.lit(labels[-1]))


def recode_binary(value: Column, positive_level: str) -> Column:
    """Return 1 where the value equals `positive_level` and 0 otherwise, including for null."""
    return value.eqNullSafe(positive_level).cast("int")


def flip_label(label: Column, draw: Column, rate: float) -> Column:
    """Flip a binary label where the uniform draw is at least `1 - rate`."""
    return F.when(draw >= 1 - rate, 1 - label).otherwise(label)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[Column | str]) -> Column:
    return any_of(F.isnull(column) for column in columns)
