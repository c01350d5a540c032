"""Column expressions for scores, which may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Adding abs(x) times this factor gives the next representable double after x (Rump et al. 2009).
_NEXT_DOUBLE = 2.0**-53 * (1 + 2.0**-52)


def is_finite(score: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(score) < math.inf


def finite_or_null(score: Column) -> Column:
    return F.when(is_finite(score), score)


def abs_difference(left_col: str, right_col: str) -> Column:
    return F.abs(F.col(left_col) - F.col(right_col))


def class_probability(df: DataFrame, label: int, column: str = "probability") -> Column:
    """Extract the probability of `label` from a Spark ML vector or array column, propagating nulls."""
    probabilities = F.col(column)
    if not isinstance(df.select(column).schema[0].dataType, ArrayType):
        probabilities = F.when(
            probabilities.isNotNull(), vector_to_array(probabilities)
        )
    return F.get(probabilities, label)


def caliper_bound(score: Column, distance: Column, direction: int) -> Column:
    """Return the farthest double above (+1) or below (-1) `score` that is within `distance` of it.

    `score + distance` can be off by one rounding step. With the exact bound, a range over sorted
    scores selects the same rows as evaluating `abs(other - score) <= distance` on each row.
    """
    half_ulp = (distance + distance * _NEXT_DOUBLE - distance) / 2
    estimate = score + distance * direction + half_ulp * direction
    step = F.abs(estimate) * (_NEXT_DOUBLE * direction)
    return (
        F.when(F.abs(estimate + step - score) <= distance, estimate + step)
        .when(F.abs(estimate - score) <= distance, estimate)
        .otherwise(estimate - step)
    )


def exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as decimals, since pair counts can overflow 64-bit integers."""
    left, right = (
        F.col(count) if isinstance(count, str) else count for count in (left, right)
    )
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")
