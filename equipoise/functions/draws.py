"""Random draws that depend only on a seed and a row's key.

`rand` and `randomSplit` change with the partitioning, so two jobs that split the same table can
train on different rows. These draws are the same in every job, run and retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def keyed_sort_hash(seed: int, key: str) -> Column:
    """A random sort key that any tool can reproduce: the hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def keyed_uniform(purpose: str, seed: int, key: Sequence[str]) -> Column:
    """A uniform draw from [0, 1). Draws for different purposes are independent."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), *key), 64 - _DOUBLE_BITS
    )
    return bits / float(1 << _DOUBLE_BITS)
