"""Build Spark ML vectors from column expressions."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SPARSE = 0


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices, via JSON because Spark cannot cast a struct to a vector."""
    fields = {
        "type": F.lit(_SPARSE),
        "size": size,
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector.alias("v"))), StructType().add("v", VectorUDT())
    )["v"]
