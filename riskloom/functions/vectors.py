"""Feature vectors and constant arrays as single expressions, so the query plan does not grow with their size."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector with ``values`` at ``indices``, which must be in ascending order.

    ``from_json`` is the only built-in expression that can create one, and doubles round-trip through it losslessly.
    """
    fields = {"type": 0, "size": size, "indices": indices, "values": values}
    vector_struct = F.struct(
        *[F.lit(value).alias(name) for name, value in fields.items()]
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def one_hot(position: Column, size: int) -> Column:
    """One-hot encode a 1-based ``position`` as an array of length ``size``. Position 0 returns all zeros."""
    return F.slice(
        constant_array([0] * size + [1] + [0] * size), size + 2 - position, size
    )


def constant_array(values: Iterable[float]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")
