"""Embedding vectors as numpy matrices, batch by batch."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """True for a vector that isn't NULL and holds finite numbers only."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return F.coalesce(~broken, F.lit(False))


def comparable_vectors(rows: DataFrame, vector_column: str, *kept: Column) -> tuple[DataFrame, int]:
    """The ``kept`` columns and ``vector`` (doubles) of rows with a complete vector, and the vectors' length.

    Vectors of different lengths can't be compared: those of the most common length
    stay (of equally common ones the greatest), empty ones never do.  The length is 0
    where no row is left.
    """
    found = (rows.select(*kept, F.col(vector_column).cast("array<double>").alias("vector"))
             .where(is_complete(F.col("vector")) & (F.size("vector") > 0)))
    width = F.size("vector").alias("width")
    common = found.groupBy(width).count().orderBy(F.desc("count"), F.desc("width")).first()
    length = common["width"] if common else 0
    return found.where(F.size("vector") == length), length


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each of equally long vectors."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
