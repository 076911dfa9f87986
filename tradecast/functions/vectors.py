"""Vector expressions over ARRAY<DOUBLE> columns.

Norms and cosines are higher-order SQL functions (``aggregate``,
``zip_with``) so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sum_of_squares(v: Column | str) -> Column:
    return F.aggregate(_c(v).cast("array<double>"), F.lit(0.0),
                       lambda acc, x: acc + x * x)


def vector_norm(v: Column | str) -> Column:
    """Euclidean length in double precision; NULL for a NULL or empty vector."""
    arr = _c(v)
    return F.when(arr.isNotNull() & (F.size(arr) > 0), F.sqrt(sum_of_squares(arr)))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long arrays."""
    prods = F.zip_with(_c(a).cast("array<double>"), _c(b).cast("array<double>"),
                       lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity in [-1, 1]; NULL when either vector is all zeros.

    Callers check lengths first: ``zip_with`` pads the shorter side with NULL.
    """
    na = F.sqrt(sum_of_squares(a))
    nb = F.sqrt(sum_of_squares(b))
    # Rounding can carry the quotient of equal directions just past 1.
    return F.when((na > 0) & (nb > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot(a, b) / (na * nb))))
