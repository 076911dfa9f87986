"""Whitening embeddings with exact integer statistics from bit planes.

Entries become integers.  Each task shifts a batch's dimensions to start at 0 and
packs every bit of every dimension across the rows into 64-bit words.  The number
of ones in the AND of two such planes, weighted by the planes' powers of two, adds up
to the sum of products of two dimensions: exactly, in any order, however many rows
there are.  The sums are centred as integers too, so no digit is lost before the
eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.llm.vectors import as_matrix, comparable_vectors

#: An entry c is kept as floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000

#: Sums travel in parts of this many bits, which Spark adds up as 64-bit numbers.
PART_BITS, PARTS = 32, 6


class Whitening(NamedTuple):
    """What whitening a vector takes; all lists go by falling eigenvalue."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    eigenvalues: list[float]
    explained: list[float]


def as_integers(vectors: np.ndarray) -> np.ndarray:
    """Every entry as an integer; entries beyond 2**62 count as 2**62."""
    return np.clip(np.floor(vectors * SCALE), -2.0 ** 62, 2.0 ** 62).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns, as Python integers.

    Only entries on and above the diagonal are filled in.
    """
    n, width = x.shape
    low = x.min(axis=0)
    shifted = x.astype(np.uint64) - low.astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())

    planes = np.zeros((width, bits, -(-n // 64) * 8), np.uint8)
    for bit in range(bits):
        ones = (shifted >> np.uint64(bit) & np.uint64(1)).astype(np.uint8)
        planes[:, bit, :-(-n // 8)] = np.packbits(ones, axis=0).T
    planes = planes.view(np.uint64)

    by_weight = np.zeros((2 * bits - 1, width, width), np.int64)
    for i in range(width):
        for bit in range(bits):
            both = np.bitwise_count(planes[i:] & planes[i, bit]).sum(axis=2, dtype=np.int64)
            by_weight[bit:bit + bits, i, i:] += both.T
    products = sum(counts.astype(object) << weight for weight, counts in enumerate(by_weight))

    # Undo the shift: x = shifted + low.
    totals = sum(np.bitwise_count(planes[:, bit]).sum(axis=1, dtype=np.int64).astype(object) << bit
                 for bit in range(bits))
    low = low.astype(object)
    return products + np.outer(low, totals) + np.outer(totals, low) + n * np.outer(low, low)


def _total_products(vectors: DataFrame, width: int) -> np.ndarray:
    """Cross-products over all rows of the integer vectors followed by a constant 1.

    The constant's products are the sums of the other dimensions and the number of rows.
    """
    upper = np.triu_indices(width + 1)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = as_integers(as_matrix(batch.column(0)))
                total = total + cross_products(np.column_stack([x, np.ones(len(x), np.int64)]))[upper]
        if isinstance(total, np.ndarray):
            for part in range(PARTS):
                # The last part keeps the sign.
                value = total >> part * PART_BITS
                value = value if part == PARTS - 1 else value & (1 << PART_BITS) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(value), dtype=np.int32)), pa.array(np.full(len(value), part, np.int32)),
                     pa.array(value.tolist(), pa.int64())], names=["entry", "part", "value"])

    parts = (vectors.select("vector").mapInArrow(scatter, "entry int, part int, value long")
             .where("value <> 0").groupBy("entry", "part").agg(F.sum("value").alias("value")))
    found = np.zeros(len(upper[0]), object)
    for row in parts.collect():  # a few numbers for every two dimensions
        found[row["entry"]] += row["value"] << row["part"] * PART_BITS
    products = np.zeros((width + 1, width + 1), object)
    products[upper] = found
    products.T[upper] = found
    return products


def fit_whitening(vectors: DataFrame, width: int, components: int = 8) -> Whitening:
    """The first ``components`` principal directions of a table's ``vector`` column.

    Directions in which the rows don't differ can't be whitened and are left out, so
    equal vectors, or none, have no component at all.
    """
    products = _total_products(vectors, width) if width else np.zeros((1, 1), object)
    n, sums = int(products[-1, -1]), [int(s) for s in products[-1, :-1]]
    centred = n * products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    trace = sum(centred.diagonal())
    if not trace:
        return Whitening(n, sums, np.zeros((width, 0)), [], [])
    covariance = np.array([[value / n ** 2 for value in row] for row in centred.tolist()])
    values, directions = np.linalg.eigh(covariance)
    kept = [i for i in range(width - 1, -1, -1) if values[i] > values[-1] * width * np.finfo(float).eps][:components]
    return Whitening(n, sums, directions[:, kept], [float(values[i]) for i in kept],
                     [float(values[i] / (trace / n ** 2)) for i in kept])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Adds ``whitened`` (one double for each component) and ``deviation``; drops ``vector``.

    ``deviation`` is the exact squared distance of the row's integer vector times the
    number of rows from the sums of all vectors; NULL if it has more than 38 digits.
    """
    kept = [c for c in vectors.columns if c != "vector"]
    sums = np.array(model.sums, object)
    scaled = model.directions / np.sqrt(model.eigenvalues) / max(model.rows, 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = as_integers(as_matrix(batch.column("vector"))).astype(object) * model.rows - sums
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept),
                 pa.array(list(off.astype(float) @ scaled), pa.list_(pa.float64())),
                 pa.array([Decimal(d) if d < 10 ** 38 else None for d in (off * off).sum(axis=1)],
                          pa.decimal128(38, 0))],
                names=[*kept, "whitened", "deviation"])

    types = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept)
    return vectors.mapInArrow(project, f"{types}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the whitened rows' covariance minus the identity."""
    value: list[Column] = [F.get("whitened", F.lit(i)) for i in range(components)]
    errors = [F.abs(F.covar_pop(value[i], value[j]) - float(i == j))
              for i in range(components) for j in range(i, components)]
    return max(whitened.agg(*errors).first(), default=0.0) if errors else 0.0


def whitened_components(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                        components: int = 8) -> DataFrame:
    """One row for every vector and component: the vector's whitened coordinate.

    Rows with a NULL vector, or one with NULL or non-finite entries, are left out, as
    are vectors of an uncommon length; ids pass through unchanged, also NULL and
    repeated ones.  Returns the id, ``component`` (from 1, by falling eigenvalue),
    ``n`` (vectors), ``deviation``, ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error``.
    """
    vectors, width = comparable_vectors(rows, vector_column, F.col(id_column))
    model = fit_whitening(vectors, width, components)
    found = whiten(vectors, model)
    error = identity_error(found, len(model.eigenvalues))
    share = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    return (found.select(id_column, "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select(id_column, (F.col("_at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(share, F.col("_at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
