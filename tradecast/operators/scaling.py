"""Per-slot moments and the scalers built on them.

Moments are one aggregation pass: for array features a pair of
``avg``/``stddev`` aggregates per slot, for ML vectors ``Summarizer`` (which
touches only nonzeros).  Both reduce map-side, so the result is one small
row whatever the data size.  Applying a scaler is a narrow projection with
the moments as literals, or an ``ElementwiseProduct`` stage that keeps
sparse vectors sparse.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Per-slot count, mean and standard deviations (sample and population)."""

    n: int
    mean: list[float]
    sd_sample: list[float]
    sd_population: list[float]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, self.n, m, s, p) for i, (m, s, p)
                in enumerate(zip(self.mean, self.sd_sample, self.sd_population))]
        return spark.createDataFrame(
            rows, "slot int, n long, mean double, sd_sample double, sd_population double")

    @staticmethod
    def from_frame(df: DataFrame) -> "Moments":
        rows = sorted(df.collect(), key=lambda r: r["slot"])
        return Moments(n=int(rows[0]["n"]) if rows else 0,
                       mean=[r["mean"] for r in rows],
                       sd_sample=[r["sd_sample"] for r in rows],
                       sd_population=[r["sd_population"] for r in rows])

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Moments":
        return Moments.from_frame(spark.read.parquet(path))


def _clean(x) -> float:
    return 0.0 if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def array_moments(df: DataFrame, col: str, width: int) -> Moments:
    """Moments of each slot of an ARRAY<DOUBLE> column in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(width):
        x = F.col(col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.stddev_pop(x).alias(f"p{i}")]
    r = df.agg(*aggs).collect()[0]
    return Moments(n=int(r["n"]),
                   mean=[_clean(r[f"m{i}"]) for i in range(width)],
                   sd_sample=[_clean(r[f"s{i}"]) for i in range(width)],
                   sd_population=[_clean(r[f"p{i}"]) for i in range(width)])


def vector_moments(df: DataFrame, col: str) -> Moments:
    """Moments of each slot of an ML vector column (absent slots count as 0)."""
    r = df.select(Summarizer.metrics("mean", "variance", "count")
                  .summary(F.col(col)).alias("s")).collect()[0]["s"]
    n = int(r["count"])
    mean = [float(x) for x in r["mean"].toArray()]
    var = [max(float(x), 0.0) for x in r["variance"].toArray()]
    sd_s = [math.sqrt(v) for v in var]
    sd_p = [math.sqrt(v * (n - 1) / n) if n > 0 else 0.0 for v in var]
    return Moments(n=n, mean=mean, sd_sample=sd_s, sd_population=sd_p)


def standardize_array(col: str, m: Moments, population: bool = False,
                      out: str = "features"):
    """(x - mean) / sd per slot; a slot with sd 0 becomes 0.0."""
    sd = m.sd_population if population else m.sd_sample
    inv = [1.0 / s if s > 0 else 0.0 for s in sd]
    mean_lit = F.array(*[F.lit(float(v)) for v in m.mean])
    inv_lit = F.array(*[F.lit(float(v)) for v in inv])
    return F.transform(F.col(col), lambda x, i: F.when(
        F.element_at(inv_lit, i + 1) == 0.0, F.lit(0.0)).otherwise(
        (x - F.element_at(mean_lit, i + 1)) * F.element_at(inv_lit, i + 1))).alias(out)


def unit_variance_factors(m: Moments) -> list[float]:
    """Multipliers 1 / sd_population; a constant slot is left unchanged (1)."""
    return [1.0 / s if s > 0 else 1.0 for s in m.sd_population]


def unit_variance_scaler(m: Moments, input_col: str, output_col: str) -> ElementwiseProduct:
    """Uncentred scaling stage: zeros stay zero, so sparse vectors stay sparse."""
    return ElementwiseProduct(scalingVec=Vectors.dense(unit_variance_factors(m)),
                              inputCol=input_col, outputCol=output_col)


def min_max_scale(df: DataFrame, col: str, out: str, keep: list[str]) -> DataFrame:
    """(x - min) / (max - min) down the column; 0.0 when constant, NULL stays NULL.

    The min and max are one aggregate row; they come back as literals.
    """
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    x = F.col(col).cast("double")
    if r["lo"] is None:
        scaled = F.lit(None).cast("double")
    elif r["hi"] == r["lo"]:
        scaled = F.when(x.isNotNull(), F.lit(0.0))
    else:
        lo, hi = float(r["lo"]), float(r["hi"])
        scaled = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.select(*keep, scaled.alias(out))
