"""Logistic-regression fits and scoring with ``pyspark.ml``.

The objectives are stated in the usual "sum of log losses plus a penalty"
form; Spark's solver minimises ``mean(loss) + regParam / 2 · ||w||²``, so a
penalty of ``||w||² / (2C)`` over n rows is ``regParam = 1 / (C · n)``.
With ``standardization=True`` Spark penalises ``w_j · s_j`` instead, s_j the
slot's sample deviation, which is the dense model's L2 in standardized units.

Each fit is L-BFGS over cached data: every iteration is one distributed
gradient aggregation (``treeAggregate``), so the data never leaves the
executors.  Cross-validation runs its independent fits concurrently.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast.operators.metrics import accuracy, log_loss

logger = logging.getLogger(__name__)

# Tight tolerances so the fit lands on the optimum, not on an iteration count.
EXACT_TOL = 1e-12
EXACT_MAX_ITER = 2000
# Tuning compares held-out accuracies only, so its fits stop once the
# objective changes by less than 1e-4 relative; the chosen C is then refit
# with the exact tolerance.
TUNING_TOL = 1e-4
TUNING_MAX_ITER = 100


# Rows per partition of a cached fitting table.  Every solver iteration is a
# job over all partitions, so tiny partitions cost more in task overhead than
# in arithmetic, and a task reads its whole partition each time.
ROWS_PER_FIT_PARTITION = 100_000
MAX_ROWS_PER_FIT_PARTITION = 250_000


def sized_for_fitting(df: DataFrame, rows: int) -> DataFrame:
    """A fitting table in partitions of about 100k to 250k rows.

    Small partitions are coalesced.  A well compressed log has millions of rows in
    one file split; these are dealt out once, so that no task holds them all.
    """
    want = max(1, math.ceil(rows / ROWS_PER_FIT_PARTITION))
    have = df.rdd.getNumPartitions()
    if want < have:
        return df.coalesce(want)
    if rows > have * MAX_ROWS_PER_FIT_PARTITION:
        return df.repartition(math.ceil(rows / MAX_ROWS_PER_FIT_PARTITION))
    return df


def fit_logistic(train: DataFrame, reg_param: float, fit_intercept: bool,
                 standardization: bool, features: str = "features", label: str = "label",
                 tol: float = EXACT_TOL, max_iter: int = EXACT_MAX_ITER,
                 weight: str | None = None) -> LogisticRegressionModel:
    lr = LogisticRegression(featuresCol=features, labelCol=label, regParam=reg_param,
                            elasticNetParam=0.0, fitIntercept=fit_intercept,
                            standardization=standardization, family="binomial",
                            tol=tol, maxIter=max_iter, aggregationDepth=2)
    if weight:
        lr.setWeightCol(weight)
    return lr.fit(train)


def fit_logistic_l2(train: DataFrame, l2: float = 0.4, num_classes: int = 2,
                    fit_intercept: bool = False, **kw) -> LogisticRegressionModel:
    """The dense model: L2 ``l2`` in standardized units, no intercept by default."""
    if num_classes != 2:
        raise ValueError("the dense model is binary; num_classes must be 2")
    return fit_logistic(train, l2, fit_intercept=fit_intercept, standardization=True, **kw)


def fit_logistic_c(train: DataFrame, c: float, n: int | None = None,
                   **kw) -> LogisticRegressionModel:
    """Sum of log losses + ||w||² / (2c), unpenalised intercept, raw features."""
    if n is None:
        n = train.count()
    return fit_logistic(train, 1.0 / (c * n), fit_intercept=True, standardization=False, **kw)


def coefficient_rows(spark: SparkSession, model: LogisticRegressionModel,
                     with_intercept: bool) -> DataFrame:
    coef = [float(x) for x in model.coefficients.toArray()]
    rows = [(i, w) for i, w in enumerate(coef)]
    if with_intercept:
        rows.append((-1, float(model.intercept)))
    return spark.createDataFrame(rows, "slot int, coefficient double")


def c_grid(low_exp: float = -4.0, high_exp: float = 1.0, count: int = 50) -> list[float]:
    """Log-spaced grid 10^(low + (high - low) k / (count - 1)), k = 0..count-1."""
    if count == 1:
        return [10.0 ** low_exp]
    return [10.0 ** (low_exp + (high_exp - low_exp) * k / (count - 1)) for k in range(count)]


def held_out_accuracy(scored: DataFrame, label: str) -> float:
    """Share of scored rows whose predicted class is right."""
    return float(accuracy(scored, label).collect()[0]["accuracy"])


def held_out_log_loss(scored: DataFrame, label: str) -> float:
    """Mean clipped log loss of scored rows."""
    p1 = vector_to_array("probability")[1]
    return float(log_loss(scored.withColumn("p1", p1), label).collect()[0]["log_loss"])


def cross_validate_c(data: DataFrame, grid: list[float], folds: int = 3,
                     fold_col: str = "fold", features: str = "features",
                     label: str = "label", parallelism: int = 8,
                     tol: float = TUNING_TOL, max_iter: int = TUNING_MAX_ITER,
                     measure: Callable[[DataFrame, str], float] = held_out_accuracy
                     ) -> list[tuple[float, float]]:
    """(c, mean of ``measure`` over the held-out folds) per grid value.

    For each fold the other folds are the training rows, with the penalty
    scaled by their own count.  All fits share ``data``, which the caller caches;
    every (c, fold) fit is an independent Spark job submitted concurrently.
    Fits that stop at ``max_iter`` are logged as warnings.
    """
    sizes = {r[fold_col]: r["count"] for r in data.groupBy(fold_col).count().collect()}
    n = sum(sizes.values())

    def run(job):
        c, k = job
        n_te = sizes.get(k, 0)
        if n_te in (0, n):
            return c, k, 0.0
        m = fit_logistic(data.where(F.col(fold_col) != k), 1.0 / (c * (n - n_te)), fit_intercept=True,
                         standardization=False, features=features, label=label, tol=tol, max_iter=max_iter)
        if m.summary.totalIterations >= max_iter:
            logger.warning("the fit for C = %g without fold %d stopped after %d iterations", c, k, max_iter)
        return c, k, measure(m.transform(data.where(F.col(fold_col) == k)), label)

    jobs = [(c, k) for c in grid for k in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, jobs))
    by_c: dict[float, list[float]] = {}
    for c, _, acc in results:
        by_c.setdefault(c, []).append(acc)
    return [(c, sum(by_c[c]) / len(by_c[c])) for c in grid]


def choose_c(scores: list[tuple[float, float]], lowest: bool = False) -> float:
    """The c with the highest (or ``lowest``) mean score; the smallest c on ties."""
    best = (min if lowest else max)(a for _, a in scores)
    return min(c for c, a in scores if math.isclose(a, best, rel_tol=0.0, abs_tol=1e-12))
