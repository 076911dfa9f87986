"""Model fits land on the optimum of their stated objectives.

The optimum is computed independently with Newton's method in NumPy on the
same small design matrix.
"""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from tradecast import schema as S
from tradecast.operators.models import fit_logistic_c, fit_logistic_l2
from tradecast.plans.sparse import RAW, train_sparse_state
from tradecast.operators.layouts import layout_encoder, layout_rows
from support import sparse_log


def newton(X, y, penal, intercept, iters=100):
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))]) if intercept else X
    w = np.zeros(A.shape[1])
    P = np.diag(np.append(penal, 0.0) if intercept else penal)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ w))
        g = A.T @ (p - y) + P @ w
        H = A.T @ (A * (p * (1 - p))[:, None]) + P
        step = np.linalg.solve(H, g)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def within_tolerance(got, want):
    """Whether weights are within a tenth of what users may rely on: 0.001, relative above 1."""
    return bool(np.all(np.abs(np.asarray(got) - want) < 1e-4 * np.maximum(1.0, np.abs(want))))


def synthetic(rng, n=300, d=4):
    X = rng.normal(size=(n, d)) * np.array([1.0, 2.0, 0.5, 3.0])[:d]
    logits = X @ np.array([0.8, -0.4, 1.5, 0.2])[:d] - 0.3
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logits))).astype(float)
    return X, y


def test_dense_l2_in_standardized_units(spark):
    X, y = synthetic(np.random.default_rng(1))
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), float(t)) for x, t in zip(X, y)],
                               ["features", "label"])
    m = fit_logistic_l2(df, l2=0.4)
    s = X.std(axis=0, ddof=1)
    n = len(y)
    # mean loss + 0.2 sum s_j^2 w_j^2  ==  (sum loss + 0.4 n sum s_j^2 w_j^2 / 2) / n
    w = newton(X, y, 0.4 * n * s ** 2, intercept=False)
    assert np.allclose(m.coefficients.toArray(), w, atol=1e-6)


def test_c_model_with_unpenalised_intercept(spark):
    X, y = synthetic(np.random.default_rng(2))
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), float(t)) for x, t in zip(X, y)],
                               ["features", "label"])
    m = fit_logistic_c(df, 1.0)
    w = newton(X, y, np.ones(X.shape[1]), intercept=True)
    assert np.allclose(m.coefficients.toArray(), w[:-1], atol=1e-6)
    assert m.intercept == pytest.approx(w[-1], abs=1e-6)


def test_sparse_state_reaches_exact_optimum(spark):
    log = sparse_log(spark, seed=3)
    state = train_sparse_state(log)
    rows = layout_rows(log, state.spec.layout)
    enc = layout_encoder(state.spec, rows, output_col=RAW)
    parts = enc.transform(rows).select(vector_to_array(RAW).alias("x"), "is_trade").collect()
    width = state.spec.width
    X = np.array([r.x for r in parts])
    y = np.array([float(r.is_trade) for r in parts])
    scales = np.array(state.scales())
    w = newton(X / scales, y, np.ones(width), intercept=True)
    got = np.array(state.coefficients())
    assert within_tolerance(got, w[:-1])
    assert within_tolerance(state.intercept, w[-1])


def test_wide_layout_reaches_exact_optimum(spark):
    rng = np.random.default_rng(4)
    n, width = 400, 5000
    # One-hot blocks beside an unpenalised intercept; most slots stay empty.
    slots = np.stack([rng.integers(0, 3, n), 3 + rng.integers(0, 40, n), 43 + rng.integers(0, width - 43, n)], axis=1)
    y = (rng.uniform(size=n) < 0.2 + 0.2 * slots[:, 0]).astype(float)
    df = spark.createDataFrame([(Vectors.sparse(width, s.tolist(), [3.0, 5.0, 8.0]), float(t)) for s, t in zip(slots, y)],
                               ["features", "label"])
    used = np.unique(slots)
    X = np.zeros((n, width))
    X[np.arange(n)[:, None], slots] = [3.0, 5.0, 8.0]
    w = newton(X[:, used], y, np.ones(len(used)), intercept=True)
    model = fit_logistic_c(df, 1.0)
    want = np.zeros(width)
    want[used] = w[:-1]
    assert within_tolerance(model.coefficients.toArray(), want)
    assert within_tolerance(model.intercept, w[-1])
