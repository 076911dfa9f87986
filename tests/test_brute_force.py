"""Jobs without a SQL statement, checked against brute-force NumPy versions
computed from the same small tables."""

import hashlib
import math
import os

import duckdb
import numpy as np
import pytest

from tradecast.plans import encode_jobs, model_jobs
from tradecast.plans.encode_jobs import _DENSE_ARRAY_SQL, _DENSE_ROWS_SQL
from test_models import newton, within_tolerance


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def dense_rows(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ad_train_log AS SELECT * FROM "
                f"read_parquet('{os.path.join(folder, 'ad_train_log.parquet')}')")
    rows = con.execute(f"SELECT instance_id, is_trade, CAST({_DENSE_ARRAY_SQL} AS DOUBLE[]) "
                       f"FROM ({_DENSE_ROWS_SQL}) d").fetchall()
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    y = np.array([float(r[1]) for r in rows])
    X = np.array([r[2] for r in rows], dtype=float)
    return ids, y, X


def side(i):
    h = int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16)
    return "train" if h % 10000 < 7000 else "test"


def brute_dense(folder):
    ids, y, X = dense_rows(folder)
    mu, sd = X.mean(axis=0), X.std(axis=0, ddof=1)
    Z = np.where(sd > 0, (X - mu) / np.where(sd > 0, sd, 1), 0.0)
    train = np.array([side(i) == "train" for i in ids])
    s = Z[train].std(axis=0, ddof=1)
    n = int(train.sum())
    w = newton(Z[train], y[train], 0.4 * n * s ** 2 + 1e-300, intercept=False)
    margin = Z[~train] @ w
    return ids[~train], y[~train], margin


def test_dense_report_matches_brute_force(spark, folder):
    ids, y, margin = brute_dense(folder)
    pred = (margin > 0).astype(int)
    got = {(r.metric, r.label, r.predicted): r.value
           for r in model_jobs.dense_conversion_report_job(spark, folder).collect()}
    for a in (0, 1):
        for p in (0, 1):
            want = int(((y == a) & (pred == p)).sum())
            assert got[("count", a, p)] == want
    acc = float((pred == y).mean()) if len(y) else 0.0
    assert got[("precision", None, None)] == pytest.approx(acc, abs=1e-12)


def test_dense_probabilities_match_brute_force(spark, folder):
    ids, y, margin = brute_dense(folder)
    want = sorted(zip(ids.tolist(), (1 / (1 + np.exp(-margin))).tolist()))
    got = sorted((r.instance_id, r.p1)
                 for r in model_jobs.predict_probability_job(spark, folder).collect())
    assert len(got) == len(want)
    assert all(a == c and math.isclose(b, d, abs_tol=1e-7) for (a, b), (c, d) in zip(got, want))


def test_dense_moments_match_numpy(spark, folder):
    _, _, X = dense_rows(folder)
    rows = {r.slot: r for r in encode_jobs.feature_moments_job(spark, folder).collect()
            if r.layout == "dense"}
    for j in range(X.shape[1]):
        assert rows[j].mean == pytest.approx(X[:, j].mean(), rel=1e-9, abs=1e-9)
        assert rows[j].sd_sample == pytest.approx(X[:, j].std(ddof=1), rel=1e-9, abs=1e-9)
        assert rows[j].sd_population == pytest.approx(X[:, j].std(), rel=1e-9, abs=1e-9)


def test_sparse_model_matches_brute_force(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ad_train_log AS SELECT * FROM "
                f"read_parquet('{os.path.join(folder, 'ad_train_log.parquet')}')")
    sql = encode_jobs.ASSEMBLE_SPARSE_SQL.replace(
        "SELECT rows.instance_id,", "SELECT rows.instance_id, any_value(rows.is_trade) AS y,", 1)
    data = con.execute(sql).fetchall()
    width = data[0][2]
    X = np.zeros((len(data), width))
    for k, r in enumerate(data):
        X[k, r[3]] = r[4]
    y = np.array([float(r[1]) for r in data])
    sd = X.std(axis=0)
    scale = np.where(sd > 0, sd, 1.0)
    w = newton(X / scale, y, np.ones(width), intercept=True)
    got = {r.slot: r for r in model_jobs.train_sparse_model_job(spark, folder).collect()}
    assert len(got) == width + 1
    coef = np.array([got[j].coefficient for j in range(width)])
    assert within_tolerance(coef, w[:-1])
    assert within_tolerance(got[-1].coefficient, w[-1])
    assert [got[j].scale for j in range(width)] == pytest.approx(list(scale), rel=1e-9)
