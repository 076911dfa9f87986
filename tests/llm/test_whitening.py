import math

import numpy as np

from tradecast.llm.whitening import as_integers, cross_products, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], SCHEMA)


def test_cross_products_are_exact():
    rng = np.random.default_rng(5)
    for low, high in ((0, 2), (-300, 300), (-2 ** 62, 2 ** 62), (7, 8)):
        x = rng.integers(low, high, (130, 5))
        assert (np.triu(cross_products(x)) == np.triu(x.astype(object).T @ x.astype(object))).all()


def test_equals_a_direct_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) @ np.diag(np.arange(1, 13))).astype(np.float32).tolist()
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] * 12, [1.0, 2.0]]
    rows = whitened_components(table(spark, vectors + odd)).collect()
    x = as_integers(np.array(vectors, np.float32).astype(float))
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    got = np.zeros((n, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert math.isclose(r.explained, values[-r.component] / np.trace(covariance), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    assert len(rows) == n * 8
    want = (x - sums / n) @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)


def test_directions_without_variance_have_no_component(spark):
    assert whitened_components(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitened_components(table(spark, [None, []])).count() == 0
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    line = whitened_components(table(spark, [[float(i), 1.0, 2.0 * i] for i in range(5)])).collect()
    assert {r.component for r in line} == {1}
    assert len(line) == 5


def test_very_large_entries(spark):
    rows = whitened_components(table(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 5.0]])).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2}
