import math

import numpy as np
from pyspark.sql import functions as F

from tradecast.llm import hard_negatives
from tradecast.llm.hard_negatives import mine_hard_negatives, pack, unpack

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def expected(rows, anchors):
    """Every anchor, positive and negative by sorting all rows."""
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label, _ in rows]
    out = []
    for i, v, label in rows:
        if i not in anchors:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in rows if j != i)
        for best, j, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, k) for s, k, other in scored if other != label and -50 * best <= -100 * s <= -95 * best][:3]
            out += [(i, j, n + 1, k, -best, -s) for n, (s, k) in enumerate(near)]
    return sorted(out)


def made_rows(count=400):
    """Vectors on a coarse grid, so that many scores are equal (made up for this test)."""
    rng = np.random.default_rng(9)
    return [(int(i), (rng.integers(-2, 5, 6) / 4).tolist(), int(rng.integers(0, 3)), "own")
            for i in rng.permutation(count)]


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_sorting_all_rows(spark, monkeypatch):
    rows = made_rows()
    anchors = {i for i in range(400) if i % 20 == 0}
    odd = [(1000, None, 1, ""), (1020, [1.0, None] * 3, 1, ""), (1040, [math.nan] * 6, 1, ""), (None, [1.0] * 6, 1, ""),
           (1060, [1.0] * 6, None, ""), (1080, [1.0], 1, ""), (1100, [], 1, "")]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    want = expected(rows, anchors)
    assert len(want) > 100
    assert found(mine_hard_negatives(docs, F.col("vec_id") % 20 == 0)) == want
    # Anchors in several blocks, scores in small tiles.
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 6 * 8 * 7)
    monkeypatch.setattr(hard_negatives, "TILE_BYTES", 2_000)
    assert found(mine_hard_negatives(docs, F.col("vec_id") % 20 == 0)) == want


def test_zero_scores_and_few_rows(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (5, [0.0, 1.0], 1, ""), (3, [0.0, 2.0], 2, ""), (4, [0.0, 1.0], 2, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(mine_hard_negatives(docs, F.col("vec_id") == 0)) == [(0, 5, 1, 3, 0, 0), (0, 5, 2, 4, 0, 0)]
    assert found(mine_hard_negatives(docs, F.col("vec_id") < 0)) == []
    assert found(mine_hard_negatives(docs.limit(0), F.col("vec_id") == 0)) == []


def test_rows_that_repeat_an_id(spark):
    rows = [(0, [1.0], 1, ""), (0, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.75], 2, ""), (2, [0.75], 2, "")]
    one = [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 2, 65536, 49152)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(mine_hard_negatives(docs, F.col("vec_id") == 0)) == sorted(one * 2)


def test_keys_sort_by_anchor_falling_score_and_id():
    parts = [(a, s, n, i) for a in (0, 3) for s in (5, 0, -5) for n in (0, 1) for i in (-7, 2, 2 ** 40)]
    keys = [k.tobytes() for k in pack(*map(np.array, zip(*parts, strict=True)))]
    assert keys == sorted(keys)
    assert [unpack(k) for k in keys] == parts
