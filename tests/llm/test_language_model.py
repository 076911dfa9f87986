import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradecast.llm.chunks import packed, unpacked
from tradecast.llm.language_model import add_up, score_texts, tokens_of


def plain(rows, order, prior):
    """The same smoothed model from plain counts of all n-grams."""
    counts = Counter()
    for i, text in rows:
        if i is not None and i % 3:
            t = tokens_of(text or "")
            counts.update(tuple(t[j:j + n]) for n in range(1, order + 1) for j in range(len(t) - n + 1))
    single = {g: c for g, c in counts.items() if len(g) == 1}
    total, distinct = sum(single.values()), len(single)

    def p(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + distinct + 1)
        return (counts[gram] + prior * p(gram[1:])) / (counts[gram[:-1]] + prior)

    out = []
    for i, text in rows:
        t = tokens_of(text or "")
        out.append((-1 if i is None else i, len(t), sum(counts[w,] > 0 for w in t), total,
                    sum(math.log10(p((w,))) for w in t),
                    sum(math.log10(p(tuple(t[max(0, j - order + 1):j + 1]))) for j in range(len(t)))))
    return sorted(out)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counts(spark, order):
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choices(["a", "B", "b", "c\n", "dé", "e."], [5, 4, 3, 2, 1, 1], k=rng.randrange(0, 40)))) for i in range(80)]
    rows += [(None, "a zz"), (3, None), (4, ""), (4, ""), (5, "a b " * 4000), (6, "new word a")]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, score double")
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
                 for r in score_texts(docs, F.col("doc_id") % 3 != 0, order=order, prior=1.5).collect())
    for a, b in zip(got, plain(rows, order, 1.5), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9)


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).first()["score"] == 0.0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_words_counted_more_than_four_billion_times():
    own = packed(np.array([(2**31 - 1) * 2 + 1, 3]))
    chunks = pa.RecordBatch.from_pydict({"chunk": ["a", "b", "c"], "bucket": [0] * 3,
                                         "keys": [np.array([7, 9], np.uint64).tobytes()] * 3, "own": [own] * 3})
    (answer,) = add_up([chunks])
    assert [unpacked(d, 8).tolist() for d in answer.column("data").to_pylist()] == [[3 * (2**31 - 1), 3]] * 3
    assert answer.column("total").to_pylist() == [3 * 2**31, 0, 0]
