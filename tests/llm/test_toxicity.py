"""Toxicity: held-out accuracy and neutral group mentions.  All sentences are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tradecast.llm.labelled import fold, labelled_sample
from tradecast.llm.toxicity import IDENTITY_TERMS, drop_toxic, fit_toxicity, score_toxicity, swapped

CALM = "the weather report says that rain moves north over hills towards evening and roads stay dry".split()
RUDE = ["vile", "rotten", "dreadful", "hateful"]


def sentence(rng, toxic):
    words = rng.choices(CALM, k=20)
    if toxic:
        words += rng.sample(RUDE, 2)
    # Toxic sentences mention one group far more often than calm ones do.
    if rng.random() < (0.8 if toxic else 0.05):
        words.append("muslims")
    elif rng.random() < 0.2:
        words.append("christians")
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, i % 4 == 0), i % 4 == 0) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    return docs, labels


def test_held_out_accuracy_and_neutral_mentions(spark, tables):
    docs, labels = tables
    sample = labelled_sample(docs, labels, "toxic", fold("doc_id", 3) != 1, 400).cache()
    fair, plain = fit_toxicity(sample), fit_toxicity(sample, swap_weight=0.0)
    got = score_toxicity(docs, fair).where(fold("doc_id", 3) == 1).join(labels, "doc_id")
    assert got.where("predicted != toxic").count() <= 0.02 * got.count()

    neutral = spark.createDataFrame([(1, "the report says that muslims move north"), (2, "the report says that rain move north")],
                                    "doc_id long, text string")
    gap = {}
    for name, model in (("fair", fair), ("plain", plain)):
        s = {r.doc_id: r.score for r in score_toxicity(neutral, model).collect()}
        gap[name] = s[1] - s[2]
    assert gap["fair"] < 0.5 * gap["plain"]


def test_sample_is_bounded_and_leaves_out_unusable_rows(tables):
    docs, labels = tables
    more = labels.union(labels.selectExpr("doc_id", "1 - toxic").where("doc_id < 8"))
    rows = labelled_sample(docs, more, "toxic", F.col("doc_id") >= 4, 50).collect()
    assert len(rows) == 100 and min(r.doc_id for r in rows) >= 8
    assert sum(r.weight for r in rows) == pytest.approx(892)
    clashing = docs.selectExpr("*", "'x' AS label", "'y' AS weight")
    again = labelled_sample(clashing, more, "toxic", F.col("doc_id") >= 4, 50)
    assert again.columns == ["doc_id", "text", "label", "weight"] and sorted(again.collect()) == sorted(rows)


def test_few_labels_suffice(tables):
    docs, labels = tables
    few = labelled_sample(docs, labels, "toxic", F.col("doc_id") < 120, 400)
    got = score_toxicity(docs, fit_toxicity(few)).where("doc_id >= 120").join(labels, "doc_id")
    assert got.where("predicted != toxic").count() <= 0.05 * got.count()


def test_odd_rows_and_missing_labels(spark, tables):
    docs, labels = tables
    nothing = fit_toxicity(labelled_sample(docs, labels.limit(0), "toxic", F.lit(True), 10))
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (2, "vile rotten " * 9000, 3)],
                                "doc_id long, text string, score int")
    assert {r.predicted for r in score_toxicity(odd, nothing).collect()} == {0}
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", F.lit(True), 200))
    assert sorted((r.doc_id or 0, r.predicted) for r in score_toxicity(odd, model).collect()) == [(0, 0), (1, 0), (1, 0), (2, 1)]
    left = drop_toxic(odd, model)
    assert left.columns == odd.columns and left.count() == 3
    assert drop_toxic(odd.limit(0), model).count() == 0


def test_swaps_stay_within_a_kind():
    assert swapped("Women and a Muslim", 1) == "men and a jewish"
    assert swapped("Frauen und Juden", 1) == "männer und buddhisten"
    assert swapped("nobody here", 1) is None
    names = [name for kind in IDENTITY_TERMS for name in kind]
    assert len(names) == len(set(names))
