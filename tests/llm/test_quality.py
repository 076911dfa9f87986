import random

import numpy as np
from pyspark.sql import functions as F

from tradecast.llm.quality import STATISTICS, Rule, fit_quality, score_quality, statistics_of, tree_rules


def text(rng, good):
    words = [rng.choice("abcdefgh") * rng.randrange(1, 7) for _ in range(rng.randrange(20, 120))]
    return " ".join(words) if good else " ".join(w for w in words[:8] for _ in range(12))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, i % 3 > 0), float(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = fit_quality(docs.where("doc_id < 300").withColumn("weight", F.lit(1.0)), trees=3)
    got = {r.doc_id: r.predicted for r in score_quality(docs, model).collect()}
    assert sum(got[i] == label for i, _, label in rows[300:]) >= 294
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "z" * 90_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd, fit_quality(docs.limit(0))).where("score = 0.5").count() == 4


def test_rules_from_printed_trees():
    printed = "  Tree 0:\n    If (feature 0 <= 5.0)\n     If (feature 0 <= 2.0)\n      Predict: 0.0\n     Else (feature 0 > 2.0)\n      Predict: 1.0\n    Else (feature 0 > 5.0)\n     Predict: 1.0\n"
    name = STATISTICS[0]
    rules = tree_rules(printed, STATISTICS)
    assert rules == [Rule(((name, "<=", 5.0),)), Rule(((name, "<=", 2.0),)),
                     Rule(((name, "<=", 5.0), (name, ">", 2.0))), Rule(((name, ">", 5.0),))]
    assert rules[2].holds({name: np.array([1.0, 3.0, 6.0])}).tolist() == [False, True, False]
    assert statistics_of(" \n ") == (0.0,) * len(STATISTICS)


def test_repetition_at_the_end_of_a_text():
    words = [f"w{i}" for i in range(50)] + ["again"] * 25
    values = dict(zip(STATISTICS, statistics_of(" ".join(words)), strict=True))
    assert (values["worst_distinct"], values["worst_repeat"]) == (26 / 50, 24 / 50)
