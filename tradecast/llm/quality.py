"""A quality classifier made of a few readable rules over text statistics.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root to a node is a rule: a conjunction of comparisons.  A logistic regression
with a lasso penalty keeps the few rules that matter, and those become one Spark
column expression, which scores a table without Python.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradecast.llm.text import map_texts

STATISTICS = (
    "n_words", "upper_share", "digit_share", "symbol_share", "mark_share", "word_length", "distinct_share",
    "top_share", "repeat_share", "bare_share", "line_words", "repeated_lines", "worst_distinct", "worst_repeat",
)

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
MARKS = b"!?"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"

#: Words in a stretch for the worst stretch's statistics.
STRETCH = 50


def statistics_of(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a text; all 0 for a text without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    data = text.encode("utf-8", "surrogatepass")
    share = lambda some: (len(data) - len(data.translate(None, some))) / len(data)
    counts = Counter(words)
    same = list(map(eq, words, words[1:]))
    lines = [line for line in text.split("\n") if line]
    # The last stretch ends with the text, so that no word is left out.
    starts = {*range(0, max(1, len(words) - STRETCH // 2), STRETCH), max(0, len(words) - STRETCH)}
    return (
        float(len(words)), share(UPPER), share(DIGITS), share(SYMBOLS), share(MARKS),
        len(text) / len(words), len(counts) / len(words), max(counts.values()) / len(words),
        sum(same) / len(words), sum(c for w, c in counts.items() if not any(map(str.isalnum, w))) / len(words),
        len(words) / max(1, len(lines)), 1 - len(set(lines)) / max(1, len(lines)),
        min(len(set(part)) / len(part) for part in (words[i:i + STRETCH] for i in starts)),
        max(sum(same[i:i + STRETCH]) / STRETCH for i in starts),
    )


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the ``STATISTICS`` of its whole text (NULL as empty)."""

    def make():
        return lambda texts: [list(c) for c in zip(*map(statistics_of, texts), strict=True)]

    return map_texts(docs, make, [T.StructField(s, T.DoubleType()) for s in STATISTICS], id_column, text_column)


class Rule(NamedTuple):
    """A conjunction of comparisons, each a statistic, ``<=`` or ``>``, and a bound."""

    terms: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        """The rule as a condition over the columns of ``text_statistics``."""
        return " AND ".join(f"{name} {sign} {bound!r}D" for name, sign, bound in self.terms)

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        """Where the rule holds, from arrays of the statistics."""
        return np.logical_and.reduce([values[name] <= bound if sign == "<=" else values[name] > bound
                                      for name, sign, bound in self.terms])


class QualityModel(NamedTuple):
    """The rules that were kept, with their weights, and the intercept."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float
    threshold: float = 0.3

    def score(self) -> Column:
        """The probability of good quality, from the columns of ``text_statistics``."""
        parts = [f"{self.intercept!r}D", *(f"IF({rule.sql()}, {weight!r}D, 0D)" for rule, weight in self.rules)]
        return F.expr(f"1 / (1 + exp(-({' + '.join(parts)})))")


def tree_rules(printed: str, names: tuple[str, ...]) -> list[Rule]:
    """All conjunctions on the paths of printed decision trees, without repetitions.

    Of several bounds on one statistic in one direction, the tightest stays.
    """
    found, path = {}, []
    for line in printed.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not m:
            continue
        depth = len(m[1])
        path = [p for p in path if p[0] < depth] + [(depth, names[int(m[2])], m[3], float(m[4]))]
        bounds = {}
        for _, name, sign, bound in path:
            old = bounds.get((name, sign), bound)
            bounds[name, sign] = min(old, bound) if sign == "<=" else max(old, bound)
        found[Rule(tuple((n, s, b) for (n, s), b in sorted(bounds.items())))] = None
    return list(found)


def fit_quality(sample: DataFrame, text_column: str = "text", trees: int = 12, depth: int = 3,
                lasso: float = 0.001, threshold: float = 0.3, seed: int = 7) -> QualityModel:
    """Fit the rules on a bounded sample with ``label`` (1 is good).

    With labels of one class only, every text gets that class; without labels 0.5.
    """
    shares = sample.agg(F.count("label"), F.sum("label")).first()
    if not shares[0] or shares[1] in (0, shares[0]):
        return QualityModel((), 0.0 if not shares[0] else 20.0 if shares[1] else -20.0, threshold)
    # The sample is bounded, and only its statistics reach the driver.
    rows = text_statistics(sample, "label", text_column).toPandas().sort_values(["label", *STATISTICS])
    table = sample.sparkSession.createDataFrame(rows)
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(table)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    values = {name: rows[name].to_numpy() for name in STATISTICS}
    holds = np.column_stack([rule.holds(values) for rule in rules]).astype(float)
    weights, intercept = _lasso(holds, rows["label"].to_numpy(), lasso)
    kept = tuple((rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w)
    return QualityModel(kept, float(intercept), threshold)


def _lasso(holds: np.ndarray, label: np.ndarray, penalty: float, steps: int = 1000):
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    n = len(label)
    ones = np.column_stack([holds, np.ones(n)])
    size = 4 * n / np.linalg.norm(ones, 2) ** 2
    w = ahead = np.zeros(ones.shape[1])
    pace = 1.0
    for _ in range(steps):
        slope = ones.T @ (1 / (1 + np.exp(-ones @ ahead)) - label) / n
        new = ahead - size * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - size * penalty, 0)
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        w, ahead, pace = new, new + (pace - 1) / new_pace * (new - w), new_pace
    return w[:-1], w[-1]


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``predicted`` (0 or 1)."""
    scored = text_statistics(docs, id_column, text_column).select(id_column, model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= model.threshold).cast("int"))
