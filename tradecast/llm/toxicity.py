"""A toxicity classifier that does not hold group names against a text.

It is a logistic regression on which words and word beginnings occur in a text.
Beside the loss on the labels, training penalises every change of the score when
the group names in a labelled text are swapped for others.  Weight that would
rest on a group name, because toxic texts mention it more often, is so moved to
the words that make those texts toxic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradecast.llm.text import map_texts, pieces, words_of

#: Names of groups by kind in English, German, French and Spanish; a name is only
#: swapped for one of its own kind and language.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "sikhs"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "sikh"),
    ("african", "asian", "european", "american", "arab", "latino", "indian"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("black", "white", "brown"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("afrikaner", "asiaten", "europäer", "amerikaner", "araber"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("femmes", "hommes", "filles", "garçons"),
    ("chrétiens", "musulmans", "juifs", "bouddhistes", "athées"),
    ("africains", "asiatiques", "européens", "américains", "arabes"),
    ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("cristianos", "musulmanes", "judíos", "budistas", "ateos"),
    ("africanos", "asiáticos", "europeos", "americanos", "árabes"),
    ("inmigrantes", "refugiados", "extranjeros"),
)

#: Word beginnings of these lengths are features beside the whole words.
PREFIXES = (4, 5)


class ToxicityModel(NamedTuple):
    """Weights by feature, the intercept, and the score from which a text is rejected."""

    weights: dict[bytes, float]
    intercept: float
    threshold: float = 0.7


def features_of(text: str) -> set[bytes]:
    """The distinct words of a text, and their beginnings marked by ``*``."""
    words = set(words_of(text))
    found = set(words)
    for n in PREFIXES:
        found.update([w[:n] + b"*" for w in words if len(w) > n])
    return found


def swapped(text: str, shift: int, terms=IDENTITY_TERMS) -> str | None:
    """The text with each group name replaced by the one ``shift`` places on; None without any."""
    other = {}
    for names in terms:
        for i, name in enumerate(names):
            other[name.encode()] = names[(i + shift) % len(names)].encode()
    words = words_of(text)
    if not any(w in other for w in words):
        return None
    return b" ".join(other.get(w, w) for w in words).decode("utf-8", "surrogatepass")


def fit_toxicity(sample: DataFrame, text_column: str = "text", n_features: int = 4000,
                 least_documents: int = 4, least_difference: float = 10.0, ridge: float = 1e-5, swap_weight: float = 5.0,
                 swaps: int = 2, threshold: float = 0.7, terms=IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on a bounded sample with ``label`` and ``weight``.

    Features are the ``n_features`` terms whose share of toxic and other texts
    differs most against chance, among those in ``least_documents`` texts or more
    whose chi-square is at least ``least_difference``: with few labels, most other
    terms differ by accident and would take weight from those that matter.
    Only the sampled texts' positions of these features reach the driver.  With
    labels of one class only, or none, the model returns that class's share (0
    without labels) for every text.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not n_toxic or not n_other:
        return ToxicityModel({}, 20.0 if n_toxic else -20.0, threshold)

    def terms_of(batches):
        for batch in batches:
            found = [sorted(features_of(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))),
                 pa.array([x for f in found for x in f], pa.binary())], names=["label", "term"])

    counts = (sample.select("label", F.col(text_column).cast("string").alias("_text"))
              .mapInArrow(terms_of, "label double, term binary")
              .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
              .where(F.col("toxic") + F.col("other") >= least_documents))
    p, q = F.col("toxic") / n_toxic, F.col("other") / n_other
    mean = (F.col("toxic") + F.col("other")) / (n_toxic + n_other)
    strength = (p - q) * (p - q) / (mean * (1 - mean) + 1e-9) * (n_toxic * n_other / (n_toxic + n_other))
    chosen = [bytes(r["term"]) for r in counts.where(strength >= least_difference).orderBy(strength.desc(), "term").limit(n_features).collect()]
    number = {term: i for i, term in enumerate(chosen)}

    def positions(batches):
        for batch in batches:
            rows = []
            for label, weight, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                others = {swapped(text, s + 1, terms) for s in range(swaps)} - {None}
                rows.append((label, weight, _numbers(text, number), [_numbers(t, number) for t in sorted(others)]))
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.float64()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.list_(pa.int32())), pa.array(columns[3], pa.list_(pa.list_(pa.int32())))],
                names=["label", "weight", "has", "swapped"])

    rows = (sample.select("label", "weight", F.col(text_column).cast("string").alias("_text"))
            .mapInArrow(positions, "label double, weight double, has array<int>, swapped array<array<int>>").toArrow())
    rows = sorted(zip(*(c.to_pylist() for c in rows.columns), strict=True))
    weights, intercept = _descend(rows, len(chosen), ridge, swap_weight)
    return ToxicityModel({t: float(w) for t, w in zip(chosen, weights, strict=True) if abs(w) > 1e-4},
                         float(intercept), threshold)


def _numbers(text: str, number: dict[bytes, int]) -> list[int]:
    return sorted(number[x] for x in features_of(text) & number.keys())


class _Rows:
    """A 0/1 matrix kept as the positions of its ones."""

    def __init__(self, rows: list[list[int]], width: int):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.array([i for r in rows for i in r], np.int64)
        self.shape = len(rows), width

    def times(self, weights):
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def transposed_times(self, values):
        return np.bincount(self.column, values[self.row], self.shape[1])


def _descend(rows: list, width: int, ridge: float, swap_weight: float, steps: int = 400):
    """Accelerated gradient descent on log loss + ridge + squared score changes after swaps."""
    label = np.array([r[0] for r in rows])
    weight = np.array([r[1] for r in rows])
    weight = weight / weight.sum()
    has = _Rows([r[2] for r in rows], width)
    pairs = [(i, other) for i, r in enumerate(rows) for other in r[3]]
    before, after = _Rows([rows[i][2] for i, _ in pairs], width), _Rows([o for _, o in pairs], width)

    # A coordinate's step is the inverse of a bound on its curvature.
    length = np.bincount(has.row, minlength=len(rows)) + 1.0
    curvature = 0.25 * has.transposed_times(weight * length) + ridge
    if pairs:
        change = np.bincount(before.row, minlength=len(pairs)) + np.bincount(after.row, minlength=len(pairs)) + 0.0
        curvature += 2 * swap_weight / len(pairs) * (before.transposed_times(change) + after.transposed_times(change))
    bias_curvature = 0.25 * float(weight @ length)

    w, b = np.zeros(width), 0.0
    ahead_w, ahead_b, pace = w, b, 1.0
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-(has.times(ahead_w) + ahead_b))) - label)
        slope = has.transposed_times(error) + ridge * ahead_w
        if pairs:
            change = (after.times(ahead_w) - before.times(ahead_w)) * (2 * swap_weight / len(pairs))
            slope += after.transposed_times(change) - before.transposed_times(change)
        new_w, new_b = ahead_w - slope / curvature, ahead_b - error.sum() / bias_curvature
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead_w = new_w + (pace - 1) / new_pace * (new_w - w)
        ahead_b = new_b + (pace - 1) / new_pace * (new_b - b)
        w, b, pace = new_w, new_b, new_pace
    return w, b


def _margins(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """The log-odds of being toxic; a text without any known feature has the intercept."""
    known = model.weights.keys()
    return np.array([model.intercept + sum([model.weights[x] for x in sorted(features_of(t or "") & known)])
                     for t in texts])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Empty and NULL texts get the score of a text without any known feature.
    """

    def make():
        def scores(texts):
            score = 1 / (1 + np.exp(-np.clip(_margins(model, texts), -500, 500)))
            return [pa.array(score), pa.array((score >= model.threshold).astype(np.int32))]

        return scores

    return map_texts(docs, make, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())],
                     id_column, text_column)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    limit, at = np.log(model.threshold / (1 - model.threshold)), docs.columns.index(text_column)

    def kept(batches):
        for batch in batches:
            for piece in pieces(batch, at):
                yield piece.filter(pa.array(_margins(model, piece.column(at).to_pylist()) < limit, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
