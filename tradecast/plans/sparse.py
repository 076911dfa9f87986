"""Sparse-layout jobs: vocabularies, one-hot/multi-hot encoding, unit-variance
scaling, logistic regression, tuning, saving and scoring.

The fitted state is one ``PipelineModel``: SQL preparation, indexers,
one-hot encoder, token vectorizer, assembler, the uncentred scaler and the
classifier.  It saves and loads as a unit, next to the vocabulary and
scale tables kept for inspection.  Scoring is a narrow pass through it: no
shuffle, so it runs the same on a batch table or a stream.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.operators.filters import drop_missing_demographics
from tradecast.operators.layouts import (UNSEEN_IGNORE, LayoutSpec, layout_encoder,
                                         layout_rows, number_slot_positions)
from tradecast.operators.metrics import accuracy, log_loss
from tradecast.operators.models import (c_grid, choose_c, cross_validate_c, fit_logistic_c,
                                        sized_for_fitting)
from tradecast.operators.scaling import Moments, unit_variance_factors, unit_variance_scaler, \
    vector_moments
from tradecast.operators.splits import split_exact, stratified_folds
from tradecast.operators.vocabulary import (fit_layout_vocabulary, vocabulary_lists,
                                            vocabulary_table)
from tradecast.plans.dense import FIT_ON_ALL
from tradecast.session import checkpoint_root
from tradecast.sources.tables import read_if_written

RAW = "raw_features"
SCALED = "features"


def fit_layout(rows: DataFrame, layout: list[S.Block]) -> LayoutSpec:
    """Vocabularies of a layout fitted on ``rows`` (ascending slot order)."""
    return LayoutSpec(layout, vocabulary_lists(fit_layout_vocabulary(rows, layout)))


@dataclass
class SparseState:
    """Everything scoring needs: layout, vocabularies, scales and the model.

    ``pipeline`` maps log rows to scaled slot vectors and scores them with its last
    stage, the classifier.  ``offsets`` are the means subtracted from number slots
    inside the pipeline (see ``layout_encoder``); ``intercept`` reports the intercept
    for uncentred slots.
    """

    spec: LayoutSpec
    moments: Moments
    pipeline: PipelineModel
    offsets: dict[str, float]

    def scales(self) -> list[float]:
        """Divisor of each slot (1 for constant slots)."""
        return [1.0 / f for f in unit_variance_factors(self.moments)]

    def coefficients(self) -> list[float]:
        return [float(w) for w in self.pipeline.stages[-1].coefficients.toArray()]

    @property
    def intercept(self) -> float:
        """b of p = sigmoid(w·(x / scale) + b), with x the uncentred slots."""
        scales, coef = self.scales(), self.coefficients()
        pos = number_slot_positions(self.spec)
        shift = sum(coef[pos[c]] * off / scales[pos[c]] for c, off in self.offsets.items())
        return float(self.pipeline.stages[-1].intercept) - shift

    def score(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """(keep..., probability) of every row, repeats included."""
        cols = keep if keep is not None else [S.ID]
        return self.pipeline.transform(df).select(
            *cols, vector_to_array("probability")[1].alias("probability"))

    def save(self, path: str) -> None:
        """Write vocabulary, scales, layout and pipeline under one new folder."""
        spark = SparkSession.getActiveSession()
        vocabulary_table(spark, self.spec.vocab).coalesce(1).write.mode("errorifexists") \
            .parquet(os.path.join(path, "vocabulary"))
        self.moments.save(spark, os.path.join(path, "scaler"))
        layout = spark.createDataFrame(
            [(i, k, c, self.offsets.get(c) if k == "number" else None)
             for i, (k, c) in enumerate(self.spec.layout)],
            "block int, kind string, feature string, offset double")
        layout.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "layout"))
        self.pipeline.save(os.path.join(path, "pipeline"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SparseState":
        blocks = sorted(spark.read.parquet(os.path.join(path, "layout")).collect(),
                        key=lambda r: r["block"])
        layout = [(r["kind"], r["feature"]) for r in blocks]
        offsets = {r["feature"]: r["offset"] for r in blocks if r["offset"] is not None}
        vocab = vocabulary_lists(spark.read.parquet(os.path.join(path, "vocabulary")))
        moments = Moments.load(spark, os.path.join(path, "scaler"))
        pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
        return SparseState(LayoutSpec(layout, vocab), moments, pipeline, offsets)


def _label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(S.LABEL).cast("double"))


def scaled_training_table(rows: DataFrame, spec: LayoutSpec, keep: list[str],
                          scale: bool = True) -> tuple[DataFrame, Moments, PipelineModel,
                                                       dict[str, float], object]:
    """Encode ``rows``, fit moments on them, centre number slots, scale.

    Returns (persisted table of keep + label + features, moments, encoder,
    offsets, scaler or None).  Two passes: moments, then the cached table.
    """
    enc0 = layout_encoder(spec, rows, unseen=UNSEEN_IGNORE, output_col=RAW)
    m = vector_moments(enc0.transform(rows).select(RAW), RAW)
    pos = number_slot_positions(spec)
    offsets = {c: m.mean[p] for c, p in pos.items()}
    enc = layout_encoder(spec, rows, unseen=UNSEEN_IGNORE, output_col=RAW, offsets=offsets)
    encoded = _label(enc.transform(rows))
    scaler = unit_variance_scaler(m, RAW, SCALED) if scale else None
    out = scaler.transform(encoded) if scale else encoded.withColumnRenamed(RAW, SCALED)
    table = sized_for_fitting(out.select(*keep, "label", SCALED), m.n) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    return table, m, enc, offsets, scaler


def train_sparse_state(log: DataFrame, c: float = 1.0,
                       layout: list[S.Block] = S.SPARSE_LAYOUT) -> SparseState:
    """Fit vocabularies, scales and the C-penalised model on all usable rows."""
    rows = layout_rows(log, layout)
    spec = fit_layout(rows, layout)
    train, m, enc, offsets, scaler = scaled_training_table(rows, spec, [])
    model = fit_logistic_c(train, c, n=m.n)
    train.unpersist()
    return SparseState(spec, m, PipelineModel([*enc.stages, scaler, model]), offsets)


def table_fingerprint(df: DataFrame) -> str:
    """Order-free content fingerprint of a table: row count and hash sums.

    One narrow pass with a map-side partial sum; two independent 64-bit
    hashes make an accidental match of different tables negligible.
    """
    cols = [F.col(c) for c in df.columns]
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.sum(F.xxhash64(F.lit("a"), *cols).cast("decimal(38,0)")).alias("a"),
               F.sum(F.xxhash64(F.lit("b"), *cols).cast("decimal(38,0)")).alias("b")).collect()[0]
    return f"{int(r['n']):x}-{int(r['a'] or 0) & (2 ** 64 - 1):016x}-" \
           f"{int(r['b'] or 0) & (2 ** 64 - 1):016x}"


def file_fingerprint(table: DataFrame) -> str | None:
    """The same for the names, sizes and times of a table's files; None where it has none.

    No file is opened: Spark lists them without their content.
    """
    paths = table.inputFiles()
    if not paths:
        return None
    files = table.sparkSession.read.format("binaryFile").load(paths)
    return table_fingerprint(files.select("path", "length", "modificationTime"))


# Version of the saved state's folder layout; part of the registry path.
STATE_FORMAT = "v3"


class StateRegistry:
    """Fitted sparse states under the shared folder, catalogued by training data.

    A state is written to a fresh folder and then committed with a small record
    naming it under each key of its data, so readers never see a half-written
    state and two writers never overwrite each other.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or os.path.join(checkpoint_root(spark), "models", "sparse",
                                         STATE_FORMAT)

    def _commit_path(self, key: str) -> str:
        return os.path.join(self.root, key, "committed")

    def path(self, key: str) -> str | None:
        """The folder of the state committed under ``key``."""
        commits = read_if_written(self.spark, self._commit_path(key), "path string")
        return min((r["path"] for r in commits.collect()), default=None) if commits is not None else None

    def lookup(self, key: str) -> SparseState | None:
        path = self.path(key)
        return SparseState.load(self.spark, path) if path else None

    def commit(self, key: str, path: str) -> None:
        # Appended: where another run committed the same state first, both are valid.
        (self.spark.createDataFrame([(path,)], "path string").coalesce(1)
         .write.mode("append").parquet(self._commit_path(key)))

    def register(self, keys: list[str], state: SparseState) -> str:
        path = os.path.join(self.root, "states", uuid.uuid4().hex)
        state.save(path)
        for key in keys:
            self.commit(key, path)
        return path


def data_keys(log: DataFrame, whole_files: bool) -> Iterator[str]:
    """Catalogue keys of a log, the cheap one first: its files, then its contents.

    ``whole_files`` says that the log is a stored table with all its rows.
    """
    files = file_fingerprint(log) if whole_files else None
    if files:
        yield files
    yield table_fingerprint(log)


def fitted_sparse_state(spark: SparkSession, log: DataFrame, registry: StateRegistry | None = None,
                        whole_files: bool = False) -> SparseState:
    """The saved sparse state for ``log``.

    A stored table (``whole_files``) is recognised by its files' names, sizes and
    times, without reading it; otherwise, or when these are new, by its contents.  A
    state that doesn't exist yet is fitted and registered; the state returned is always
    the one read back from its saved folder.
    """
    reg, missed = registry or StateRegistry(spark), []
    for key in data_keys(log, whole_files):
        path = reg.path(key)
        if path:
            break
        missed.append(key)
    else:
        path = reg.register(missed, train_sparse_state(log))
        missed = []
    for key in missed:
        reg.commit(key, path)
    return SparseState.load(spark, path)


def coefficient_table(spark: SparkSession, state: SparseState) -> DataFrame:
    """(slot, feature, value, coefficient, scale) plus the intercept as slot -1."""
    coef = state.coefficients()
    scales = state.scales()
    rows = [(slot, feat, val, coef[slot], scales[slot])
            for slot, feat, val in state.spec.slot_names()]
    rows.append((-1, "intercept", None, state.intercept, 1.0))
    return spark.createDataFrame(
        rows, "slot int, feature string, value string, coefficient double, scale double")


def training_accuracy(log: DataFrame, state: SparseState) -> DataFrame:
    """(rows, accuracy) of the state's predictions (p > 0.5) on the log's rows."""
    rows = layout_rows(log, state.spec.layout)
    return accuracy(state.pipeline.transform(_label(rows)), "label", "prediction")


@dataclass
class SparseReport:
    rows: int
    train_rows: int
    test_rows: int
    width: int
    chosen_c: float
    train_accuracy: float
    test_log_loss: float
    tuning: list[tuple[float, float]]
    spec: LayoutSpec
    holdout_probabilities: DataFrame | None = None


def cv_folds(train_rows: DataFrame, folds: int = 3, seed: str = "folds") -> DataFrame:
    """Stratified fold per training row."""
    return stratified_folds(train_rows, S.LOG_COLUMNS, S.LABEL, folds, seed)


def sparse_conversion_report(log: DataFrame, grid: list[float] | None = None,
                             holdout: float = 0.1, folds: int = 3,
                             parallelism: int = 8, fit_on: str = FIT_ON_ALL) -> SparseReport:
    """Holdout 10%, scale on the training side, tune C by stratified CV, refit,
    report training accuracy and holdout log loss.

    Vocabularies come from all rows, or with ``fit_on="train"`` from the training
    side only; held-out values outside them then set no slot.
    """
    grid = grid or c_grid()
    rows = layout_rows(log, S.SPARSE_LAYOUT)
    sided = split_exact(rows, S.LOG_COLUMNS, holdout, "holdout").persist(
        StorageLevel.MEMORY_AND_DISK)
    spec = fit_layout(rows if fit_on == FIT_ON_ALL else sided.where(F.col("side") == "train"),
                      S.SPARSE_LAYOUT)
    train_rows = cv_folds(sided.where(F.col("side") == "train").drop("side"), folds)
    train, m, enc, offsets, scaler = scaled_training_table(train_rows, spec, [S.ID, "fold"])
    scores = cross_validate_c(train, grid, folds=folds, parallelism=parallelism)
    best = choose_c(scores)
    model = fit_logistic_c(train, best, n=m.n)
    train_acc = accuracy(model.transform(train)).collect()[0]["accuracy"]
    test = scaler.transform(_label(enc.transform(sided.where(F.col("side") == "test"))))
    probability = vector_to_array("probability")
    scored = model.transform(test).withColumns({"p0": probability[0], "p1": probability[1]})
    ll = log_loss(scored).collect()[0]
    probs = scored.select(S.ID, F.col("label").cast("int").alias("label"), "p0", "p1")
    n_test = int(ll["rows"])
    report = SparseReport(rows=m.n + n_test, train_rows=m.n, test_rows=n_test,
                          width=spec.width, chosen_c=best,
                          train_accuracy=float(train_acc),
                          test_log_loss=float(ll["log_loss"] or 0.0),
                          tuning=scores, spec=spec, holdout_probabilities=probs)
    train.unpersist()
    sided.unpersist()
    return report


def draft_layout_report(log: DataFrame, layout: list[S.Block], holdout: float = 0.2,
                        c: float = 1.0) -> DataFrame:
    """Rows with known gender and occupation, vocabularies fit on all of them,
    exact holdout, default (C = 1) model on raw features, holdout probabilities."""
    rows = layout_rows(drop_missing_demographics(log), layout)
    spec = fit_layout(rows, layout)
    sided = split_exact(rows, S.LOG_COLUMNS, holdout, "draft-holdout")
    train, m, enc, offsets, _ = scaled_training_table(
        sided.where(F.col("side") == "train"), spec, [S.ID], scale=False)
    model = fit_logistic_c(train, c, n=m.n)
    test = _label(enc.transform(sided.where(F.col("side") == "test"))) \
        .withColumnRenamed(RAW, SCALED)
    out = model.transform(test).select(
        S.ID, F.col("label").cast("int").alias("label"),
        open_unit_interval(vector_to_array("probability")[1]).alias("probability"))
    train.unpersist()
    return out


# Nearest doubles inside (0, 1): the smallest positive double and 1 - 2^-53.
SMALLEST_POSITIVE = 5e-324
LARGEST_BELOW_ONE = 1.0 - 2.0 ** -53


def open_unit_interval(p):
    """A probability kept strictly inside (0, 1).

    A margin beyond about ±745 (or +37) makes the sigmoid round to exactly 0
    (or 1) in double precision although the true value is inside the
    interval; such values become the nearest representable double inside it.
    """
    return F.least(F.greatest(p, F.lit(SMALLEST_POSITIVE)), F.lit(LARGEST_BELOW_ONE))


def checksum(df: DataFrame, cols: list[str]) -> tuple[int, int]:
    """(rows, order-free checksum) of a table, in one pass without a shuffle."""
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).alias("s")
               ).collect()[0]
    return int(r["n"]), int(r["s"] or 0)


