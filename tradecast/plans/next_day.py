"""Comparing the dense and the sparse model on the next day's purchases.

Both models learn from earlier traffic only: vocabularies, means, deviations and
weights never see the day they are tested on.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.operators.layouts import DENSE_WIDTH, assemble_dense, dense_rows, layout_rows
from tradecast.operators.metrics import log_loss
from tradecast.operators.models import fit_logistic_l2
from tradecast.operators.scaling import array_moments, standardize_array
from tradecast.plans.sparse import train_sparse_state

DAY_SECONDS = 86400


def _dense_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """(label, p1) of the test rows under the standardized dense model."""
    raw = assemble_dense(train, keep=[S.LABEL])
    moments = array_moments(raw, "features", DENSE_WIDTH)

    def examples(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(S.LABEL).cast("double").alias("label"),
                           array_to_vector(standardize_array("features", moments)).alias("vec"))

    fitted = examples(raw).cache()
    model = fit_logistic_l2(fitted, features="vec")
    fitted.unpersist()
    return model.transform(examples(assemble_dense(test, keep=[S.LABEL]))).select(
        "label", vector_to_array("probability")[1].alias("p1"))


def _sparse_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """(label, p1) of the test rows under the sparse model; unseen values set no slot."""
    return train_sparse_state(train).score(test, keep=[S.LABEL]).select(
        F.col(S.LABEL).cast("double").alias("label"), F.col("probability").alias("p1"))


def _quality(scored: DataFrame) -> tuple[float | None, float | None]:
    """(log loss, AUC) of scored rows; no AUC where one class is missing."""
    scored = scored.cache()
    loss = log_loss(scored).collect()[0]["log_loss"]
    classes = scored.agg(F.count_distinct("label")).collect()[0][0]
    # Zero bins: every distinct probability is a threshold, so the area is exact.
    area = BinaryClassificationEvaluator(rawPredictionCol="p1", numBins=0)
    auc = area.evaluate(scored) if classes == 2 else None
    scored.unpersist()
    return loss, auc


def next_day_report(log: DataFrame, day_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per model: (model, train_rows, test_rows, log_loss, auc).

    Rows usable by both models whose time lies within ``day_seconds`` of the latest
    are the test rows; all earlier ones are training rows.
    """
    rows = layout_rows(dense_rows(log), S.SPARSE_LAYOUT)
    latest = rows.agg(F.max("context_timestamp")).collect()[0][0]
    if latest is None:
        raise ValueError("the log has no row that both models can use")
    is_test = F.col("context_timestamp") > latest - day_seconds
    train, test = rows.where(~is_test), rows.where(is_test)
    sizes = train.count(), test.count()
    if not sizes[0]:
        raise ValueError("the log has no traffic before its last day to learn from")
    report = [(name, *sizes, *_quality(scores(train, test)))
              for name, scores in [("dense", _dense_scores), ("sparse", _sparse_scores)]]
    return log.sparkSession.createDataFrame(
        report, "model string, train_rows long, test_rows long, log_loss double, auc double")
