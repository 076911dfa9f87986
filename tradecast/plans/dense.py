"""The dense conversion job: 21 standardized features, hash split, L2 logistic
regression, classification report.

Plan: one scan of the log with the four filter predicates pushed into
Parquet, a narrow projection to the 21-slot array, one aggregation for the
standardization moments, a narrow standardize-and-split projection that is
cached once, then L-BFGS over the cached training side and a narrow scoring
pass over the test side.  Apart from spreading a single-split scan, the
only shuffles are aggregations that reduce map-side to a handful of rows
(moments, solver gradients, the metrics' grouped count).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from tradecast import schema as S
from tradecast.operators.filters import dense_rule_violation
from tradecast.operators.layouts import DENSE_WIDTH, assemble_dense
from tradecast.operators.metrics import classification_report, confusion_matrix
from tradecast.operators.models import fit_logistic_l2, sized_for_fitting
from tradecast.operators.scaling import Moments, array_moments, standardize_array
from tradecast.operators.splits import weight_split_side

FIT_ON_ALL = "all"
FIT_ON_TRAIN = "train"


def dense_raw(log: DataFrame) -> DataFrame:
    """(instance_id, label, raw features, side) of every usable dense row."""
    raw = assemble_dense(log, keep=[S.LABEL])
    return raw.select(S.ID, F.col(S.LABEL).cast("double").alias("label"), "features",
                      weight_split_side(S.ID, "11", 0.7).alias("side"))


def fit_dense_moments(raw: DataFrame, fit_on: str = FIT_ON_ALL) -> Moments:
    rows = raw if fit_on == FIT_ON_ALL else raw.where(F.col("side") == "train")
    return array_moments(rows, "features", DENSE_WIDTH)


def labeled_examples(log: DataFrame, moments: Moments | None = None,
                     fit_on: str = FIT_ON_ALL) -> tuple[DataFrame, Moments]:
    """(instance_id, label, features, side): filtered, standardized rows."""
    raw = dense_raw(log)
    m = moments or fit_dense_moments(raw, fit_on)
    return raw.select(S.ID, "label", standardize_array("features", m), "side"), m


@dataclass
class DenseRun:
    examples: DataFrame
    moments: Moments
    model: LogisticRegressionModel
    test_scored: DataFrame

    def predictions(self) -> DataFrame:
        """(instance_id, label, prediction, p0, p1) of the test rows."""
        return self.test_scored

    def report(self) -> DataFrame:
        spark = self.examples.sparkSession
        pairs = self.test_scored.select("label", "prediction")
        # Four rows: materialise once so every metric reuses them.
        confusion = spark.createDataFrame(confusion_matrix(pairs).collect(),
                                          "label int, prediction int, count long")
        return classification_report(confusion)

    def release(self) -> None:
        self.examples.unpersist()


def run_dense(log: DataFrame, l2: float = 0.4, num_classes: int = 2,
              fit_intercept: bool = False, fit_on: str = FIT_ON_ALL,
              strict: bool = True) -> DenseRun:
    """Filter, standardize, split 70/30 by id hash, fit, score the test side.

    ``strict`` fails the job on a gender or occupation outside the dense
    layout's fixed domains, as the encoders it mirrors do.
    """
    if strict:
        bad = dense_rule_violation()
        log = log.where(F.when(bad.isin("bad_gender", "bad_occupation"),
                               F.raise_error(F.concat(F.lit("dense job: "), bad)))
                        .otherwise(F.lit(True)))
    examples, m = labeled_examples(log, fit_on=fit_on)
    examples = examples.withColumn("vec", array_to_vector("features"))
    examples = sized_for_fitting(examples, m.n).persist(StorageLevel.MEMORY_AND_DISK)
    train = examples.where(F.col("side") == "train")
    model = fit_logistic_l2(train, l2=l2, num_classes=num_classes,
                            fit_intercept=fit_intercept, features="vec")
    scored = model.transform(examples.where(F.col("side") == "test"))
    prob = vector_to_array(F.col("probability"))
    test_scored = scored.select(S.ID, F.col("label").cast("int").alias("label"),
                                F.col("prediction").cast("int").alias("prediction"),
                                prob[0].alias("p0"), prob[1].alias("p1"))
    return DenseRun(examples, m, model, test_scored)


def dense_conversion_report(log: DataFrame, l2: float = 0.4, num_classes: int = 2,
                            fit_intercept: bool = False,
                            fit_on: str = FIT_ON_ALL) -> DataFrame:
    """Log in, (metric, label, predicted, value) report out."""
    run = run_dense(log, l2=l2, num_classes=num_classes, fit_intercept=fit_intercept,
                    fit_on=fit_on)
    spark = log.sparkSession
    rows = run.report().collect()
    run.release()
    return spark.createDataFrame(rows, "metric string, label int, predicted int, value double")
