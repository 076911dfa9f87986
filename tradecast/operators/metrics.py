"""Classification metrics from (label, prediction) rows.

Everything starts from one grouped count: the confusion table has at most
classes² rows, so the aggregation reduces map-side to a handful of rows
and every later metric is arithmetic over that tiny table.
A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASSES = [0, 1]


def _div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def confusion_matrix(pairs: DataFrame, classes: list[int] = CLASSES,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, count) for every cell of the class grid, zeros included."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes],
                                 "label int, prediction int")
    counts = (pairs.select(F.col(label).cast("int").alias("label"),
                           F.col(prediction).cast("int").alias("prediction"))
              .groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(F.broadcast(counts), ["label", "prediction"], "left")
            .select("label", "prediction",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def per_class_table(confusion: DataFrame) -> DataFrame:
    """Per class: tp, fp, fn, support, n, precision, recall, f1, fpr."""
    tp = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0))
    per_label = confusion.groupBy("label").agg(
        tp.alias("tp"), F.sum("count").alias("support"))
    per_pred = confusion.groupBy(F.col("prediction").alias("label")).agg(
        F.sum("count").alias("predicted"))
    # The class grid is tiny; its total comes back as a literal.
    n = confusion.agg(F.sum("count")).collect()[0][0] or 0
    t = (per_label.join(per_pred, "label", "left")
         .withColumn("n", F.lit(int(n)).cast("long")))
    t = (t.withColumn("fp", F.col("predicted") - F.col("tp"))
         .withColumn("fn", F.col("support") - F.col("tp")))
    t = (t.withColumn("precision", _div(F.col("tp"), F.col("tp") + F.col("fp")))
         .withColumn("recall", _div(F.col("tp"), F.col("tp") + F.col("fn"))))
    t = t.withColumn("f1", F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0))
                     .otherwise(2 * F.col("precision") * F.col("recall")
                                / (F.col("precision") + F.col("recall"))))
    return t.withColumn("fpr", _div(F.col("fp"), F.col("n") - F.col("support")))


def overall_metrics(confusion: DataFrame) -> DataFrame:
    """Micro precision, recall and F1: each the share of correct rows."""
    agg = confusion.agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0))
        .alias("ok"), F.sum("count").alias("n"))
    acc = _div(F.col("ok"), F.col("n"))
    return agg.select(acc.alias("precision"), acc.alias("recall"), acc.alias("f1"))


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    return (per_class_table(confusion)
            .select("label", "precision", "recall", "f1").orderBy("label"))


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    t = per_class_table(confusion)
    w = _div(F.col("support"), F.col("n"))
    return t.agg(*[F.coalesce(F.sum(F.col(m) * w), F.lit(0.0)).alias(f"weighted_{m}")
                   for m in ["precision", "recall", "f1", "fpr"]])


def classification_report(confusion: DataFrame) -> DataFrame:
    """The dense job's report: (metric, label, predicted, value) rows."""
    counts = confusion.select(F.lit("count").alias("metric"), F.col("label"),
                              F.col("prediction").alias("predicted"),
                              F.col("count").cast("double").alias("value"))
    o = overall_metrics(confusion)
    overall = o.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ["precision", "recall", "f1"]])).alias("x")).select(
        F.col("x.metric").alias("metric"), F.lit(None).cast("int").alias("label"),
        F.lit(None).cast("int").alias("predicted"), F.col("x.value").alias("value"))
    pc = per_class_metrics(confusion)
    per_class = pc.select(F.col("label"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ["precision", "recall", "f1"]])).alias("x")).select(
        F.col("x.metric").alias("metric"), F.col("label").cast("int").alias("label"),
        F.lit(None).cast("int").alias("predicted"), F.col("x.value").alias("value"))
    wm = weighted_metrics(confusion)
    weighted = wm.select(F.explode(F.array(*[
        F.struct(F.lit(f"weighted_{m}").alias("metric"), F.col(f"weighted_{m}").alias("value"))
        for m in ["precision", "recall", "f1", "fpr"]])).alias("x")).select(
        F.col("x.metric").alias("metric"), F.lit(None).cast("int").alias("label"),
        F.lit(None).cast("int").alias("predicted"), F.col("x.value").alias("value"))
    return counts.unionByName(overall).unionByName(per_class).unionByName(weighted)


def accuracy(pairs: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """(rows, accuracy) of prediction against label."""
    return pairs.agg(F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.avg((F.col(label).cast("double")
                                       == F.col(prediction).cast("double")).cast("double")),
                                F.lit(0.0)).alias("accuracy"))


CLIP = 1e-15


def log_loss(scored: DataFrame, label: str = "label", p1: str = "p1") -> DataFrame:
    """(rows, log_loss): mean of -ln q, q the clipped probability of the true class."""
    q = F.when(F.col(label).cast("double") == 1.0, F.col(p1)).otherwise(1.0 - F.col(p1))
    clipped = F.greatest(F.least(q, F.lit(1.0 - CLIP)), F.lit(CLIP))
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg(-F.log(clipped)).alias("log_loss"))


def coefficient_summary(spark: SparkSession, coefficients: list[float],
                        intercept: float, zero_tol: float = 1e-9) -> DataFrame:
    n = len(coefficients)
    zeros = sum(1 for w in coefficients if abs(w) <= zero_tol)
    pct = 100.0 * zeros / n if n else 0.0
    return spark.createDataFrame([(float(intercept), n, pct)],
                                 "intercept double, coefficients int, zero_pct double")
