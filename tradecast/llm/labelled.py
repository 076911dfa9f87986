"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    ``usable`` tells which ids may be learned from.  Rows of ``labels`` without id
    or label are left out, as are ids with contradicting labels.  Returns the
    columns of ``docs``, ``label`` (double) and ``weight``: how many labelled
    documents of its class a sampled one stands for.  Columns of these two names
    in ``docs`` are replaced.
    """
    clean = (labels.where(usable & F.col(id_column).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(id_column).alias("_id"))
             .agg(F.min(label).cast("double").alias("label"), F.max(label).cast("double").alias("_other"))
             .where("label = _other").drop("_other"))
    totals = {r["label"]: r["count"] for r in clean.groupBy("label").count().collect()}
    chosen = None
    for value, total in sorted(totals.items()):
        some = (clean.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
                .withColumn("weight", F.lit(math.fsum([total]) / min(total, per_class))))
        chosen = some if chosen is None else chosen.unionByName(some)
    if chosen is None:
        chosen = clean.withColumn("weight", F.lit(1.0)).limit(0)
    # At most ``per_class`` ids and labels of each class: small at any size of the tables.
    docs = docs.drop("label", "weight")
    return docs.join(F.broadcast(chosen), docs[id_column] == chosen["_id"]).drop("_id")
