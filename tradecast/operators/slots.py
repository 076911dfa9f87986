"""Encoding log rows into a layout's slots by joining their values to a stored vocabulary.

The vocabulary stays a table, whatever its size.  Each categorical column looks its
value up in the vocabulary's part for that column, a token list in a table of the
distinct lists, so a list that many rows repeat is split and encoded once.  Both kinds of
lookup are written first: Spark then knows their size in bytes, broadcasts the small ones
and joins the others by shuffle, where adaptive execution splits hot values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.functions.tokens import split_tokens
from tradecast.operators.layouts import UNSEEN_ERROR, UNSEEN_IGNORE
from tradecast.operators.vocabulary import token_pairs, value_pairs
from tradecast.plans.outputs import RunFolder

SLOTS = "array<struct<slot int, value double>>"


def _unseen(value: Column, feature: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{feature} has a value outside its vocabulary: "),
                                  F.coalesce(value, F.lit("NULL"))))


def _list_slots(rows: DataFrame, feature: str, slots: DataFrame, unseen: str) -> DataFrame:
    """(key, slots) of every distinct token list; a repeated token counts once."""
    lists = rows.select(F.col(feature).alias("list")).where("list IS NOT NULL").distinct()
    tokens = lists.select(F.unhex(F.md5("list")).alias("key"), F.explode(F.array_distinct(split_tokens("list"))).alias("value"))
    found = tokens.join(slots, "value", "left")
    if unseen == UNSEEN_ERROR:
        found = found.withColumn("own", F.when(F.col("own").isNull(), _unseen(F.col("value"), feature))
                                 .otherwise(F.col("own")))
    return found.groupBy("key").agg(F.array_sort(F.flatten(F.collect_list("own"))).alias("own"))


def encode_slots(rows: DataFrame, vocab: DataFrame, layout: list[S.Block], keep: list[str],
                 unseen: str = UNSEEN_IGNORE, number_scales: dict[str, float] | None = None) -> DataFrame:
    """(keep..., width, indices, values) of every row: the nonzero slots in ascending order.

    ``vocab`` has (feature, value, idx) and may have ``scale``, the divisor of a slot;
    ``number_scales`` holds those of number columns.  Without them slots hold 1.0 and the
    number itself.  With ``unseen="ignore"`` a value that the vocabulary lacks, or a NULL,
    sets no slot; with ``unseen="error"`` it fails the job.  A NULL list has no tokens.
    """
    folder, scales = RunFolder(rows.sparkSession, "slot_tables"), number_scales or {}
    if "scale" not in vocab.columns:
        vocab = vocab.withColumn("scale", F.lit(1.0))
    path = folder.child("vocabulary")
    vocab.write.partitionBy("feature").parquet(path)
    vocab = rows.sparkSession.read.schema("value string, idx int, scale double, feature string").parquet(path)
    sizes = {r["feature"]: r["count"] for r in vocab.groupBy("feature").count().collect()}

    # Only the kept columns and one short key or number for each block travel.
    keys = {}
    for i, (kind, c) in enumerate(layout):
        column = F.col(c)
        keys[f"_k{i}"] = (F.unhex(F.md5(column)) if kind == "multihot" else
                          column.cast("string") if kind == "onehot" else column.cast("double"))
    encoded = rows.select(*keep, *[key.alias(name) for name, key in keys.items()])

    blocks, width = [], 0
    for i, (kind, c) in enumerate(layout):
        key = F.col(f"_k{i}")
        if kind == "number":
            block = F.when(key != 0, F.array(F.struct(F.lit(width).alias("slot"), (key / scales.get(c, 1.0)).alias("value"))))
            width += 1
        else:
            slots = vocab.where(F.col("feature") == c).select("value", F.array(F.struct(
                (F.col("idx") + width).alias("slot"), (1 / F.col("scale")).alias("value"))).alias("own"))
            if kind == "multihot":
                slots = folder.write_and_read(_list_slots(rows, c, slots, unseen), f"lists{i}")
            else:
                slots = slots.withColumnRenamed("value", "key")
            encoded = encoded.join(slots.toDF(f"_j{i}", f"_s{i}"), key == F.col(f"_j{i}"), "left")
            block = F.col(f"_s{i}")
            if kind == "onehot" and unseen == UNSEEN_ERROR:
                block = F.when(block.isNull(), _unseen(key, c)).otherwise(block)
            width += sizes.get(c, 0)
        blocks.append(F.coalesce(block.cast(SLOTS), F.array().cast(SLOTS)))
    return encoded.select(*keep, F.concat(*blocks).alias("_slots")).select(
        *keep, F.lit(width).cast("int").alias("width"), F.col("_slots.slot").alias("indices"),
        F.col("_slots.value").alias("values"))


def with_scales(vocab: DataFrame, rows: DataFrame, layout: list[S.Block]) -> tuple[DataFrame, dict[str, float]]:
    """The vocabulary with each slot's population deviation over ``rows``, and those of number columns.

    An indicator's deviation follows from how many rows set it.  Constant slots get 1.
    """
    one_hot, lists, numbers = ([c for k, c in layout if k == kind] for kind in ("onehot", "multihot", "number"))
    n, *deviations = rows.agg(F.count(F.lit(1)), *[F.stddev_pop(F.col(c).cast("double")) for c in numbers]).first()
    values = [pairs(rows, columns).select("feature", "value") for pairs, columns in (
        (value_pairs, one_hot), (lambda df, cs: token_pairs(df, cs, distinct_per_row=True), lists)) if columns]
    seen = values[0] if len(values) == 1 else values[0].unionByName(values[1])
    share = F.coalesce(F.col("count"), F.lit(0)) / max(n, 1)
    deviation = F.sqrt(share * (1 - share))
    scaled = (vocab.join(seen.groupBy("feature", "value").count(), ["feature", "value"], "left")
              .select("feature", "value", "idx", F.when(deviation > 0, deviation).otherwise(1.0).alias("scale")))
    return scaled, {c: d if d and not math.isnan(d) else 1.0 for c, d in zip(numbers, deviations, strict=True)}
