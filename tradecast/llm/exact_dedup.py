"""Exact deduplication that no large group of copies can slow down.

Texts are equal when they are identical after each run of white space became
one space.  Copies meet in three steps: inside each input partition, then
inside salted digest groups, then among the winners of the salts.  Every step
groups by the digest and the full text, so two texts that only share a digest
never merge, and a text that fills a third of the table reaches the last step
as one row for each salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Salts among which the input partitions' winners are dealt.
SALTS = 16


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 digest=sha256) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Returns the id column, ``digest`` (of the normalised text), ``keep_id`` (the
    smallest id in the group), ``group_size`` and ``kept``.  A NULL text equals
    an empty one.  Rows without an id count in their group's size and are kept
    only where no row of the group has one (``keep_id`` is then NULL).  Rows that
    repeat both id and text count each, and all of them are marked alike.
    """
    text = normalised(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("_id"), text.alias("_text"))
    rows = rows.withColumn("digest", digest(F.col("_text")))

    salted = (rows.withColumn("_salt", F.spark_partition_id() % SALTS)
              .groupBy("digest", "_salt", "_text")
              .agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_rows")))
    contents = (salted.groupBy("digest", "_text")
                .agg(F.min("_id").alias("keep_id"), F.sum("_rows").alias("group_size")))
    groups = cut_lineage(contents.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("_contents")))

    light = rows.select("_id", "digest")
    clashes = groups.where("_contents > 1").select("digest")
    found = light.join(groups.where("_contents = 1").drop("_contents"), "digest")
    if not clashes.isEmpty():
        # Different texts with one digest: only these rows are told apart by their text.
        clashing = rows.join(clashes, "digest", "left_semi")
        own = clashing.groupBy("digest", "_text").agg(
            F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.unionByName(clashing.join(own, ["digest", "_text"]).drop("_text"))
    return found.select(F.col("_id").alias(id_column), "digest", "keep_id", "group_size",
                        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts the smallest id stays.

    Columns stay as they are.  Of rows that repeat both id and text one stays.
    """
    # Joining and deduplicating on the same plain columns moves the texts once.
    keys = ["_id", "_no_id", "_digest"]
    own = {"_id": F.col(id_column).cast("string"), "_no_id": F.col(id_column).isNull()}
    winners = (exact_groups(docs, id_column, text_column).where("kept")
               .select(*[c.alias(name) for name, c in own.items()], F.col("digest").alias("_digest"))
               .fillna({"_id": ""}).distinct())
    named = docs.withColumns(own | {"_digest": sha256(normalised(F.col(text_column)))}).fillna({"_id": ""})
    return named.join(winners, keys, "left_semi").dropDuplicates(keys).drop(*keys)
