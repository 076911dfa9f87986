"""Dropping lines that many documents repeat, with levelled sorted runs of line hashes.

A run is a table of lines, each with the document that keeps it, in buckets by the
line's hash and sorted inside them.  Documents come in batches, newest first.  A batch
is merged against all runs; the lines that none of them holds are new, belong to the
batch's newest document that has them, and become a run of their own.  Whenever a level
has collected ``FAN_OUT`` runs, they are merged into one run of the next level, so a
batch never meets more than a few.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast.plans.outputs import RunFolder

WHITE_SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Runs of a level that are merged into one of the next.
FAN_OUT = 4

#: Batches in which a stored table is taken.
BATCHES = 8

#: Repeated lines for each bucket of a run.
LINES_PER_BUCKET = 500_000

#: So many of the most frequent lines are dealt among ``SALTS`` tasks each.
HOT_LINES, SALTS = 10_000, 64


def _md5(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


class LineRuns:
    """The lines that documents hold so far, as levels of sorted runs."""

    def __init__(self, spark: SparkSession, buckets: int, fan_out: int = FAN_OUT):
        self.spark, self.buckets, self.fan_out = spark, buckets, fan_out
        self.folder = RunFolder(spark, "line_runs")
        self.levels: list[list[str]] = []

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, claims: DataFrame) -> None:
        """Store the ``claims`` (line, holder; one for each line) on lines that no run has yet."""
        new = claims.repartition(self.buckets, "line")
        for run in self.runs():
            new = new.join(run.hint("merge"), "line", "left_anti")
        self._store(new, 0)

    def holders(self) -> DataFrame:
        """Every line with the document that keeps it."""
        first, *others = self.runs()
        for run in others:
            first = first.unionByName(run)
        return first

    def _store(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", self.folder.child(name)).saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fan_out:
            full = [self.spark.table(name) for name in self.levels[level]]
            merged = full[0]
            for run in full[1:]:
                merged = merged.unionByName(run)
            self._store(merged.repartition(self.buckets, "line"), level + 1)
            self._forget(level)

    def _forget(self, level: int) -> None:
        for name in self.levels[level]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels[level] = []

    def close(self) -> None:
        """Take the runs' names out of the catalog."""
        for level in range(len(self.levels)):
            self._forget(level)


def _long_lines(texts: DataFrame, least_length: int) -> DataFrame:
    """(row, id, position, line) of every line whose key is long enough; ``line`` is the key's digest."""
    lines = texts.select("row", "id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    key = F.btrim("line", F.lit(WHITE_SPACE))
    return (lines.select("row", "id", "position", key.alias("key")).where(F.length("key") >= least_length)
            .select("row", "id", "position", _md5(F.translate("key", UPPER, LOWER)).alias("line")))


def _only_frequent(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """The rows of ``lines`` that are in ``frequent``; the hottest lines are split among tasks."""
    hot = F.broadcast(frequent.orderBy(F.desc("documents"), "line").limit(HOT_LINES)
                      .select("line", F.lit(True).alias("hot")))
    dealt = lines.join(hot, "line", "left").withColumn(
        "salt", F.when(F.col("hot"), F.pmod(F.hash("row"), F.lit(SALTS))).otherwise(0))
    copies = frequent.join(hot, "line", "left").select("line", F.explode(
        F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))).alias("salt"))
    return dealt.join(copies, ["line", "salt"], "left_semi").select("row", "id", "position", "line")


def _in_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """The lines by document id, greatest first; lines without id come with the last."""
    cuts = lines.agg(F.percentile_approx("id", [1 - k / batches for k in range(1, batches)])).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    above, parts = F.lit(True), []
    for cut in cuts:
        parts.append(lines.where(above & (F.col("id") > cut)))
        above = F.col("id") <= cut
    return [*parts, lines.where(above | F.col("id").isNull())]


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_length: int = 40, least_documents: int = 5, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that newer documents repeat.

    Lines are equal when they are so without white space at both ends and with A-Z in
    lower case.  Those of at least ``least_length`` characters that are found in at least
    ``least_documents`` documents stay only in the document with the greatest id.

    Returns the id, ``text`` (the lines that stay), ``n_lines`` (before) and ``n_dropped``.
    A NULL or empty text has one empty line.  Ids are numbers; rows that repeat an id are
    one document, of which each row keeps its lines.  A row without id isn't counted as a
    document and counts as older than all others.
    """
    spark = docs.sparkSession
    folder = RunFolder(spark, "line_dedup")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Positions are valid for one text: rows that repeat an id are told apart by it.
    row = _md5(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.lit(":"), text))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), row.alias("row"))

    lines = folder.write_and_read(_long_lines(texts, least_length), "lines")
    frequent = folder.write_and_read(
        lines.groupBy("line").agg(F.countDistinct("id").alias("documents"))
        .where(F.col("documents") >= least_documents), "frequent")
    repeated = folder.write_and_read(_only_frequent(lines, frequent), "repeated")

    runs = LineRuns(spark, max(1, math.ceil(repeated.count() / LINES_PER_BUCKET)))
    try:
        for batch in _in_batches(repeated, batches):
            runs.add(batch.groupBy("line").agg(F.max("id").alias("holder")))
        kept = runs.holders().select("line", F.col("holder").alias("id"))
        dropped = folder.write_and_read(
            repeated.join(kept, ["line", "id"], "left_anti")
            .groupBy("row").agg(F.collect_set("position").alias("dropped")), "dropped")
    finally:
        runs.close()

    split = F.split("text", "\n", -1)
    n_lines = F.size(split)
    # Lines and positions are bound once, not for every line that stays.
    bound = F.array(F.struct(split.alias("lines"), F.array_except(
        F.sequence(F.lit(0), n_lines - 1), F.col("dropped")).alias("stay")))
    left = F.transform(bound, lambda b: F.array_join(
        F.transform(b["stay"], lambda position: F.get(b["lines"], position)), "\n"))
    return texts.join(dropped, "row", "left").select(
        F.col("id").alias(id_column), F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left[0]).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))
