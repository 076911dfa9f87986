"""Allow and block rules for urls, joined by sorting instead of by comparing.

A rule names a host and the start of a path; it fits the host itself and all
its subdomains.  With its labels reversed (``org.example.``) a host is a prefix
of its subdomains, so every rule covers one interval of the sorted keys, and
intervals of prefixes are nested or apart.  One sweep over the sorted keys then
finds all rules around each url: the rule that started last carries the stack
of the rules around it, and those that really begin the url's key apply.

Host and path both are prefixes, so there are two sweeps: one over the paths
gives the rule paths that begin a url's path, one over ``path, reversed host``
gives the closest host among the rules with that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecast.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
END_OF_PATH = "\u0000"


def host_of(url: Column) -> Column:
    """The lower-cased host of a url; empty for NULL or without ``://``."""
    host = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), URL, 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path of a url without query and fragment; empty for NULL or without ``://``."""
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), URL, 2)


def reversed_host(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``: subdomains begin with their parent."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def with_enclosing(keys: DataFrame, key: str) -> DataFrame:
    """Distinct keys, each with ``stack``: the keys that begin it, shortest first, and itself."""
    keys = keys.select(key).distinct()
    prefixes = keys.select(key, F.explode(
        F.expr(f"transform(sequence(0, length({key})), n -> substring({key}, 1, n))")).alias("_part"))
    around = prefixes.join(keys.select(F.col(key).alias("_part")), "_part")
    return around.groupBy(key).agg(F.array_sort(F.collect_list("_part")).alias("stack"))


def sweep(rows: DataFrame, key: str, rules: DataFrame, rule_key: str) -> DataFrame:
    """``rows`` with ``stack``: all rule keys that begin the row's key, shortest first.

    Rows and rules are range-partitioned by key together.  Each partition needs
    to know which rule started last before it; that is one row per partition.
    Equal keys are spread by the row's other columns, so none fills a partition.
    """
    starts = with_enclosing(rules, rule_key).select(
        F.col(rule_key).alias("_key"), F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("_spread"),
        "stack")
    events = rows.withColumns({"_key": F.col(key), "_kind": F.lit(1),
                               "_spread": F.xxhash64(*rows.columns)})
    events = events.unionByName(starts, allowMissingColumns=True)
    events = events.repartitionByRange("_key", "_kind", "_spread")
    # Written once, so that both uses below see the same partition numbers.
    events = cut_lineage(events.withColumn("_range", F.spark_partition_id()))

    last = events.where("_kind = 0").groupBy("_range").agg(F.max_by("stack", "_key").alias("_last"))
    ranges = events.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).join(last, "_range", "left")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("_range", F.last("_last", ignorenulls=True).over(before).alias("_carried"))

    so_far = (Window.partitionBy("_range").orderBy("_key", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One row per partition: small at any size of the input.
    swept = events.join(F.broadcast(carried), "_range").withColumn(
        "stack", F.coalesce(F.last("stack", ignorenulls=True).over(so_far), "_carried"))
    around = F.filter(F.coalesce("stack", F.array().cast("array<string>")),
                      lambda rule: F.startswith(F.col("_key"), rule))
    return swept.where("_kind = 1").select(*rows.columns, around.alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``.  Of all rules that fit, the
    longest (host and path together) decides; of equally long ones the longer
    host, and of contradicting verdicts on one rule the last in text order
    (``block``).  Without a rule, ``rule`` is NULL and the verdict ``default``.
    Repeated rows are judged each; columns of ``pages`` with those four names are
    replaced.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("_verdict"))
    rules = rules.select("path", F.concat("path", F.lit(END_OF_PATH), reversed_host(F.col("host"))).alias("_rule_key"),
                         F.concat("host", "path").alias("_rule"), F.length("host").alias("_host_length"),
                         "_verdict")
    pages = pages.withColumns({"_host": host_of(F.col(url_column)), "_path": path_of(F.col(url_column))})

    addresses = pages.select("_host", "_path").distinct()
    by_path = sweep(addresses, "_path", rules, "path")
    placed = by_path.select("_host", "_path", F.explode("stack").alias("_rule_path"))
    placed = placed.withColumn("_place", F.concat("_rule_path", F.lit(END_OF_PATH), reversed_host(F.col("_host"))))
    closest = sweep(placed, "_place", rules, "_rule_key").select(
        "_host", "_path", F.try_element_at("stack", F.lit(-1)).alias("_rule_key"))
    best = (closest.join(rules.drop("path"), "_rule_key")
            .groupBy("_host", "_path")
            .agg(F.max(F.struct(F.length("_rule"), "_host_length", "_rule", "_verdict")).alias("_best")))

    judged = pages.join(best, ["_host", "_path"], "left")
    return judged.withColumns({
        "host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_best._rule"),
        "verdict": F.coalesce("_best._verdict", F.lit(default))}).drop("_host", "_path", "_best")
