"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """For each ``node`` of the links (``a``, ``b``) the smallest node it is connected to, ``root``.

    Each round, every node points to the smallest node among its own pointer and
    those of its neighbours, and then to where that node points.  Only aggregations
    with partial sums and joins are used, so a node with very many links is no
    bottleneck; a chain of n nodes takes about log n rounds.
    """
    both = links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct()
    both = cut_lineage(both)
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = cut_lineage(roots.select("node", F.least("node", "root").alias("root")))
    while True:
        seen = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        # A root learns of the smaller roots next to its members.
        told = (seen.join(roots, "node").groupBy(F.col("root").alias("node")).agg(F.min("near").alias("told")))
        better = (roots.join(seen, "node").join(told, "node", "left")
                  .select("node", F.col("root").alias("old"), F.least("root", "near", "told").alias("root")))
        jumped = (better.join(better.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
                  .select("node", "old", F.coalesce("next", "root").alias("root")))
        jumped = cut_lineage(jumped)
        roots = jumped.select("node", "root")
        if jumped.where("old != root").isEmpty():
            return roots
