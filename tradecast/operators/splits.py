"""Reproducible splits: weighted hash split, exact holdout, stratified folds, sampling.

Every assignment depends only on row contents and a seed, never on
partitioning or arrival order.

The exact holdout and the stratified folds cut the rows, in seeded hash order,
at exact counts.  No row is moved or ranked for this:

1. rows are counted by the first 16 bits of their hash;
2. only the range that holds the cut is counted again by its next 16 bits, and
   so on, until a bound between two hashes is found;
3. a comparison with the bounds then assigns every row where it is.

Copies of a row have one hash and stay together.  Where a content fills more than
a ``HOT_SHARE``-th of the table, or a cut falls between copies, the copies get
hashes of their own: identical rows are counted and written out again by number.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.functions.hashing import content_key, h32
from tradecast.session import cut_lineage

# Hashes are counted by this many bits at a time.
STEP_BITS = 16

# A content that fills more than this share of the table has its copies spread.
HOT_SHARE = 1000


def weight_split_side(id_col: str = S.ID, salt: str = "11",
                      train_share: float = 0.7, buckets: int = 10000) -> Column:
    """'train' when H32(salt, id) mod ``buckets`` < share × buckets, else 'test'."""
    cut = int(round(train_share * buckets))
    return F.when(h32(salt, id_col) % buckets < cut, F.lit("train")).otherwise(F.lit("test"))


def split_by_weight(df: DataFrame, id_col: str = S.ID, salt: str = "11",
                    train_share: float = 0.7) -> DataFrame:
    """Adds ``side``; rows sharing an id share a side.  Narrow."""
    return df.withColumn("side", weight_split_side(id_col, salt, train_share))


def number_copies(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``_ckey`` (content digest) and ``_copy`` (0-based copy number).

    Identical rows get copy numbers 0..c-1; the multiset of (contents, copy)
    does not depend on partitioning.  Work is spread by (contents, input
    partition), so a hot repeated row never lands in a single task.

    Rows are written once with their partition number.  Were it computed anew in
    each branch below, branches that read other columns could see other
    partitions, and the join would lose rows.
    """
    base = cut_lineage(df.withColumn("_ckey", content_key(cols))
                       .withColumn("_pid", F.spark_partition_id())
                       .withColumn("_mono", F.monotonically_increasing_id()))
    local = base.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_ckey", "_pid").orderBy("_mono")) - 1)
    counts = base.groupBy("_ckey", "_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(
            Window.partitionBy("_ckey").orderBy("_pid")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_cnt")
    return (local.join(offsets, ["_ckey", "_pid"])
            .withColumn("_copy", (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_mono", "_local", "_off"))


def _row_hash(cols: list[str], seed: str) -> Column:
    """Seeded 64-bit hash of a row's contents; NULLs count by their column."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def _with_own_hashes(keyed: DataFrame, contents: list[int], seed: str) -> DataFrame:
    """``keyed`` with a hash for each single copy of the given contents.

    Copies are counted where they lie and numbered across input partitions, so only
    one row for each content and partition is shuffled.
    """
    if not contents:
        return keyed
    columns, repeated = keyed.columns, F.col("_h").isin(contents)
    counts = (keyed.where(repeated).withColumn("_pid", F.spark_partition_id())
              .groupBy(*columns, "_pid").agg(F.count(F.lit(1)).alias("_n")))
    end = F.sum("_n").over(Window.partitionBy(*columns).orderBy("_pid"))
    copies = counts.withColumn("_end", end).select(
        *columns, F.explode(F.sequence(F.col("_end") - F.col("_n"), F.col("_end") - 1)).alias("_copy"))
    return keyed.where(~repeated).unionByName(
        copies.withColumn("_h", F.xxhash64(F.lit(seed), "_copy", *columns)).drop("_copy"))


def _exact_bounds(keys: DataFrame, shares: list[float]) -> tuple[dict, set[int]]:
    """The hash from which on rows lie above each share of their stratum.

    Returns {stratum: bounds} (None: no row lies above) and the contents whose copies
    must be told apart first, because a cut falls between them or they are hot.
    """
    def counted(rows: DataFrame, shift: int) -> dict:
        cells: dict = {}
        for r in rows.groupBy("_s", F.shiftright("_h", shift).alias("cell")).count().collect():
            cells.setdefault(r["_s"], []).append((r["cell"], r["count"]))
        return {s: sorted(found) for s, found in cells.items()}

    first = counted(keys, 64 - STEP_BITS)
    sizes = {s: sum(n for _, n in cells) for s, cells in first.items()}
    many = max(2, math.ceil(sum(sizes.values()) / HOT_SHARE))
    crowded = {cell for cells in first.values() for cell, n in cells if n >= many}
    apart = set()
    if crowded:
        within = keys.where(F.shiftright("_h", 64 - STEP_BITS).isin(list(crowded)))
        apart = {r["_h"] for r in within.groupBy("_h").count().where(F.col("count") >= many).collect()}

    bounds = {s: [None] * len(shares) for s in sizes}
    # Cuts still sought: (stratum, number of the share) -> (rows below, cell that holds the cut).
    sought = {(s, i): (math.ceil(share * n - 1e-9), None) for s, n in sizes.items() for i, share in enumerate(shares)}
    for shift in range(64 - STEP_BITS, -1, -STEP_BITS):
        if shift < 64 - STEP_BITS:
            open_cells = list({cell for _, cell in sought.values()})
            first = counted(keys.where(F.shiftright("_h", shift + STEP_BITS).isin(open_cells)), shift)
        left = {}
        for (s, i), (below, parent) in sought.items():
            for cell, n in first[s]:
                if parent is not None and cell >> STEP_BITS != parent:
                    continue
                if below == 0:
                    bounds[s][i] = cell << shift
                    break
                if below < n:
                    left[s, i] = below, cell
                    break
                below -= n
        sought = left
        if not sought:
            break
    return bounds, apart | {cell for _, cell in sought.values()}


def parts_by_share(df: DataFrame, cols: list[str], shares: list[float], seed: str,
                   strata: str | None = None) -> DataFrame:
    """Adds ``part``: 0 for the first share of the rows in hash order, 1 up to the second, ...

    ``shares`` rise from 0 to 1; of n rows (of a stratum) exactly ceil(share * n) lie below
    a share.
    """
    keyed = df.withColumn("_h", _row_hash(cols, seed))
    stratum = F.col(strata) if strata else F.lit(0)
    while True:
        keys = keyed.select(stratum.alias("_s"), "_h").persist(StorageLevel.MEMORY_AND_DISK)
        bounds, apart = _exact_bounds(keys, shares)
        keys.unpersist()
        if not apart:
            break
        # Written once: encoders on top of this plan would run its branches over and over.
        keyed = cut_lineage(_with_own_hashes(keyed, sorted(apart), seed))
    part = F.lit(0)
    for s, found in bounds.items():
        above = sum((F.when(F.col("_h") >= b, 1).otherwise(0) for b in found if b is not None), F.lit(0))
        part = F.when(stratum.eqNullSafe(F.lit(s)), above).otherwise(part)
    return keyed.withColumn("part", part).drop("_h")


def split_exact(df: DataFrame, cols: list[str], fraction: float = 0.1,
                seed: str = "holdout") -> DataFrame:
    """Adds ``side``: exactly ceil(fraction × n) rows are 'test'."""
    return (parts_by_share(df, cols, [fraction], seed)
            .withColumn("side", F.when(F.col("part") == 0, "test").otherwise("train")).drop("part"))


def stratified_folds(df: DataFrame, cols: list[str], label: str, folds: int = 3,
                     seed: str = "folds") -> DataFrame:
    """Adds ``fold``: per label value, fold sizes differ by at most one."""
    shares = [k / folds for k in range(1, folds)]
    return parts_by_share(df, cols, shares, seed, strata=label).withColumnRenamed("part", "fold")


def sample_rows(df: DataFrame, cols: list[str], fraction: float = 0.01,
                seed: str = "sample") -> DataFrame:
    """Bernoulli sample keyed by (seed, row contents, copy number).

    Each row is kept independently with probability ``fraction``; the same
    seed and data give the same sample whatever the partitioning.
    """
    numbered = number_copies(df, cols)
    u = (F.xxhash64(F.lit(seed), F.col("_ckey"), F.col("_copy"))
         .bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    return numbered.where(u < F.lit(fraction)).select(*cols)
