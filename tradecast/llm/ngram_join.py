"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian pruning.

1. A document is the set of its five-word shingles.  Documents with equal sets are
   copies; from here on one of them stands for all.
2. Each set gets MinHash values.  Sets that agree in a whole band of them meet.  The
   smallest of a band is compared to the others, and those that may reach ``LOOSE``
   are linked to it.  Those less alike than ``CLOSE`` are compared with one another
   as well.  The links form clusters that hold every pair that can be similar: of two
   similar sets either both are linked to the smallest, or both are unlike it and meet
   in the second comparison.
3. Inside a cluster all pairs are compared, in blocks that several tasks share.
   The MinHash values are read a few at a time, and a pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below ``TOLERANCE``.
   The exact similarity of the rest is computed from their shingles.
4. Links are counted where they are found, and each block returns only one link for
   each document, to the smallest one it is connected to; so a large group of near
   copies never leaves a task as all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.llm.chunks import gathered, groups
from tradecast.llm.components import connected_components
from tradecast.llm.text import pieces, words_of
from tradecast.session import cut_lineage

SHINGLE = 5
THRESHOLD = 0.8

#: Bands of MinHash values: a pair at the threshold misses all of them once in 10,000 times.
BANDS, ROWS = 30, 6
HASHES = BANDS * ROWS

#: Values that are read before each decision.
STEP = 20
#: Pairs less likely than this to reach the threshold are dropped.
TOLERANCE = 1e-6
#: Sets that may be this similar to the smallest of their band are linked to it.
LOOSE = 0.4
#: With a set this similar to the smallest, all sets similar to it may reach ``LOOSE``.
CLOSE = 0.6

#: Documents of a group that one task compares with as many others.
BLOCK = 512

#: Shingles that are hashed at once.
AT_ONCE = 1 << 15

MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles_of(text: str, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; a shorter text is one n-gram."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    known: dict[bytes, int] = {}
    number = np.array([known.setdefault(w, len(known)) for w in words])
    keys = np.array([_hash(w) for w in known], np.uint64)[number]
    size = min(size, len(words))
    found = keys[:len(keys) - size + 1].copy()
    for i in range(1, size):
        found = (found ^ (found >> np.uint64(31))) * MIX + keys[i:len(keys) - size + 1 + i]
    return np.unique(found ^ (found >> np.uint64(32)))


def _hash(word: bytes) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(word)


_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``HASHES`` MinHash values for each set; all ones for an empty set."""
    out = np.full((len(sets), HASHES), 0xFFFFFFFF, np.uint32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    start = 0
    while start < len(filled):
        # As many sets at once as fit a processor's cache.
        stop, size = start, 0
        while stop < len(filled) and (stop == start or size + len(sets[filled[stop]]) <= AT_ONCE):
            size += len(sets[filled[stop]])
            stop += 1
        rows = filled[start:stop]
        both = np.concatenate([sets[i] for i in rows])
        first = np.cumsum([0] + [len(sets[i]) for i in rows[:-1]])
        low = (both & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        high = (both >> np.uint64(32)).astype(np.uint32)
        for i, factor in enumerate(_FACTORS):
            mixed = (low * factor) ^ high if i % 2 else (high * factor) ^ low
            out[rows, i] = np.minimum.reduceat(mixed, first) * np.uint32(0x85EBCA6B)
        start = stop
    return out


def least_agreements(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each ``STEP`` values, how many must agree for a pair to stay.

    With a uniform prior the similarity has a Beta(agreements + 1, differences + 1)
    posterior, whose upper tail is a binomial sum.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        tail, agree = 0.0, 0
        while True:
            tail += math.comb(n + 1, agree) * threshold ** agree * (1 - threshold) ** (n + 1 - agree)
            if tail >= tolerance:
                break
            agree += 1
        out.append(agree)
    return out


def may_reach(a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs of rows of MinHash values are not dropped."""
    left, agree = np.arange(len(a)), np.zeros(len(a), np.int32)
    for i, needed in enumerate(least):
        cut = slice(i * STEP, (i + 1) * STEP)
        agree = agree + (a[left, cut] == b[left, cut]).sum(axis=1)
        left, agree = left[agree >= needed], agree[agree >= needed]
    return left


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _sketch(docs: DataFrame) -> DataFrame:
    """``node``, a digest of the shingle set (``copy_key``) and the MinHash values (``hashes``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        for batch in batches:
            for piece in pieces(batch):
                sets = [shingles_of(t or "") for t in piece.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                     pa.array([h.tobytes() for h in min_hashes(sets)])], names=["node", "copy_key", "hashes"])

    return docs.mapInArrow(run, "node long, copy_key binary, hashes binary")


def _clusters(sketches: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every cluster of two or more sets that may be similar."""
    least = least_agreements(LOOSE)

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(3).integers(1, 1 << 62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            values = _signatures(batch.column(1)).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = (values * weights).sum(axis=2, dtype=np.uint64) * MIX + np.arange(BANDS, dtype=np.uint64)
            node = np.repeat(batch.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(keys.reshape(-1).view(np.int64))], names=["node", "band"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _signatures(batch.column(2)), _signatures(batch.column(3))
            near = np.zeros(batch.num_rows, bool)
            near[may_reach(a, b, least)] = True
            close = (a == b).sum(axis=1) >= CLOSE * HASHES
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near), pa.array(close)],
                                             names=["a", "b", "near", "close"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            node, hashes, split = block.column("node").to_numpy(), _signatures(block.column("hashes")), _split(block)
            near = np.arange(len(node))
            for i in range(split or len(node)):
                others = _unconnected(near, i, np.arange(split or i + 1, len(node)))
                _connect(near, node, i, others[may_reach(np.broadcast_to(hashes[i], (len(others), HASHES)), hashes[others], least)])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[near])], names=["a", "b"])

    hashes = sketches.select("node", "hashes")
    members = hashes.mapInArrow(bands, "node long, band long")
    first = members.groupBy("band").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = cut_lineage(members.join(first, "band").where("node != a").select("band", "a", F.col("node").alias("b")))
    judged = cut_lineage(
        met.select("a", "b").distinct()
        .join(hashes.select(F.col("node").alias("a"), F.col("hashes").alias("ha")), "a")
        .join(hashes.select(F.col("node").alias("b"), F.col("hashes").alias("hb")), "b")
        .select("a", "b", "ha", "hb").mapInArrow(judge, "a long, b long, near boolean, close boolean"))
    others = met.join(judged.where("not close"), ["a", "b"]).select("band", F.col("b").alias("node"))
    shared = others.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    rest = _in_blocks(others.join(shared, "band").join(hashes, "node"), "band", "hashes")
    return connected_components(judged.where("near").select("a", "b").union(
        rest.mapInArrow(compare, "a long, b long").where("a != b")))


def _in_blocks(rows: DataFrame, group: str, *columns: str) -> DataFrame:
    """Deal groups of any size into blocks in which each two of their rows meet once.

    A group is cut into parts of about ``BLOCK`` rows.  Every part has a block of its
    own (``own``), and one with each other part, whose rows follow those of the first.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    placed = rows.join(sizes, group).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    spread = placed.withColumn("pair", F.explode(pairs)).select(
        F.concat_ws("-", group, "pair.low", "pair.high").alias("block"),
        (F.col("pair.low") == F.col("pair.high")).alias("own"), "part", "node", *columns)
    return gathered(spread, "block", "part", "node")


def _split(block: pa.Table) -> int:
    """Where the second part of a block begins; 0 if it has only one."""
    part = block.column("part").to_numpy()
    return 0 if block.column("own")[0].as_py() else int((part == part[0]).sum())


def _links(texts: DataFrame, counted: bool) -> DataFrame:
    """Compare the pairs in each cluster (``cluster``, ``node``, ``copies``, ``text``).

    Returns rows of ``node``, ``links`` (similar documents found, copies counted)
    and ``near``, the smallest document that the block connects it to.  Unless links
    are ``counted``, pairs that others connect already are left out: a group of near
    copies then takes about one comparison for each member instead of one for each pair.
    """
    least = least_agreements(THRESHOLD)
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            node = block.column("node").to_numpy()
            copies = block.column("copies").to_numpy()
            sets = [shingles_of(t or "") for t in block.column("text").to_pylist()]
            hashes = min_hashes(sets)
            split = _split(block)
            sizes = np.array([len(s) for s in sets])
            every, number = np.unique(np.concatenate(sets), return_inverse=True)
            sets = np.split(number, np.cumsum(sizes)[:-1])
            mine = np.zeros(len(every), bool)
            found, near = np.zeros(len(node), np.int64), np.arange(len(node))
            for i in range(split or len(node)):
                others = np.arange(split or i + 1, len(node))
                if not counted:
                    others = _unconnected(near, i, others)
                others = others[may_reach(np.broadcast_to(hashes[i], (len(others), HASHES)), hashes[others], least)]
                mine[sets[i]] = True
                both = np.array([np.count_nonzero(mine[sets[j]]) for j in others.tolist()], np.int64)
                mine[sets[i]] = False
                similar = others[both >= THRESHOLD * (sizes[i] + sizes[others] - both) - 1e-9]
                found[i] += copies[similar].sum()
                found[similar] += copies[i]
                _connect(near, node, i, similar)
            kept = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[kept]), pa.array(found[kept]), pa.array(node[near[kept]].astype(np.int64))],
                names=["node", "links", "near"])

    return _in_blocks(texts, "cluster", "copies", "text").mapInArrow(compare, "node long, links long, near long")


def _unconnected(near: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Those of the others that nothing connects to document ``i`` yet."""
    return others[near[others] != near[i]]


def _connect(near: np.ndarray, node: np.ndarray, i: int, others: np.ndarray) -> None:
    """Connect a document to others; ``near`` points to the smallest of all that are connected."""
    roots = np.unique(near[np.append(others, i)])
    if len(roots) > 1:
        near[np.isin(near, roots)] = roots[np.argmin(node[roots])]


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    counted: bool = True) -> DataFrame:
    """One row per document with its class of near duplicates.

    Returns the id column, ``class_id`` (the smallest id among all documents that it
    is linked to, directly or through others), ``class_size`` (its documents), and
    ``links``: how many other documents have a similarity of at least ``THRESHOLD``.
    Ids are whole numbers.  Texts without words are copies of each other.  Rows
    without an id are left out; rows that repeat an id and a text count once, and an
    id with several texts joins their classes.  Without ``counted`` only the classes are
    complete, not the ``links``; large classes are then found much faster.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("node"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    sketches = cut_lineage(_sketch(rows))
    members = sketches.select("node", "copy_key").distinct()
    copies = cut_lineage(members.groupBy("copy_key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("copies")))
    stands = copies.select(F.col("first").alias("node"), "copy_key", "copies")
    clusters = _clusters(sketches.dropDuplicates(["node", "copy_key"]).join(stands, ["node", "copy_key"]).select("node", "hashes"))

    texts = (rows.join(clusters, "node").join(copies.groupBy(F.col("first").alias("node")).agg(F.max("copies").alias("copies")), "node")
             .select(F.col("root").alias("cluster"), "node", "copies", "text"))
    found = cut_lineage(_links(texts, counted))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node", "left")

    known = (members.join(copies, "copy_key")
             .join(linked.select(F.col("node").alias("first"), "links", "root"), "first", "left")
             .groupBy("node").agg(F.min(F.coalesce("root", "first")).alias("class_id"),
                                  F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    known = cut_lineage(known)
    sizes = known.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return known.join(sizes, "class_id").select(F.col("node").cast(docs.schema[id_column].dataType).alias(id_column),
                                                "class_id", "class_size", "links")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one of each class: the one with the smallest id; columns stay.

    Rows without an id stay.
    """
    others = near_duplicates(docs, id_column, text_column, counted=False).where(F.col(id_column) != F.col("class_id")).select(id_column)
    return docs.join(others, id_column, "left_anti").select(docs.columns)
