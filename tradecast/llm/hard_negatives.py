"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

Anchors are taken in blocks of a fixed size, and every block meets the whole table
where the table lies, in two scans.  The first finds each anchor's positives.  The
second looks at the score windows below them and keeps, in each task, only the rows
that can be among a window's best.  What is left is packed into keys that sort by
anchor, falling score and id; one shuffle puts them in this order, and an iterator
reads each anchor's rows as they come: a positive opens a window, and the rows after
it fill the open windows.  No task holds an anchor's rows together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.llm.vectors import as_matrix, comparable_vectors
from tradecast.plans.outputs import RunFolder
from tradecast.session import cut_lineage

#: Entries are compared as floor(SCALE * x).
SCALE = 256

#: Bytes of anchor vectors that are sent to all tasks at once, and of scores that a task holds.
BLOCK_BYTES, TILE_BYTES = 16 << 20, 16 << 20

#: A key's bytes sort by anchor, falling score, positives before negatives, and id.
KEY = np.dtype([("anchor", ">u4"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
SIGN = np.uint64(1 << 63)

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score long, negative_score long")


class Anchors(NamedTuple):
    """A block of anchors; ``positives`` holds the scores of each one's positives, NaN where it has fewer."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray


class Best:
    """The best ``count`` rows found so far for each anchor: highest score, then smallest id."""

    def __init__(self, anchors: int, count: int):
        self.score = np.full((anchors, count), -np.inf)
        self.id = np.zeros((anchors, count), np.int64)
        self.row = np.zeros((anchors, count), np.int64)

    def add(self, part: slice, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take the best of ``scores`` (anchors x rows by rising id, -inf for rows that don't count)."""
        found, lines = [self.score[part]], np.arange(len(scores))
        at = np.empty_like(self.id[part])
        for k in range(at.shape[1]):
            at[:, k] = scores.argmax(axis=1)  # the first of equal scores has the smallest id
            found.append(scores[lines, at[:, k]][:, None])
            scores[lines, at[:, k]] = -np.inf
        score = np.hstack(found)
        id, row = np.hstack([self.id[part], ids[at]]), np.hstack([self.row[part], rows[at]])
        order = np.lexsort((id, -score))[:, :at.shape[1]]
        for mine, all_found in ((self.score, score), (self.id, id), (self.row, row)):
            mine[part] = np.take_along_axis(all_found, order, axis=1)


def as_integers(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers, limited so that every score is exact in double precision."""
    most = math.isqrt((1 << 53) // vectors.shape[1])
    return np.clip(np.floor(vectors * SCALE), -most, most)


def pack(anchor, score, negative, id) -> np.ndarray:
    keys = np.empty(len(anchor), KEY)
    keys["anchor"], keys["negative"] = anchor, negative
    keys["score"] = ~(np.asarray(score, np.int64).astype(np.uint64) ^ SIGN)
    keys["id"] = np.asarray(id, np.int64).astype(np.uint64) ^ SIGN
    return keys


def unpack(key: bytes) -> tuple[int, int, bool, int]:
    """(anchor, score, negative, id) of a key."""
    return (int.from_bytes(key[:4]), (1 << 63) - 1 - int.from_bytes(key[4:12]), key[12] == 1,
            int.from_bytes(key[13:]) - (1 << 63))


def positives_of(anchors: Anchors, part: slice, scores: np.ndarray, ids: np.ndarray,
                 labels: np.ndarray) -> Iterator[np.ndarray]:
    """The scores of the other rows of each anchor's label."""
    yield np.where((anchors.labels[part, None] == labels) & (anchors.ids[part, None] != ids), scores, -np.inf)


def negatives_within(lowest: int, highest: int) -> Callable[..., Iterator[np.ndarray]]:
    """For each positive, the scores of other labels that lie in its window."""

    def windows(anchors, part, scores, ids, labels):
        scores = np.where(anchors.labels[part, None] != labels, scores, -np.inf)
        for positive in anchors.positives[part].T[:, :, None]:
            inside = (lowest * positive <= 100 * scores) & (100 * scores <= highest * positive)
            yield np.where(inside, scores, -np.inf)

    return windows


def _candidates(vectors: DataFrame, anchors, choose: Callable[..., Iterator[np.ndarray]], windows: int,
                count: int, negative: bool) -> RDD:
    """The keys of each task's best ``count`` rows for every anchor and window."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = anchors.value, 0
        best = [Best(len(block.ids), count) for _ in range(windows)]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, labels = ids[order], batch.column(1).to_numpy()[order]
            rows = as_integers(as_matrix(batch.column(2)))[order].T
            step = max(1, TILE_BYTES // (8 * len(ids)))
            for start in range(0, len(block.ids), step):
                part = slice(start, start + step)
                scores = block.vectors[part] @ rows
                for into, chosen in zip(best, choose(block, part, scores, ids, labels), strict=True):
                    into.add(part, chosen, ids, order + seen)
            seen += len(ids)
        score, id, row = (np.hstack([getattr(b, name) for b in best]) for name in ("score", "id", "row"))
        anchor, at = np.nonzero(score > -np.inf)
        # A row that lies in several windows of an anchor travels once.
        _, first = np.unique(np.column_stack([anchor, row[anchor, at]]), axis=0, return_index=True)
        anchor, at = anchor[first], at[first]
        keys = pack(anchor, score[anchor, at], negative, id[anchor, at])
        yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in keys], pa.binary())], names=["key"])

    return vectors.mapInArrow(search, "key binary").rdd.map(lambda row: (bytes(row[0]), None))


def _in_order(keys: RDD, partitions: int) -> RDD:
    """Keys by anchor, falling score and id; an anchor's keys come one after the other."""
    return keys.repartitionAndSortWithinPartitions(
        partitions, lambda key: int.from_bytes(key[:4])).keys()


def first_positives(keys: Iterator[bytes], count: int) -> Iterator[bytes]:
    """The first ``count`` keys of every anchor."""
    for _, own in groupby(keys, lambda key: key[:4]):
        yield from (key for _, key in zip(range(count), own))


def fill_windows(keys: Iterator[bytes], ids: np.ndarray, count: int, lowest: int,
                 highest: int) -> Iterator[tuple]:
    """Stream over keys in order: positives open windows, negatives fill those that they lie in."""
    anchor, windows = None, []
    for key in keys:
        number, score, negative, id = unpack(key)
        if number != anchor:
            anchor, windows = number, []
        if not negative:
            windows.append([id, score, 0])
            continue
        for window in windows:
            positive, best, filled = window
            if filled < count and lowest * best <= 100 * score <= highest * best:
                window[2] = filled + 1
                yield int(ids[anchor]), positive, filled + 1, id, best, score


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label", positives: int = 5,
                        negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """For every anchor and positive the best rows of other labels in the positive's window.

    A score is the inner product of two vectors of whole numbers.  An anchor's positives
    are its ``positives`` best rows of the same label; a negative's score lies between
    ``lowest`` and ``highest`` percent of the positive's.  Equal scores go by id.

    Ids are whole numbers.  Rows without id, label or complete vector take no part, nor
    do vectors of an uncommon length.  Rows that repeat an id count each, but never for an
    anchor of the same id.  Without anchors the result is empty.
    """
    spark, folder = rows.sparkSession, RunFolder(rows.sparkSession, "hard_negatives")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id, label = F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label")
    vectors, width = comparable_vectors(rows.where(id.isNotNull() & label.isNotNull()), vector_column, id, label,
                                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    # Numbered once in a written table, so that every anchor falls into one block.
    numbered = cut_lineage(vectors.where("is_anchor").drop("is_anchor")
                           .withColumn("number", F.monotonically_increasing_id()))
    blocks = math.ceil(numbered.count() * width * 8 / BLOCK_BYTES)
    vectors = vectors.drop("is_anchor")

    for number in range(blocks):
        block = numbered.where(F.col("number") % blocks == number).toArrow().combine_chunks()
        ids = block["id"].to_numpy()
        anchors = Anchors(ids, block["label"].to_numpy(), as_integers(as_matrix(block["vector"].combine_chunks())),
                          np.full((len(ids), positives), np.nan))
        sent = spark.sparkContext.broadcast(anchors)
        found = (_in_order(_candidates(vectors, sent, positives_of, 1, positives, False), partitions)
                 .mapPartitions(lambda keys: first_positives(keys, positives)).collect())
        sent.unpersist()

        taken = np.zeros(len(ids), int)
        for key in found:  # a few keys for each anchor of the block
            anchor, score, _, _ = unpack(key)
            anchors.positives[anchor, taken[anchor]] = score
            taken[anchor] += 1
        sent = spark.sparkContext.broadcast(anchors)
        opened = spark.sparkContext.parallelize([(key, None) for key in found])
        near = _candidates(vectors, sent, negatives_within(lowest, highest), positives, negatives, True)
        mined = _in_order(near.union(opened), partitions).mapPartitions(
            lambda keys: fill_windows(keys, sent.value.ids, negatives, lowest, highest))
        folder.write(spark.createDataFrame(mined, RESULT, verifySchema=False), f"block={number}")
        sent.unpersist()
    if not blocks:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(*[folder.child(f"block={number}") for number in range(blocks)])
