"""Looking up facts about words where the words are, without moving the texts.

Every batch of documents is a chunk: its texts become arrays of word numbers, and
the distinct words behind the numbers form the chunk's question.  Questions are
dealt out in buckets by word, each word is answered once for all chunks that have
it, and the answers return to the chunk that asked.  A word that fills a third of
all texts is still one entry for each chunk, so no bucket is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets for each shuffle partition; more than one evens out their sizes.
BUCKETS_PER_PARTITION = 4


def bucket_count(docs: DataFrame) -> int:
    """How many buckets the questions are dealt into: grows with the shuffle partitions."""
    return BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_place(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_part``, the input partition.  With a running number it names a chunk.

    Both reads of a stored table and repeated tasks see the same partitions.
    """
    return docs.withColumn("_part", F.spark_partition_id())


@cache
def compressor() -> zstandard.ZstdCompressor:
    """One compressor for each Python process; making one costs more than using it."""
    return zstandard.ZstdCompressor(level=1)


@cache
def decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


def packed(values: np.ndarray, width: int = 4) -> bytes:
    """An array of numbers of up to ``width`` bytes (4 or 8), its bytes by significance, compressed.

    Four bytes are enough for whatever one chunk holds; sums over all chunks take eight.
    """
    planes = np.ascontiguousarray(values, f"<u{width}").view(np.uint8).reshape(-1, width).T
    return compressor().compress(planes.tobytes())


def unpacked(data: bytes, width: int = 4) -> np.ndarray:
    """The numbers of ``packed`` with the same ``width`` as int64."""
    planes = np.frombuffer(decompressor().decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").reshape(-1).astype(np.int64)


def gathered(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Rows with equal ``key`` next to each other in one partition, in the given order."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of equal ``key`` in gathered rows."""
    held, current = [], None
    for batch in batches:
        runs = pc.run_end_encode(batch.column(key))
        start = 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            if held and value != current:
                yield pa.Table.from_batches(held)
                held = []
            current = value
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield pa.Table.from_batches(held)
