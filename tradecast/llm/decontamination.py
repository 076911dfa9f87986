"""Finding passages of benchmark items in training documents.

Every batch of documents gets a phrase index of its own (see ``phrase_index``),
in which all windows of all items are searched together.  Words that no item has
cannot be part of a window, and neither can stretches between them that are
shorter than every window; the index leaves both out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.llm.phrase_index import PhraseIndex
from tradecast.llm.text import pieces, words_of

WINDOW = 13

#: Benchmark items that one pass over the documents searches for.
ITEMS_PER_PASS = 20_000

FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class Phrases(NamedTuple):
    """Word numbers, and for each length the windows with the item each comes from."""

    numbers: dict[bytes, int]
    windows: list[tuple[np.ndarray, list[str]]]

    @classmethod
    def of(cls, items: list[tuple[str, str]], window: int = WINDOW) -> Phrases:
        numbers, by_length = {}, {}
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text or "")]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                by_length.setdefault(size, {})[tuple(words[i:i + size]), item] = None
        return cls(numbers, [(np.array([w for w, _ in found]), [item for _, item in found])
                             for _, found in sorted(by_length.items())])


def search(texts: list[str], phrases: Phrases) -> tuple[list[int], list[list[tuple[int, int]]], list[set[str]]]:
    """For each text its number of words, the merged word spans of all windows in it, and the items."""
    get = phrases.numbers.get
    rows = [[get(w, 0) for w in words_of(t)] for t in texts]
    counts = [len(r) for r in rows]
    spans, items = [[] for _ in texts], [set() for _ in texts]
    if not phrases.windows:
        return counts, spans, items
    # A 0 after each text keeps windows from reaching into the next.
    sequence = np.array([n for r in rows for n in (*r, 0)], np.int64)
    breaks = np.flatnonzero(sequence == 0)
    lengths = np.diff(breaks, prepend=-1) - 1
    long = lengths >= phrases.windows[0][0].shape[1]
    kept = np.zeros(len(sequence) + 1, np.int32)
    np.add.at(kept, (breaks - lengths)[long], 1)
    np.add.at(kept, breaks[long] + 1, -1)
    places = np.flatnonzero(np.cumsum(kept[:-1]))
    if not len(places):
        return counts, spans, items
    index = PhraseIndex(sequence[places])
    ends = np.cumsum([n + 1 for n in counts])
    begins = ends - np.array(counts) - 1
    covered = np.zeros(len(sequence) + 1, np.int64)
    for windows, owners in phrases.windows:
        phrase, at = index.find(windows)
        at = places[at]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + windows.shape[1], -1)
        row = np.searchsorted(ends, at, side="right")
        for r, p in np.unique(np.column_stack([row, phrase]), axis=0).tolist():
            items[r].add(owners[p])
    inside = np.concatenate([[0], np.cumsum(covered[:-1]) > 0, [0]]).astype(np.int8)
    edges = np.diff(inside)
    for start, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        r = int(np.searchsorted(ends, start, side="right"))
        spans[r].append((int(start - begins[r]), int(end - begins[r])))
    return counts, spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, in order."""
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                  window: int = WINDOW, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (removable word ranges) and ``items`` found in each text.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one.  NULL and empty texts have no words; items without words find nothing.
    Large benchmarks are searched in several passes, one after the other on the
    same rows.  Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("n_words", "spans", "items")
    block, passes = [], []
    for row in benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")), "text").toLocalIterator():
        block.append(tuple(row))
        if len(block) == items_per_pass:
            passes.append(Phrases.of(block, window))
            block = []
    if block or not passes:
        passes.append(Phrases.of(block, window))
    for phrases in passes:
        docs = _search_pass(docs, phrases, text_column)
    return docs


def _search_pass(docs: DataFrame, phrases: Phrases, text_column: str) -> DataFrame:
    place, names = docs.columns.index(text_column), docs.columns
    earlier = "spans" in names
    width = len(names) - 3 * earlier

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, place):
                counts, spans, items = search([t or "" for t in piece.column(place).to_pylist()], phrases)
                if earlier:
                    for i, (old, known) in enumerate(zip(piece.column(width + 1).to_pylist(),
                                                         piece.column(width + 2).to_pylist(), strict=True)):
                        spans[i] = merged(spans[i] + [(s["start"], s["end"]) for s in old])
                        items[i] |= set(known)
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:width], pa.array(counts, pa.int64()),
                     pa.array([[{"start": s, "end": e} for s, e in x] for x in spans], kind),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    names=[*names[:width], "n_words", "spans", "items"])

    kept = docs.select(*names[:width])
    found = "".join(f", {part}" for part in [FOUND])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + found
    return docs.mapInArrow(run, schema)


def hit_words():
    """How many words of a document the found passages cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated():
    """Whether passages cover at least a twentieth of a document's words."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which benchmark passages cover less than a twentieth; columns stay."""
    found = find_passages(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")), benchmark)
    return found.where(~is_contaminated()).select("row.*")
