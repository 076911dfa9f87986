"""Encoding texts with a word-wise byte-pair tokenizer, and decoding them.

Such a tokenizer first splits a text into words and encodes each on its own, so
each distinct word is encoded once and its ids are put back at all its positions
(see ``chunks`` for how words and positions meet).
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradecast.llm.chunks import (bucket_count, compressor, decompressor, gathered, groups, packed, unpacked,
                                   with_place)
from tradecast.llm.text import pieces

#: Unicode white space as the tokenizer's patterns mean it.
SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Words that a tokenizer encodes in one call.
WORDS_AT_ONCE = 4096

#: Bytes of text in a chunk.  A task keeps the ids and names of all words of its chunk
#: as Python objects, some ten times the size of the text.
CHUNK_BYTES = 2 << 20


class Splitter:
    """Splits texts into the words that the tokenizer encodes on their own."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self.normalizer = plain_tokenizer(definition).normalizer
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", SPACE)
        self.words = regex.compile(pattern).findall
        marks = [t["content"] for t in parts["added_tokens"]]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    def _normal(self, text: str) -> str:
        if "Σ" in text or "İ" in text:  # Python lower-cases these two by context
            return self.normalizer.normalize_str(text)
        return (text if text.isascii() else unicodedata.normalize("NFC", text)).lower()

    def split(self, text: str) -> list[str]:
        if self.marks is None or "<|" not in text:
            return self.words(self._normal(text))
        # Every second part is a special token, which stays as it is.
        return [w for i, part in enumerate(self.marks.split(text))
                for w in ([part] if i % 2 else self.words(self._normal(part)))]


def plain_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_of_words(tokenizer: Tokenizer, words: list[str]) -> dict[str, list[int]]:
    """The ids of each distinct word.

    The tokenizer's full answers take over a kilobyte for each word, so it gets
    ``WORDS_AT_ONCE`` and only their ids are kept.
    """
    once, ids = list(dict.fromkeys(words)), {}
    for start in range(0, len(once), WORDS_AT_ONCE):
        part = once[start:start + WORDS_AT_ONCE]
        ids.update((w, e.ids) for w, e in zip(part, tokenizer.encode_batch(part, add_special_tokens=False), strict=True))
    return ids


def encode_and_decode(docs: DataFrame, definition: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` and ``decoded``.

    ``definition`` is the tokenizer's JSON text.  ``ids`` are little-endian
    unsigned 32-bit numbers, ``decoded`` is the text that they stand for.  NULL
    and empty texts give no ids.  ``docs`` should be a stored table: it is read
    twice and must give the same batches both times; a difference ends the run.
    """
    n_buckets = bucket_count(docs)
    kind = docs.schema[id_column].dataType.simpleString()

    def split(questions: bool):
        """Cut chunks and return either their questions or their texts as word numbers."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            splitter, n = Splitter(definition), 0
            for batch in batches:
                for piece in pieces(batch, most=CHUNK_BYTES):
                    numbers: dict[str, int] = {}
                    texts = [[numbers.setdefault(w, len(numbers)) for w in splitter.split(t or "")]
                             for t in piece.column(1).to_pylist()]
                    bucket = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) % n_buckets for w in numbers], np.int64)
                    name, n = f"{piece.column(2)[0]}-{n}", n + 1
                    if questions:
                        order = np.argsort(bucket, kind="stable")
                        used, first = np.unique(bucket[order], return_index=True)
                        words = np.array(list(numbers), object)[order]
                        asked = [compressor().compress("\n".join(w.tolist()).encode("utf-8", "surrogatepass"))
                                 for w in np.split(words, first[1:])] if len(order) else []
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(asked, pa.binary())],
                            names=["chunk", "bucket", "words"])
                    else:
                        # The words' buckets give the order in which the answers come back.
                        data = [packed(bucket), *(packed(np.array(t, np.int64)) for t in texts)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(data)), pa.array([n_buckets] + [n_buckets + 1] * len(texts), pa.int32()),
                             pa.concat_arrays([pa.nulls(1, piece.column(0).type), piece.column(0)]),
                             pa.array(data, pa.binary())], names=["chunk", "bucket", "id", "data"])

        return run

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every core has a task already; the tokenizer's own threads would each hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = plain_tokenizer(definition)
        for group in groups(batches, "bucket"):
            asked = [decompressor().decompress(w).decode("utf-8", "surrogatepass").split("\n")
                     for w in group.column("words").to_pylist()]
            ids = ids_of_words(tokenizer, [w for words in asked for w in words])
            yield pa.RecordBatch.from_arrays(
                [group.column("chunk").combine_chunks(), group.column("bucket").combine_chunks(),
                 pa.array([packed(np.array([len(ids[w]) for w in words])) for words in asked], pa.binary()),
                 pa.array([packed(np.array([i for w in words for i in ids[w]], np.int64)) for words in asked], pa.binary())],
                names=["chunk", "bucket", "counts", "data"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = plain_tokenizer(definition)
        piece_of = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
        del tokenizer
        for chunk in groups(batches, "chunk"):
            part = chunk.column("bucket")
            bucket = unpacked(chunk.filter(pc.equal(part, n_buckets)).column("data")[0].as_py())
            answers = chunk.filter(pc.less(part, n_buckets))
            none = [np.zeros(0, np.int64)]
            counts = np.concatenate(none + [unpacked(c) for c in answers.column("counts").to_pylist()])
            ids = np.concatenate(none + [unpacked(d) for d in answers.column("data").to_pylist()])
            if len(counts) != len(bucket):
                raise RuntimeError("the documents changed between two reads")
            ends = np.cumsum(counts)
            place = np.argsort(np.argsort(bucket, kind="stable"), kind="stable")
            spans = list(zip((ends - counts)[place].tolist(), ends[place].tolist(), strict=True))
            raw, names = ids.astype("<u4").tobytes(), [piece_of[i] for i in ids.tolist()]
            coded = [raw[4 * a:4 * b] for a, b in spans]
            shown = [" ".join(names[a:b]) for a, b in spans]
            for rows in chunk.filter(pc.greater(part, n_buckets)).to_batches(max_chunksize=256):
                texts = [unpacked(d).tolist() for d in rows.column("data").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array([b"".join([coded[w] for w in t]) for t in texts], pa.binary()),
                     pa.array([" ".join([shown[w] for w in t if shown[w]]) for t in texts], pa.string())],
                    names=[id_column, "ids", "decoded"])

    texts = with_place(docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text")))
    asked = texts.mapInArrow(split(True), "chunk string, bucket int, words binary")
    answers = gathered(asked, "bucket").mapInArrow(encode, "chunk string, bucket int, counts binary, data binary")
    numbered = texts.mapInArrow(split(False), f"chunk string, bucket int, id {kind}, data binary")
    return gathered(answers.unionByName(numbered, allowMissingColumns=True), "chunk", "bucket").mapInArrow(
        assemble, f"`{id_column}` {kind}, ids binary, decoded string")
