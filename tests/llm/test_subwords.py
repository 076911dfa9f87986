import os

import numpy as np
import pyarrow as pa
import pytest

from tradecast.llm.subwords import CHUNK_BYTES, WORDS_AT_ONCE, encode_and_decode, ids_of_words, plain_tokenizer
from tradecast.llm.text import pieces

TEXTS = ["Hello, world's BEST  café́ don't", "", None, "a<|endoftext|>B <|startoftext|", "ΑΣ İstanbul ½²٣ x_y",
         "tab\x1c\x1dsplit\x85here there​zero", "日本語 12345 😀😀!!??", "fi ligature ﬁ", "word " * 30_000, "'s't 'S (\"'re"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_and_decoded_text_equal_the_tokenizer(spark, definition):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)] + [(None, "x y", "mine"), (0, TEXTS[0], "mine")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(3)
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    tokenizer = plain_tokenizer(definition)
    got = encode_and_decode(docs, definition).collect()
    want = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i or 0, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id or 0, bytes(r.ids), r.decoded) for r in got) == sorted(want)


def test_words_are_encoded_a_few_at_a_time(definition):
    tokenizer, sizes = plain_tokenizer(definition), []

    class Counting:
        def encode_batch(self, words, **options):
            sizes.append(len(words))
            return tokenizer.encode_batch(words, **options)

    words = [f"w{i}" for i in range(2 * WORDS_AT_ONCE + 1)]
    ids = ids_of_words(Counting(), words + words)
    assert sizes == [WORDS_AT_ONCE, WORDS_AT_ONCE, 1]
    assert ids == {w: tokenizer.encode(w, add_special_tokens=False).ids for w in words}


def test_empty_table(spark, definition):
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0


def test_chunks_hold_few_megabytes_of_text():
    texts = ["word " * 20_000] * 80
    batch = pa.RecordBatch.from_arrays([pa.array(range(80)), pa.array(texts)], names=["doc_id", "text"])
    chunks = [c.column(1).to_pylist() for c in pieces(batch, most=CHUNK_BYTES)]
    assert [t for c in chunks for t in c] == texts
    assert max(sum(map(len, c)) for c in chunks) <= 3_000_000
