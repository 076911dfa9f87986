import random

import numpy as np

from tradecast.llm.decontamination import Phrases, drop_contaminated, find_passages, search
from tradecast.llm.phrase_index import PhraseIndex
from tradecast.llm.text import words_of


def plain(text, items, window):
    words, hit, found = words_of(text or ""), set(), set()
    for item, t in items:
        own = words_of(t or "")
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(words), hit, found


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 400):
        words = rng.integers(0, 3, size)
        phrases = np.array([[a, b, c] for a in range(4) for b in range(3) for c in range(3)])
        phrase, at = PhraseIndex(words).find(phrases)
        want = {(i, j) for i, p in enumerate(phrases) for j in range(size - 2) if (words[j:j + 3] == p).all()}
        assert set(zip(phrase.tolist(), at.tolist())) == want and len(phrase) == len(want)


def test_search_equals_a_direct_comparison(spark):
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choice(["a", "B", "c,", "Éd", "x1"]) for _ in range(n))
    items = [(str(i), make(rng.choice([0, 2, 3, 5, 9]))) for i in range(12)] + [("n", None), ("0", "a a a a")]
    texts = [make(rng.randrange(0, 60)) for _ in range(60)] + ["", "...", "q " * 500 + items[4][1] + " q" * 30_000]
    counts, spans, found = search(texts, Phrases.of(items, 4))
    for i, text in enumerate(texts[:-1]):
        n, hit, own = plain(text, items, 4)
        assert (counts[i], {k for s, e in spans[i] for k in range(s, e)}, found[i]) == (n, hit, own)

    docs = spark.createDataFrame([(i % 9, t, "mine") for i, t in enumerate([*texts, None])], "doc_id int, text string, spans string")
    table = spark.createDataFrame(items, "item_id string, text string")
    once = sorted(map(str, find_passages(docs, table, window=4).collect()))
    assert once == sorted(map(str, find_passages(docs, table, window=4, items_per_pass=5).collect()))
    assert len(once) == len(texts) + 1


def test_contaminated_documents_go_and_others_stay_whole(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, item, 1), (2, item + " other" * 500, 2), (3, None, 3), (4, "w1 w2 w3", 4)],
                                 "doc_id int, text string, items int")
    table = spark.createDataFrame([(7, item)], "item_id long, text string")
    left = drop_contaminated(docs, table)
    assert left.columns == docs.columns and sorted(left.collect()) == sorted(docs.where("doc_id > 1").collect(), key=lambda r: r.doc_id)
    assert drop_contaminated(docs, table.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), table).count() == 0
