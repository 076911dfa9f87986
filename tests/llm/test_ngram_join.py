import random

import numpy as np

from tradecast.llm.components import connected_components
from tradecast.llm.ngram_join import (_connect, _unconnected, drop_near_duplicates, min_hashes, near_duplicates,
                                      shingles_of)


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.randrange(20, 90))] + passage * (rng.random() < 0.5)
        for _ in range(rng.choice([1, 1, 2, 6])):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    return texts + ["", None, "!!", "one two", "One, two", "one two three"]


def plain(rows):
    sets = [set(shingles_of(t or "").tolist()) for _, t in rows]
    similar = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    links = [[j for j in range(len(rows)) if j != i and similar(sets[i], sets[j])] for i in range(len(rows))]
    root = list(range(len(rows)))
    changed = True
    while changed:
        new = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
        changed, root = new != root, new
    return sorted((rows[i][0], rows[root[i]][0], root.count(root[i]), len(links[i])) for i in range(len(rows)))


def test_classes_and_links_equal_a_comparison_of_all_pairs(spark):
    rows = [(3 * i, t) for i, t in enumerate(corpus(6))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, links string")
    got = sorted(tuple(r) for r in near_duplicates(docs).select("doc_id", "class_id", "class_size", "links").collect())
    assert got == plain(rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({r[1] for r in got})


def test_large_clusters_are_shared_between_tasks(spark, monkeypatch):
    import tradecast.llm.ngram_join as J
    monkeypatch.setattr(J, "BLOCK", 3)
    rows = list(enumerate(corpus(8)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs).select("doc_id", "class_id", "class_size", "links").collect()) == plain(rows)
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {r[1] for r in plain(rows)}


def test_connected_documents_are_not_compared_again():
    near, node = np.arange(6), np.array([10, 12, 14, 11, 13, 15])
    _connect(near, node, 2, np.array([4, 5]))
    _connect(near, node, 3, np.array([5]))
    assert node[near].tolist() == [10, 12, 11, 11, 11, 11]
    assert _unconnected(near, 2, np.arange(3, 6)).tolist() == []
    assert _unconnected(near, 1, np.arange(2, 6)).tolist() == [2, 3, 4, 5]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (2, "b " * 50_000)], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == [(1, 1, 1, 0), (2, 2, 1, 0)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


def test_hashes_of_a_set_do_not_depend_on_its_neighbours():
    # Texts made up for the test: empty, short, and longer than one batch of hashes.
    texts = ["", "one two", " ".join(map(str, range(40_000))), "", "a b c d e f g", " ".join(map(str, range(300)))]
    sets = [shingles_of(t) for t in texts]
    together = min_hashes(sets)
    for one, row in zip(sets, together, strict=True):
        assert (min_hashes([one])[0] == row).all()
    assert (together[0] == 0xFFFFFFFF).all()
    assert min_hashes([]).shape == (0, together.shape[1])
