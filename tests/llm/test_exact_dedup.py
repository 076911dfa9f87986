import re
from collections import defaultdict

from pyspark.sql import functions as F

from tradecast.llm.exact_dedup import drop_copies, exact_groups

ROWS = [(5, "a  b"), (3, "a\n\tb"), (9, "a b"), (4, ""), (8, None), (1, "c"), (2, "a b "), (6, "\u00a0"), (7, " "),
        (10, "x" * 100_000), (11, "x" * 100_000), (12, "A b")]


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", t or "")].append(i)
    return sorted((i, min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids)


def found(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect())


def test_groups_equal_a_direct_grouping(spark):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string").withColumn("digest", F.lit("own"))
    assert found(exact_groups(docs)) == expected(ROWS)


def test_texts_with_one_digest_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string")
    assert found(exact_groups(docs, digest=lambda text: F.length(text) % 2)) == expected(ROWS)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (None, "b", 3), (None, "b", 4), (None, "a", 5)],
                                 "doc_id long, text string, extra int")
    assert {(r.doc_id, r.group_size, r.kept) for r in exact_groups(docs).collect()} == {
        (1, 3, True), (None, 2, True), (None, 3, False)}
    assert sorted((r.doc_id or 0, r.text) for r in drop_copies(docs).collect()) == [(0, "b"), (1, "a")]


def test_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, t, "s", i) for i, t in ROWS], "doc_id int, text string, source string, kept int")
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, _, _, kept in expected(ROWS) if kept)
    assert drop_copies(docs.limit(0)).count() == 0
