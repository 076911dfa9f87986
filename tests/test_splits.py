"""Exact holdout, stratified folds and sampling: exact counts, no dependence on
partitioning, and identical rows treated as separate rows."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tradecast.operators.splits import parts_by_share, sample_rows, split_exact, stratified_folds

COLS = ["id", "label", "x"]


def table(spark, parts):
    # Made-up rows for the test, including one row repeated many times.
    rows = [(i % 37, int(i % 5 == 0), float(i % 11)) for i in range(400)]
    rows += [(999, 1, 1.0)] * 60  # one row repeated many times
    return spark.createDataFrame(rows, "id long, label int, x double").repartition(parts)


def test_split_exact_count_and_partition_independence(spark):
    a = split_exact(table(spark, 3), COLS, 0.1, "s").select("id", "label", "x", "side").collect()
    b = split_exact(table(spark, 7), COLS, 0.1, "s").select("id", "label", "x", "side").collect()
    n = 460
    assert sum(r.side == "test" for r in a) == math.ceil(0.1 * n)
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    assert len(a) == n


def test_parts_have_exact_sizes_and_lose_no_row(spark):
    df = table(spark, 5)
    shares = [0.0, 0.001, 0.25, 0.5, 0.999, 1.0]
    parted = parts_by_share(df, COLS, shares, "r").collect()
    cuts = [0] + [math.ceil(x * 460 - 1e-9) for x in shares] + [460]
    sizes = Counter(r.part for r in parted)
    assert [sizes[k] for k in range(7)] == [b - a for a, b in zip(cuts, cuts[1:])]
    assert Counter(r[:3] for r in map(tuple, parted)) == Counter(map(tuple, df.collect()))


def test_cut_between_copies_of_one_row(spark, monkeypatch):
    # Copies stay together unless the cut needs them apart.
    monkeypatch.setattr("tradecast.operators.splits.HOT_SHARE", 1)
    df = spark.createDataFrame([(1, 0, None)] * 9 + [(None, 0, 1.0)], "id long, label int, x double").repartition(3)
    assert Counter(r.side for r in split_exact(df, COLS, 0.5).collect()) == {"test": 5, "train": 5}
    assert split_exact(df.limit(0), COLS, 0.5).count() == 0


def test_rows_are_assigned_where_they_are(spark):
    rows = spark.range(5000).selectExpr("id", "cast(id % 2 as int) label", "cast(id as double) x")
    for df in (split_exact(rows, COLS), stratified_folds(rows, COLS, "label")):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_stratified_folds_balanced_and_stable(spark):
    a = stratified_folds(table(spark, 4), COLS, "label", 3, "f").collect()
    b = stratified_folds(table(spark, 9), COLS, "label", 3, "f").collect()
    for lab in (0, 1):
        sizes = Counter(r.fold for r in a if r.label == lab)
        assert max(sizes.values()) - min(sizes.values()) <= 1
    def key(r):
        return (r.id, r.label, r.x, r.fold)
    assert Counter(map(key, a)) == Counter(map(key, b))


def test_sample_rows_reproducible_subset(spark):
    df = table(spark, 3)
    a = Counter(map(tuple, sample_rows(df, COLS, 0.2, "z").collect()))
    b = Counter(map(tuple, sample_rows(table(spark, 6), COLS, 0.2, "z").collect()))
    assert a == b
    full = Counter(map(tuple, df.collect()))
    assert all(full[k] >= v for k, v in a.items())
    n = 460
    assert abs(sum(a.values()) - n * 0.2) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_repeated_row_spreads_over_both_sides(spark):
    out = split_exact(table(spark, 5), COLS, 0.5, "s").where(F.col("id") == 999).collect()
    sides = Counter(r.side for r in out)
    assert sides["test"] > 0 and sides["train"] > 0


def test_no_row_is_lost_with_other_columns_or_after_a_shuffle(spark):
    wide = table(spark, 3).withColumn("extra", F.repeat(F.lit("x"), 500))
    for df in (wide, wide.repartition(9, "id"), wide.groupBy("id", "label", "x", "extra").count()):
        n = df.count()
        assert split_exact(df, COLS, 0.1, "s").count() == n
        assert stratified_folds(df, COLS, "label").count() == n
