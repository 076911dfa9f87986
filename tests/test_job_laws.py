"""Laws of the jobs whose exact rows are open: estimates, samples, splits, folds."""

import math
import os
from collections import Counter

import duckdb
import pytest

from tradecast import schema as S
from tradecast.operators import vocabulary as V
from tradecast.plans import encode_jobs, model_jobs, prepare_jobs, text_jobs
from tradecast.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ad_train_log AS SELECT * FROM "
                f"read_parquet('{os.path.join(folder, 'ad_train_log.parquet')}')")
    return con


def test_approx_vocabulary_sizes_within_bounds(spark, folder):
    got = {r.feature: r.approx_size
           for r in encode_jobs.approx_vocabulary_sizes_job(spark, folder).collect()}
    exact = {f: n for f, n in duck(folder).execute(
        f"SELECT feature, count(DISTINCT value) FROM ({encode_jobs._ONE_HOT_UNION}) u "
        "GROUP BY feature").fetchall()}
    for f, n in duck(folder).execute(
            "SELECT 'item_category_list', count(DISTINCT t) FROM (SELECT unnest(string_split("
            "item_category_list, ';')) t FROM ad_train_log) UNION ALL SELECT "
            "'item_property_list', count(DISTINCT t) FROM (SELECT unnest(string_split("
            "item_property_list, ';')) t FROM ad_train_log)").fetchall():
        exact[f] = n
    assert set(got) == set(exact)
    for f, n in exact.items():
        if n <= 100:
            assert got[f] == n, f
        else:
            assert math.floor(0.95 * n) <= got[f] <= math.ceil(1.05 * n), f


def test_sample_log_bounds(spark, folder):
    sample = prepare_jobs.sample_log_job(spark, folder).collect()
    n = duck(folder).execute("SELECT count(*) FROM ad_train_log").fetchall()[0][0]
    f = 0.01
    assert abs(len(sample) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    again = prepare_jobs.sample_log_job(spark, folder).collect()
    assert Counter(map(tuple, sample)) == Counter(map(tuple, again))


def test_split_exact_holds_out_a_tenth(spark, folder):
    rows = model_jobs.split_exact_job(spark, folder).collect()
    assert sum(r.side == "test" for r in rows) == math.ceil(0.1 * len(rows))


def test_folds_are_stratified(spark, folder):
    rows = model_jobs.cross_validation_folds_job(spark, folder).collect()
    for label in {r.label for r in rows}:
        sizes = Counter(r.fold for r in rows if r.label == label)
        assert set(sizes) <= {0, 1, 2}
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_character_roundtrip_restores_text(spark, folder):
    rows = text_jobs.character_roundtrip_job(spark, folder).collect()
    assert rows and all(r.same for r in rows)


def test_split_by_weight_is_shared_by_an_id(spark, folder):
    rows = model_jobs.split_by_weight_job(spark, folder).collect()
    sides = {}
    for r in rows:
        assert sides.setdefault(r.instance_id, r.side) == r.side


def test_large_vocabularies_are_joined_by_shuffle(spark, folder):
    log = read_table(spark, folder, "ad_train_log")
    small = encode_jobs.assemble_layout(log, S.SPARSE_LAYOUT).collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = encode_jobs.assemble_layout(log, S.SPARSE_LAYOUT)
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        assert Counter(map(repr, large.collect())) == Counter(map(repr, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_vocabulary_numbering_across_tasks_equals_window(spark, folder):
    log = read_table(spark, folder, "ad_train_log")
    for fit in (V.fit_vocabulary, V.fit_token_vocabulary):
        a = sorted(map(tuple, fit(log).collect()))
        b = sorted(map(tuple, fit(log, window_max=0).collect()))
        assert a == b
