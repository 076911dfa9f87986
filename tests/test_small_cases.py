"""Small hand-built cases for the column functions and table operators."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.functions import characters as C
from tradecast.functions.hashing import h32, md5_row_key
from tradecast.functions.tokens import explode_token_list
from tradecast.functions.vectors import cosine, vector_norm
from tradecast.operators import filters, vocabulary as V
from tradecast.operators.layouts import LayoutSpec, layout_encoder, one_hot_fixed
from tradecast.operators.metrics import (classification_report, confusion_matrix, log_loss,
                                         weighted_metrics)
from tradecast.operators.scaling import (array_moments, min_max_scale, standardize_array,
                                         unit_variance_factors)
from tradecast.plans.encode_jobs import multi_hot_slots


def log_row(**kw):
    base = {c: None for c in S.LOG_COLUMNS}
    base.update({"instance_id": 1, "item_sales_level": 3, "user_gender_id": 1,
                 "user_age_level": 1003, "user_occupation_id": 2003, "is_trade": 0})
    base.update(kw)
    return tuple(base[c] for c in S.LOG_COLUMNS)


def log_df(spark, rows):
    return spark.createDataFrame(rows, S.LOG_SCHEMA)


def test_drop_missing_keeps_unknown_star(spark):
    df = log_df(spark, [log_row(instance_id=1, user_star_level=-1),
                        log_row(instance_id=2, user_gender_id=-1),
                        log_row(instance_id=3, item_sales_level=None)])
    kept = [r.instance_id for r in filters.drop_missing(df).collect()]
    assert kept == [1]
    assert filters.drop_missing(filters.drop_missing(df)).count() == 1


def test_fit_vocabulary_numeric_order(spark):
    df = log_df(spark, [log_row(item_city_id=v) for v in [10, -1, 2, 2]] + [log_row()])
    vocab = V.fit_vocabulary(df, ["item_city_id"]).collect()
    assert sorted((r.value, r.idx) for r in vocab) == [("-1", 0), ("10", 2), ("2", 1)]


def test_token_vocabulary_byte_order_keeps_empty(spark):
    df = log_df(spark, [log_row(item_category_list="b;a;"), log_row(item_category_list="B")])
    vocab = V.fit_token_vocabulary(df, ["item_category_list"]).collect()
    assert [r.value for r in sorted(vocab, key=lambda r: r.idx)] == ["", "B", "a", "b"]


def test_reuse_never_extends_saved(spark):
    saved = spark.createDataFrame([("user_gender_id", "0", 0), ("user_gender_id", "1", 1)],
                                  "feature string, value string, idx int")
    df = log_df(spark, [log_row(user_gender_id=2)])
    out = V.reuse_or_fit_vocabulary(saved, df, [("onehot", "user_gender_id"),
                                                ("onehot", "item_city_id")])
    gender = sorted((r.value, r.idx) for r in out.where("feature = 'user_gender_id'").collect())
    assert gender == [("0", 0), ("1", 1)]


def test_one_hot_unseen_error_and_ignore(spark):
    df = log_df(spark, [log_row(item_city_id=7)])
    spec = LayoutSpec([("onehot", "item_city_id")], {"item_city_id": ["-1", "2", "10"]})
    ignore = layout_encoder(spec, df, unseen="ignore", output_col="v").transform(df)
    assert ignore.collect()[0].v == Vectors.sparse(3, {})
    strict = layout_encoder(spec, df, unseen="error", output_col="v").transform(df)
    with pytest.raises(Exception):
        strict.collect()
    with pytest.raises(ValueError):
        layout_encoder(LayoutSpec([("multihot", "item_category_list")], {"item_category_list": ["a"]}), df, "error")


def test_multi_hot_repeats_count_once(spark):
    df = log_df(spark, [log_row(instance_id=1, item_category_list="a;a;c"),
                        log_row(instance_id=2, item_category_list="b"), log_row(instance_id=3)])
    out = multi_hot_slots(df, "item_category_list").collect()
    assert {r.instance_id: r.slots for r in out} == {1: [0, 2], 2: [1], 3: []}


def test_unseen_token_fails_in_strict_mode(spark):
    vocab = spark.createDataFrame([("item_category_list", v, i) for i, v in enumerate("ab")],
                                  "feature string, value string, idx int")
    df = log_df(spark, [log_row(instance_id=1, item_category_list="a;zzz")])
    assert [r.slots for r in multi_hot_slots(df, "item_category_list", vocab).collect()] == [[0]]
    with pytest.raises(Exception, match="zzz"):
        multi_hot_slots(df, "item_category_list", vocab, unseen="error").collect()


def test_fixed_one_hot_domains(spark):
    df = log_df(spark, [log_row(user_gender_id=1, user_occupation_id=2004)])
    r = df.select(one_hot_fixed("user_gender_id", S.GENDER_DOMAIN, "g"),
                  one_hot_fixed("user_occupation_id", S.OCCUPATION_DOMAIN, "o")).collect()[0]
    assert r.g == [0.0, 1.0, 0.0] and r.o == [0.0, 0.0, 1.0, 0.0]
    bad = log_df(spark, [log_row(user_occupation_id=2006)])
    with pytest.raises(Exception):
        bad.select(one_hot_fixed("user_occupation_id", S.OCCUPATION_DOMAIN, "o")).collect()


def test_characters_roundtrip(spark):
    df = spark.createDataFrame([("hello world",), ("",)], "t string")
    r = df.select(C.encode_characters("t").alias("c")).collect()
    assert r[0].c == [7, 4, 11, 11, 14, 26, 22, 14, 17, 11, 3]
    assert r[1].c == []
    vec = spark.createDataFrame([([0.0, 1.0, 1.0],)], "v array<double>")
    assert vec.select(C.argmax_slot("v").alias("s")).collect()[0].s == 1


def test_in_alphabet_rejects_newline_and_case(spark):
    # Made-up query texts for the test.
    df = spark.createDataFrame([("abc",), ("abc\n",), ("Abc",), ("",), (None,)], "t string")
    assert [r.ok for r in df.select(C.in_alphabet("t").alias("ok")).collect()] == \
        [True, False, False, True, False]


def test_standardize_and_scale_examples(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "f array<double>")
    m = array_moments(df, "f", 2)
    samp = [r.features for r in df.select(standardize_array("f", m)).collect()]
    assert [x[0] for x in samp] == pytest.approx([-1.0, 0.0, 1.0])
    assert [x[1] for x in samp] == [0.0, 0.0, 0.0]
    pop = [r.features for r in df.select(standardize_array("f", m, population=True)).collect()]
    assert [x[0] for x in pop] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    f = unit_variance_factors(m)
    assert [1.0 * f[0], 2.0 * f[0], 3.0 * f[0]] == pytest.approx(
        [1.224745, 2.449490, 3.674235], abs=1e-6)
    assert f[1] == 1.0


def test_min_max_down_the_column(spark):
    df = log_df(spark, [log_row(instance_id=i, item_price_level=i) for i in (1, 2, 3)]
                + [log_row(instance_id=4, item_price_level=None)])
    out = {r.instance_id: r.p for r in min_max_scale(df, "item_price_level", "p",
                                                    ["instance_id"]).collect()}
    assert out == {1: 0.0, 2: 0.5, 3: 1.0, 4: None}


def test_tokens_and_hashes(spark):
    df = log_df(spark, [log_row(instance_id=1, item_category_list="a;b;")])
    toks = explode_token_list(df, ["item_category_list"]).collect()
    assert [(t.pos, t.token) for t in toks] == [(0, "a"), (1, "b"), (2, "")]
    r = df.select(md5_row_key("instance_id").alias("k"), h32("11", "instance_id").alias("h")) \
        .collect()[0]
    assert r.k == "c4ca4238a0b923820dcc509a6f75849b"
    assert 0 <= r.h < 2 ** 32


def test_norm_and_cosine(spark):
    df = spark.createDataFrame([([3.0, 4.0], [4.0, 3.0]), ([3.0, 4.0], [0.0, 0.0])],
                               "a array<double>, b array<double>")
    r = df.select(vector_norm("a").alias("n"), cosine("a", "b").alias("c")).collect()
    assert r[0].n == 5.0 and r[0].c == pytest.approx(0.96)
    assert r[1].c is None


def test_metrics_example(spark):
    rows = [(0, 0.1), (0, 0.2), (0, 0.5), (0, 0.7), (1, 0.4), (1, 0.9), (1, 0.3)]
    df = spark.createDataFrame(rows, "label int, p1 double") \
        .withColumn("prediction", (F.col("p1") > 0.5).cast("int"))
    cm = {(r.label, r.prediction): r["count"] for r in confusion_matrix(df).collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 1}
    w = weighted_metrics(confusion_matrix(df)).collect()[0]
    assert w.weighted_precision == pytest.approx(0.557143, abs=1e-6)
    assert w.weighted_recall == pytest.approx(0.571429, abs=1e-6)
    assert w.weighted_f1 == pytest.approx(0.552381, abs=1e-6)
    assert w.weighted_fpr == pytest.approx(0.488095, abs=1e-6)
    ll = log_loss(df).collect()[0]
    assert ll.log_loss == pytest.approx(0.635893, abs=1e-6)
    rep = classification_report(confusion_matrix(df)).collect()
    assert len(rep) == 4 + 3 + 6 + 4


def test_log_loss_clips(spark):
    df = spark.createDataFrame([(1, 0.0)], "label int, p1 double")
    assert log_loss(df).collect()[0].log_loss == pytest.approx(-math.log(1e-15), abs=1e-6)


def test_latest_record_prefers_later_then_greater_text(spark):
    df = log_df(spark, [log_row(instance_id=5, context_timestamp=10, item_price_level=1),
                        log_row(instance_id=5, context_timestamp=20, item_price_level=2),
                        log_row(instance_id=5, context_timestamp=20, item_price_level=3),
                        log_row(instance_id=6, context_timestamp=1)])
    out = {r.instance_id: r.item_price_level
           for r in filters.latest_record_per_instance(df).collect()}
    assert out == {5: 3, 6: None}


def test_quarantine_rules_in_order(spark):
    df = log_df(spark, [log_row(instance_id=1, user_gender_id=-1, user_occupation_id=9),
                        log_row(instance_id=2, user_gender_id=3),
                        log_row(instance_id=3, user_occupation_id=2010),
                        log_row(instance_id=4)])
    got = {r.instance_id: r.reason for r in filters.quarantine_dense_rows(df).collect()}
    assert got == {1: "missing", 2: "bad_gender", 3: "bad_occupation", 4: "null_feature"}
