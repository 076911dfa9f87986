"""Keyed store upserts, stream ingest against batch ingest, and saved state."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.plans import sparse
from tradecast.plans.outputs import RunFolder
from tradecast.plans.prepare_jobs import ingest_lines
from tradecast.plans.sparse import (SparseState, StateRegistry, checksum, fitted_sparse_state,
                                    table_fingerprint, train_sparse_state)
from tradecast.streaming.score import start_scoring
from support import sparse_log

CELLS = "row_key string, family string, qualifier string, value string, version long"


def test_a_snapshot_holds_records_whole(spark):
    run = RunFolder(spark, "test-whole")
    initial = spark.createDataFrame([("a1", "info", "itemid", "1", 1), ("b2", "meta", "itemid", "2", 2)],
                                    "row_key string, family string, qualifier string, value string, version long")
    cells = ingest_lines(spark, _lines(spark), initial, run)
    assert cells.count() == 7 * 28 + 2
    assert spark.read.parquet(run.child("cells")).count() == 7 + 2


def _lines(spark):
    # Made-up delivered lines for the test, with one short line per file.
    header = " ".join(S.LOG_COLUMNS)

    def line(i, price):
        vals = [str(100 + i % 7), "5", "1;2", "7", "3", "4", str(price), "6", "7", "8", "11",
                "1", "1003", "2003", "3005", "12", "1785542572", "4014", "1:2", "13", "16",
                "0.97", "5017", "0.91", "0.99", "0.93", "0"]
        return " ".join(vals)
    rows = []
    for f in range(3):
        rows.append((f"feed_{f}.txt", 1, datetime(2026, 8, 1 + f), header))
        for j in range(2, 12):
            i = f * 10 + j
            text = line(i, i % 10) if j != 5 else "short line"
            # Several lines share a received time, so ties need the line order.
            rows.append((f"feed_{f}.txt", j, datetime(2026, 8, 1 + f, 0, 0, j // 3), text))
    return spark.createDataFrame(rows, "file_name string, line_no long, "
                                       "received_at timestamp_ntz, line string")


def test_saved_state_scores_identically(spark):
    log = sparse_log(spark, seed=5)
    state = train_sparse_state(log)
    path = RunFolder(spark, "test-state").child("state")
    state.save(path)
    loaded = SparseState.load(spark, path)
    assert checksum(state.score(log), [S.ID, "probability"]) == \
        checksum(loaded.score(log), [S.ID, "probability"])
    assert loaded.intercept == state.intercept


def test_stream_scoring_equals_batch_scoring(spark):
    log = sparse_log(spark, seed=6)
    state = train_sparse_state(log)
    score = log.drop(S.LABEL)
    run = RunFolder(spark, "test-score-stream")
    src = run.child("src")
    for i in range(3):
        score.where(F.col(S.ID) % 3 == i).coalesce(1).write.parquet(os.path.join(src, f"s{i}"))
    start_scoring(spark, state, os.path.join(src, "*"), run.child("out"), run.child("ck"),
                  files_per_batch=1).awaitTermination()
    # A restart with nothing new must not repeat any row.
    start_scoring(spark, state, os.path.join(src, "*"), run.child("out"), run.child("ck"),
                  files_per_batch=1).awaitTermination()
    streamed = spark.read.parquet(run.child("out"))
    assert streamed.count() == score.count()
    assert checksum(streamed, [S.ID, "probability"]) == \
        checksum(state.score(score), [S.ID, "probability"])


def test_fingerprint_ignores_partitioning_and_sees_changes(spark):
    log = sparse_log(spark, seed=7)
    assert table_fingerprint(log.repartition(3)) == table_fingerprint(log.repartition(7))
    changed = log.withColumn("item_price_level",
                             F.when(F.col(S.ID) == 0, F.lit(99)).otherwise(F.col("item_price_level")))
    assert table_fingerprint(changed) != table_fingerprint(log)


def test_registry_returns_the_committed_state(spark):
    log = sparse_log(spark, seed=8)
    reg = StateRegistry(spark, RunFolder(spark, "test-registry").child("models"))
    assert reg.lookup(table_fingerprint(log)) is None
    first = fitted_sparse_state(spark, log, reg)
    again = reg.lookup(table_fingerprint(log))
    assert again is not None
    assert again.coefficients() == first.coefficients()
    assert checksum(first.score(log), [S.ID, "probability"]) == \
        checksum(again.score(log), [S.ID, "probability"])


def test_stored_log_finds_its_model_without_being_read(spark, monkeypatch):
    run = RunFolder(spark, "test-catalogue")
    log = run.write_and_read(sparse_log(spark, seed=9), "log")
    reg = StateRegistry(spark, run.child("models"))
    first = fitted_sparse_state(spark, log, reg, whole_files=True)
    # The same rows in other files are known by their contents, and by their files from then on.
    copy = run.write_and_read(log, "copy")

    def fail(*_):
        raise AssertionError("the log was read or fitted again")

    monkeypatch.setattr(sparse, "train_sparse_state", fail)
    assert fitted_sparse_state(spark, copy, reg, whole_files=True).coefficients() == first.coefficients()
    real = sparse.table_fingerprint
    monkeypatch.setattr(sparse, "table_fingerprint", lambda df: fail() if S.ID in df.columns else real(df))
    for stored in (log, copy):
        assert fitted_sparse_state(spark, stored, reg, whole_files=True).coefficients() == first.coefficients()
