"""Reports on rows that the models did not learn from."""

import math

import numpy as np
import pytest

from tradecast.operators.models import choose_c
from tradecast.plans.next_day import _quality, next_day_report
from tradecast.plans.sparse import sparse_conversion_report
from support import sparse_log


def test_sparse_report_learns_vocabularies_from_training_rows(spark):
    log = sparse_log(spark, seed=5, n=205)
    report = sparse_conversion_report(log, grid=[0.01, 1.0], fit_on="train")
    assert (report.rows, report.train_rows, report.test_rows) == (205, 184, 21)
    held_out = report.holdout_probabilities.collect()
    assert len(held_out) == 21
    assert all(r.p0 + r.p1 == pytest.approx(1.0, abs=1e-9) for r in held_out)
    loss = -np.mean([math.log(r.p1 if r.label else r.p0) for r in held_out])
    assert loss == pytest.approx(report.test_log_loss, rel=1e-9)


def test_auc_counts_ties_half(spark):
    scored = [(0.0, 0.2), (0.0, 0.5), (1.0, 0.5), (1.0, 0.9), (0.0, 0.9), (0.0, 0.1)]
    pairs = [(p > q) + 0.5 * (p == q) for a, p in scored if a for b, q in scored if not b]
    loss, auc = _quality(spark.createDataFrame(scored, "label double, p1 double"))
    assert auc == pytest.approx(np.mean(pairs))
    assert loss == pytest.approx(-np.mean([math.log(p if a else 1 - p) for a, p in scored]))
    assert _quality(spark.createDataFrame(scored[:2], "label double, p1 double"))[1] is None


def test_next_day_rows_are_the_last_24_hours(spark):
    log = sparse_log(spark, seed=6, n=200)
    times = [r.context_timestamp for r in log.where("item_sales_level <> -1").collect()]
    late = sum(t > max(times) - 86400 for t in times)
    rows = next_day_report(log).collect()
    assert [r.model for r in rows] == ["dense", "sparse"]
    assert {(r.train_rows, r.test_rows) for r in rows} == {(len(times) - late, late)}


def test_lowest_loss_is_chosen_and_ties_take_the_smallest_c():
    assert choose_c([(0.1, 0.5), (1.0, 0.4), (10.0, 0.4)], lowest=True) == 1.0
    assert choose_c([(0.1, 0.5), (1.0, 0.4), (10.0, 0.5)]) == 0.1
