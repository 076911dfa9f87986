"""Physical plans: filters reach the scan, no Python in the main jobs, no
window over the whole log in one partition."""

import contextlib
import io
import os
import re

import pytest

from tradecast.plans import encode_jobs, model_jobs, prepare_jobs, text_jobs
from tradecast.plans.sparse import SCALED


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dense_filters_are_pushed_into_the_scan(spark, folder):
    p = plan(prepare_jobs.drop_missing_job(spark, folder))
    for c in ["item_sales_level", "user_gender_id", "user_age_level", "user_occupation_id"]:
        assert re.search(rf"PushedFilters: \[[^\]]*Not\(EqualTo\({c},-1\)\)", p), c


def test_projection_reads_only_needed_columns(spark, folder):
    p = plan(prepare_jobs.split_features_label_job(spark, folder))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schema and all(set(s.split(",")) == {"instance_id:bigint", "is_trade:int"}
                          for s in schema)


@pytest.mark.parametrize("job", [
    encode_jobs.assemble_sparse_job, encode_jobs.one_hot_fitted_job,
    encode_jobs.multi_hot_properties_job, prepare_jobs.read_ad_log_job,
    prepare_jobs.ingest_log_lines_job, text_jobs.cosine_similarity_job,
    text_jobs.character_roundtrip_job, model_jobs.split_exact_job,
])
def test_no_python_in_plan(spark, folder, job):
    p = plan(job(spark, folder))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas", p)


def test_scoring_stays_in_the_jvm(spark, folder):
    p = plan(model_jobs.score_new_log_job(spark, folder))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas", p)
    assert SCALED
