"""Every job that has a reference SQL statement returns what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their table names.  Pairs are found by name: ``NAME_SQL`` beside
``name_job`` in the plan modules.
"""

import math
import os

import duckdb
import pytest

from tradecast.plans import encode_jobs, model_jobs, prepare_jobs, text_jobs

MODULES = [prepare_jobs, encode_jobs, model_jobs, text_jobs]


def _pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                job = getattr(mod, f"{name}_job", None)
                if job is not None:
                    out.append((name, getattr(mod, attr), job))
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()


def _sort_key(r):
    def k(v):
        if isinstance(v, float):
            return ("f", "nan" if math.isnan(v) else round(v, 3))
        if isinstance(v, (list, tuple)):
            return ("l", tuple(k(x) for x in v))
        return ("v", repr(v))
    return tuple(k(v) for v in r)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9)
    return a == b


def _same_rows(got, expected):
    g = sorted(got, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    return all(_close(tuple(x), tuple(y)) for x, y in zip(g, e))


@pytest.fixture(scope="module")
def duck_by_folder(data_root):
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            for f in os.listdir(folder):
                if f.endswith(".parquet"):
                    con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM "
                                f"read_parquet('{os.path.join(folder, f)}')")
            cons[folder] = con
        return cons[folder]
    return get


def test_pairs_found():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,job", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, duck_by_folder, which, name, sql, job):
    folder = os.path.join(data_root, which)
    expected = duck_by_folder(folder).execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert len(got) == len(expected)
    assert _same_rows(got, expected)
