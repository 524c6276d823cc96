"""Every job that has a DuckDB statement returns exactly what the statement returns.

Runs over the smallest landed tables and over a small copy full of odd rows
(nulls, repeated rows, repeated keys).
"""

import importlib
import inspect
import os

import duckdb
import pytest

from daypulse.plans import cross_check

from .helpers import assert_same

TABLES = ["log_messages", "log_requests", "change_entries", "order_messages", "dau_seen"]
MODULES = ["activity", "actions", "intake", "orders", "dashboard", "chain", "relations"]


def _jobs():
    jobs = {}
    for m in MODULES:
        mod = importlib.import_module(f"daypulse.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


JOBS = _jobs()
CHECKED = [n for n in cross_check.available() if n in JOBS]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_statement(spark, duck, tables_dir, name):
    got = JOBS[name](spark, tables_dir).toPandas()
    want = duck.execute(cross_check.statement(name)).df()
    assert_same(got, want)
