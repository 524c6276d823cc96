"""Serving reads over the owned tables agree with the jobs over the raw topics."""

import os

import pytest

from daypulse.operators import loads
from daypulse.plans import activity, dashboard, orders, serving
from daypulse.sources import tables

from .helpers import assert_same


@pytest.fixture(scope="module")
def owned(spark, data_dir, tmp_path_factory):
    src = os.path.join(data_dir, "sf0.001")
    base = str(tmp_path_factory.mktemp("owned"))
    loads.load_dau_table(tables.log_messages(spark, src), os.path.join(base, "dau"))
    orders.load_order_table(tables.order_messages(spark, src), os.path.join(base, "orders"), os.path.join(base, "q"))
    return src, os.path.join(base, "dau"), os.path.join(base, "orders")


@pytest.mark.parametrize("day", ["2026-03-02", "2026-03-10", "2030-01-01"])
def test_summary_from_tables_matches_raw(spark, owned, day):
    src, dau, ords = owned
    got = serving.realtime_total(spark, dau, ords, day).toPandas()
    want = dashboard.realtime_total(spark, src, day).toPandas()
    assert_same(got, want)


def test_hours_from_table_match_raw(spark, owned):
    src, dau, _ = owned
    got = serving.dau_by_hour(spark, dau, "2026-03-10").toPandas()
    want = activity.top_hour_buckets(spark, src, "2026-03-10").select("hour", "dau").toPandas()
    assert_same(got, want)


def test_hourly_revenue_from_table_matches_raw(spark, owned):
    src, _, ords = owned
    got = serving.order_amount_by_hour(spark, ords, "2026-03-10").toPandas()
    raw = orders.order_amount_by_hour(spark, src).where("create_date = '2026-03-10'")
    assert len(got) > 0
    assert_same(got, raw.select("create_hour", "amount").toPandas())


def test_single_day_read_prunes_partitions(spark, owned):
    _, dau, _ = owned
    plan = serving.dau_total(spark, dau, "2026-03-10")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
