"""Jobs without a fixed-output statement, checked against exact or brute-force versions."""

import json
import os

import duckdb
import pytest

from daypulse.plans import activity, actions, dashboard, intake, orders
from daypulse.plans import cross_check
from daypulse.sources import tables

TABLES = ["log_messages", "log_requests", "change_entries", "order_messages", "dau_seen"]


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


def exact(duck, body):
    return duck.execute(cross_check.with_definitions(body)).fetchall()


def test_hour_maps_fold_the_hourly_rows(spark, tables_dir):
    hourly = {(str(r.date), r.hour): r.dau for r in activity.dau_by_hour(spark, tables_dir).collect()}
    folded = {(str(r.date), h): v for r in activity.dau_hour_map(spark, tables_dir).collect() for h, v in r.hours.items()}
    assert folded == hourly
    hourly = {(str(r.create_date), r.create_hour): r.amount for r in orders.order_amount_by_hour(spark, tables_dir).collect()}
    folded = {(str(r.create_date), h): v for r in orders.order_hour_map(spark, tables_dir).collect() for h, v in r.hours.items()}
    assert folded == hourly


def test_approximate_dau_within_five_percent(spark, duck, tables_dir):
    want = dict(exact(duck, "SELECT date, count(DISTINCT mid) FROM startups GROUP BY date"))
    got = {r.date: r.dau_estimate for r in activity.dau_approx_by_day(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for d, n in want.items():
        assert abs(got[d] - n) <= 0.05 * n and got[d] >= 1
    want = {(d, a): n for d, a, n in exact(duck, "SELECT date, area, count(DISTINCT mid) FROM startups GROUP BY ALL")}
    got = {(r.date, r.area): r.devices_estimate for r in activity.dau_approx_by_area(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_item_top_matches_exact_counts(spark, duck, tables_dir):
    want = exact(duck, "SELECT itemid, count(*) AS c FROM events_once WHERE evid = 'clickItem' "
                       "AND itemid IS NOT NULL GROUP BY itemid ORDER BY c DESC, itemid LIMIT 10")
    got = [(r.itemid, r.clicks_estimate) for r in actions.item_top_approx(spark, tables_dir).collect()]
    assert sorted(got) == sorted((i, float(c)) for i, c in want)


def test_quantiles_within_rank_tolerance(spark, duck, tables_dir):
    amounts = {}
    for d, a in exact(duck, "SELECT create_date, CAST(total_amount AS DOUBLE) FROM valid_orders "
                            "WHERE total_amount IS NOT NULL"):
        amounts.setdefault(d, []).append(a)
    got = {r.create_date: r for r in orders.order_amount_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(amounts)
    for d, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[d].orders == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack + 1


def test_summary_json_matches_rows(spark, tables_dir):
    rows = dashboard.realtime_total(spark, tables_dir).orderBy("position").collect()
    summary = json.loads(dashboard.realtime_total_json(spark, tables_dir).first().summary)
    assert summary == [{"id": r.id, "name": r.name, "value": r.value} for r in rows]


def test_order_capture_brute_force(spark, tables_dir):
    entries = tables.change_entries(spark, tables_dir).dropDuplicates(["seq"]).collect()
    want = {}
    for e in entries:
        if (e.database_name, e.table_name, e.event_type) != ("shop", "order_info", "INSERT") or not e.rows:
            continue
        for i, row in enumerate(e.rows):
            message = {}
            for c in row.after or []:
                parts = c.name.lower().split("_")
                key = parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])
                message.setdefault(key, None if c.is_null else c.value)
            ids = [c for c in row.after or [] if c.name == "id"]
            order_id = None if not ids or ids[0].is_null else ids[0].value
            want[(e.seq, i)] = (order_id, message)
    got = {(r.seq, r.row_index): (r.order_id, dict(r.message)) for r in orders.order_capture(spark, tables_dir).collect()}
    assert got == want


def test_archive_lines_round_trip(spark, tables_dir):
    lines = {r.seq: json.loads(r.line) for r in intake.raw_log_archive(spark, tables_dir).collect()}
    logs = {r.seq: json.loads(r.log) for r in intake.log_form_decode(spark, tables_dir).collect() if r.log}
    received = {r.seq: r.received_ms for r in tables.log_requests(spark, tables_dir).collect()}
    assert set(lines) == set(logs)
    for seq, line in lines.items():
        assert line == {**logs[seq], "ts": received[seq]}
    stamped = {r.seq: json.loads(r.stamped) for r in intake.log_stamp(spark, tables_dir).collect()}
    assert stamped == lines
