"""Start-up parsing, daily dedup and seen-device loads on hand-built rows."""

import json

import pytest
from pyspark.sql import functions as F

from daypulse.operators import activity, loads
from daypulse.operators.applog import parse_startups, startups

from .helpers import log_messages, ms, startup

# Daily dedup fixture: (offset, mid, time); one row per start-up, in arrival batches.
DEDUP = [
    (1, "a", "2024-01-01 09:10"), (2, "a", "2024-01-01 09:05"), (3, "b", "2024-01-01 10:00"),
    (4, "a", "2024-01-01 08:00"), (5, "a", "2024-01-01 15:00"), (6, "c", "2024-01-01 23:59"),
    (7, "c", "2024-01-02 00:01"), (8, "d", "2024-01-01 22:00"), (9, "a", "2024-01-02 07:00"),
    (10, "a", "2024-01-05 12:00"), (11, "b", "2024-01-05 13:00"), (12, "e", "2024-01-01 12:00"),
    (13, "a", "2024-01-01 20:00"),
]


def dedup_messages(spark):
    rows = [("app_startup", 0, o, t, startup(m, t)) for o, m, t in DEDUP]
    return log_messages(spark, rows)


def test_reasons_follow_check_order(spark):
    # Made-up values covering each failed check.
    values = {
        0: startup("a", "2024-01-01 00:00"),
        1: "{bad",
        2: "[1]",
        3: "null",
        4: json.dumps({"type": "Startup", "mid": "a", "ts": 1}),
        5: json.dumps({"mid": "a", "ts": 1}),
        6: json.dumps({"type": "startup", "mid": "", "ts": 1}),
        7: json.dumps({"type": "startup", "mid": 7, "ts": 1}),
        8: json.dumps({"type": "startup", "mid": "a", "ts": "n/a"}),
        9: json.dumps({"type": "startup", "mid": "a", "ts": 1.5}),
        10: json.dumps({"type": "startup", "mid": " A ", "ts": "1704067200000"}),
        11: None,
        12: json.dumps({"type": "startup", "mid": "a"}),
    }
    rows = [("app_startup", 0, o, "2024-01-01 00:00", v) for o, v in values.items()]
    got = {r.kafka_offset: r for r in parse_startups(log_messages(spark, rows)).collect()}
    reasons = {o: got[o].reason for o in values}
    assert reasons == {
        0: None, 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_type", 5: "bad_type",
        6: "no_mid", 7: "no_mid", 8: "bad_ts", 9: "bad_ts", 10: None, 11: "bad_json", 12: "bad_ts",
    }
    assert got[10].mid == " A " and got[10].ts == 1704067200000
    assert str(got[10].date) == "2024-01-01" and got[10].hour == "00" and got[10].minute == "00"
    assert got[4].ts is None and got[4].date is None


def test_other_topics_are_ignored(spark):
    rows = [("app_event", 0, 1, "2024-01-01 00:00", startup("a", "2024-01-01 00:00"))]
    assert parse_startups(log_messages(spark, rows)).count() == 0


def test_batch_dedup_keeps_earliest_per_device_day(spark):
    first = activity.first_startup_per_device_day(startups(dedup_messages(spark)))
    kept = sorted(r.kafka_offset for r in first.collect())
    assert kept == [3, 4, 6, 7, 8, 9, 10, 11, 12]
    per_day = {str(r.date): r["count"] for r in first.groupBy("date").count().collect()}
    assert per_day == {"2024-01-01": 5, "2024-01-02": 2, "2024-01-05": 2}
    hours = sorted(r.hour for r in first.where(F.col("date") == "2024-01-01").collect())
    assert hours == ["08", "10", "12", "22", "23"]


def test_ties_on_ts_break_by_partition_then_offset(spark):
    when = "2024-01-01 10:00"
    rows = [
        ("app_startup", 1, 5, when, startup("a", when, os="late")),
        ("app_startup", 0, 9, when, startup("a", when, os="first")),
        ("app_startup", 0, 9, when, startup("a", when, os="first")),
    ]
    first = activity.first_startup_per_device_day(startups(log_messages(spark, rows))).collect()
    assert len(first) == 1 and first[0].os == "first" and first[0].kafka_partition == 0


def test_new_devices_all_new_on_first_day(spark):
    firsts = activity.first_days(startups(dedup_messages(spark)))
    per_day = {str(r.first_date): r["count"] for r in firsts.groupBy("first_date").count().collect()}
    assert per_day == {"2024-01-01": 5}


def test_incremental_load_rerun_adds_nothing(spark, scratch):
    ups = startups(dedup_messages(spark))
    seen = spark.createDataFrame([("2024-01-01", "a")], "date string, mid string").select(
        F.col("date").cast("date"), "mid"
    )
    seen_path, dau_path = f"{scratch}/seen", f"{scratch}/dau"
    loads.create_seen_table(seen, seen_path)
    first = loads.incremental_load(ups, seen_path, dau_path, "1").count()
    again = loads.incremental_load(ups, seen_path, dau_path, "2").count()
    table = loads.read_dau_table(spark, dau_path)
    assert first == 8 and again == 0
    assert table.count() == 8
    assert table.where((F.col("date") == "2024-01-01") & (F.col("mid") == "a")).count() == 0
    merged = loads.read_seen_table(spark, seen_path)
    assert merged.count() == merged.distinct().count() == 9


def test_load_that_stopped_halfway_runs_again(spark, scratch, monkeypatch):
    ups, seen_path, dau_path = startups(dedup_messages(spark)), f"{scratch}/seen", f"{scratch}/dau"
    loads.create_seen_table(spark.createDataFrame([], "date date, mid string"), seen_path)
    loads.incremental_load(ups.where("kafka_offset < 5"), seen_path, dau_path, "1")
    write = loads.sinks.overwrite_load

    def stop_before_seen(rows, path, load_id):
        if path == seen_path:
            raise InterruptedError
        write(rows, path, load_id)

    with monkeypatch.context() as patched:
        patched.setattr(loads.sinks, "overwrite_load", stop_before_seen)
        with pytest.raises(InterruptedError):
            loads.incremental_load(ups, seen_path, dau_path, "2")
    for load in ("2", "1", "2"):
        loads.incremental_load(ups if load == "2" else ups.where("kafka_offset < 5"), seen_path, dau_path, load)
    assert loads.read_dau_table(spark, dau_path).count() == 9
    assert loads.read_seen_table(spark, seen_path).count() == 9


def test_only_touched_days_of_the_seen_set_are_read(spark, scratch):
    ups = startups(dedup_messages(spark))
    loads.create_seen_table(ups, scratch + "/seen")
    seen = loads.sinks.on_days_of(loads.read_seen_table(spark, scratch + "/seen"), ups.where("date = '2024-01-02'"))
    assert {str(r.date) for r in seen.collect()} == {"2024-01-02"}
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(pmod(unix_date(date" in plan


def test_batch_load_rerun_replaces_days(spark, scratch):
    msgs = dedup_messages(spark)
    path = f"{scratch}/dau"
    loads.load_dau_table(msgs, path, f"{scratch}/quarantine")
    loads.load_dau_table(msgs, path, f"{scratch}/quarantine")
    assert loads.read_dau_table(spark, path).count() == 9


def test_day_rebuild_touches_one_day(spark, scratch):
    msgs = dedup_messages(spark)
    path = f"{scratch}/dau"
    loads.load_dau_table(msgs, path)
    loads.rebuild_dau_day(msgs.where(F.col("kafka_offset") != 12), "2024-01-01", path)
    table = loads.read_dau_table(spark, path)
    assert table.where(F.col("date") == "2024-01-01").count() == 4
    assert table.where(F.col("date") != "2024-01-01").count() == 4
    loads.rebuild_dau_day(msgs.where("false"), "2024-01-01", path)
    assert loads.read_dau_table(spark, path).count() == 4


def test_daily_replay_matches_set_form(spark, scratch):
    # Arrivals over three load days; device b reappears on a later load day.
    rows = [
        ("app_startup", 0, 1, "2024-01-01 10:00", startup("a", "2024-01-01 09:00")),
        ("app_startup", 0, 2, "2024-01-01 11:00", startup("b", "2024-01-01 10:00")),
        ("app_startup", 0, 3, "2024-01-02 01:00", startup("b", "2024-01-01 08:00")),
        ("app_startup", 0, 4, "2024-01-02 02:00", startup("c", "2024-01-02 01:00")),
        ("app_startup", 0, 5, "2024-01-03 02:00", startup("a", "2024-01-02 03:00")),
    ]
    msgs = log_messages(spark, rows)
    seen = spark.createDataFrame([("2024-01-02", "c")], "date string, mid string").select(
        F.col("date").cast("date"), "mid"
    )
    loads.replay_daily_loads(msgs, seen, f"{scratch}/seen", f"{scratch}/dau")
    got = sorted((str(r.date), r.mid, str(r.load_day), r.ts) for r in loads.replay_result(spark, f"{scratch}/dau").collect())
    want = sorted((str(r.date), r.mid, str(r.load_day), r.ts) for r in loads.replay_equivalent(msgs, seen).collect())
    assert got == want
    assert ("2024-01-01", "b", "2024-01-01", ms("2024-01-01 10:00")) in got


def test_seen_set_merge_is_idempotent(spark):
    ups = startups(dedup_messages(spark))
    seen = spark.createDataFrame([], "date date, mid string")
    once = activity.merge_seen_devices(seen, ups)
    twice = activity.merge_seen_devices(once, ups)
    assert once.count() == twice.count() == 9


def test_business_zone_moves_the_day(spark):
    # 2024-01-01 20:30 UTC is 2024-01-02 04:30 in a UTC+8 zone.
    rows = [("app_startup", 0, 1, "2024-01-01 21:00", startup("a", "2024-01-01 20:30"))]
    utc = startups(log_messages(spark, rows)).first()
    local = startups(log_messages(spark, rows), zone="Asia/Shanghai").first()
    assert (str(utc.date), utc.hour, utc.minute) == ("2024-01-01", "20", "30")
    assert (str(local.date), local.hour, local.minute) == ("2024-01-02", "04", "30")
    assert local.ts == utc.ts
