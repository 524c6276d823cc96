"""Streaming jobs over a hand-built file stream, one file per micro-batch, across a restart."""

import json
import os
import time

from pyspark.sql import functions as F

from daypulse.sources import tables
from daypulse.streaming import metrics

from .helpers import ms, startup, ts

ONCE = {"availableNow": True}

# (batch, offset, mid, time): the daily dedup fixture, landed in six batches.
ARRIVALS = [
    (0, 1, "a", "2024-01-01 09:10"), (0, 2, "a", "2024-01-01 09:05"), (0, 3, "b", "2024-01-01 10:00"),
    (1, 4, "a", "2024-01-01 08:00"), (1, 5, "a", "2024-01-01 15:00"), (1, 6, "c", "2024-01-01 23:59"),
    (1, 7, "c", "2024-01-02 00:01"), (2, 8, "d", "2024-01-01 22:00"), (2, 9, "a", "2024-01-02 07:00"),
    (3, 10, "a", "2024-01-05 12:00"), (4, 11, "b", "2024-01-05 13:00"), (5, 12, "e", "2024-01-01 12:00"),
    (5, 13, "a", "2024-01-01 20:00"),
]


def land(spark, landing, batches):
    for b in batches:
        rows = [("app_startup", 0, o, ts(t), startup(m, t)) for bb, o, m, t in ARRIVALS if bb == b]
        df = spark.createDataFrame(rows, tables.LOG_MESSAGES)
        df.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)


def run(spark, landing, start):
    stream = spark.readStream.schema(tables.LOG_MESSAGES).option("maxFilesPerTrigger", 1).parquet(landing)
    q = start(stream)
    q.awaitTermination()
    return q


def keys(spark, path):
    return sorted((str(r.date), r.mid) for r in spark.read.parquet(path).collect())


def test_metrics_stream_uses_smallest_ts_hour(spark, scratch):
    landing, orders_landing = os.path.join(scratch, "landing"), os.path.join(scratch, "orders")
    land(spark, landing, [0, 1, 2, 3, 4, 5])
    orders = [
        (0, 1, ts("2024-01-01 10:00"), '{"id":"1","totalAmount":"10.10","createTime":"2024-01-01 09:00:00"}'),
        (0, 2, ts("2024-01-01 10:05"), '{"id":"1","totalAmount":"10.10","createTime":"2024-01-01 09:00:00"}'),
        (0, 3, ts("2024-01-01 10:06"), '{"id":"2","totalAmount":"5.00","createTime":"2024-01-01 09:30:00"}'),
    ]
    spark.createDataFrame(orders, tables.ORDER_MESSAGES).coalesce(1).write.parquet(orders_landing)
    logs = spark.readStream.schema(tables.LOG_MESSAGES).option("maxFilesPerTrigger", 1).parquet(landing)
    ords = spark.readStream.schema(tables.ORDER_MESSAGES).parquet(orders_landing)
    base = os.path.join(scratch, "state")
    q = metrics.metrics_stream(logs, ords, base, os.path.join(scratch, "ckpt"), trigger=ONCE)
    q.awaitTermination()
    got = {(str(r.date), r.hour): (r.dau, float(r.amount)) for r in metrics.read_metrics(spark, base).collect()}
    jan1 = {h: v for (d, h), v in got.items() if d == "2024-01-01"}
    assert jan1 == {"08": (1, 0.0), "09": (0, 15.1), "10": (1, 0.0), "12": (1, 0.0), "22": (1, 0.0), "23": (1, 0.0)}
    assert sum(v[0] for v in got.values()) == 9


def test_metrics_stream_survives_clocks_in_microseconds(spark, scratch):
    micros = json.dumps({"type": "startup", "mid": "m", "ts": ms("2026-03-10 12:00") * 1000})
    usual = startup("m", "2026-03-10 12:00")
    os.makedirs(scratch + "/orders")
    ords = spark.readStream.schema(tables.ORDER_MESSAGES).parquet(scratch + "/orders")
    rows = [[("app_startup", 0, n, ts("2026-03-10 12:00"), value)] for n, value in enumerate([micros, usual, micros])]
    lagging(spark, scratch + "/m", tables.LOG_MESSAGES, rows, lambda s: metrics.metrics_stream(s, ords, scratch + "/m/state", scratch + "/m/c", trigger=ONCE))
    got = metrics.read_metrics(spark, scratch + "/m/state").select(F.year("date").alias("year"), "dau").collect()
    assert sorted((r.year, r.dau) for r in got) == [(2026, 1), (58158, 1)]


def lagging(spark, folder, schema, batches, start):
    """Drain ``batches`` one after another, each in a run of its own that resumes the last."""
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder + "/in")
        start(spark.readStream.schema(schema).parquet(folder + "/in")).awaitTermination()


def test_compacted_days_keep_their_figures_and_take_late_changes(spark, scratch):
    order = '{"id":"%s","totalAmount":"2.50","createTime":"2024-01-01 09:00:00"}'
    os.makedirs(scratch + "/orders")

    def more(number, logs):
        rows = [("app_startup", 0, 10 * number + i, ts("2024-01-03 00:00"), startup(m, t)) for i, (m, t) in enumerate(logs)]
        spark.createDataFrame([(0, number, ts("2024-01-03 00:00"), order % number)], tables.ORDER_MESSAGES).coalesce(1).write.mode("append").parquet(scratch + "/orders")
        ords = spark.readStream.schema(tables.ORDER_MESSAGES).parquet(scratch + "/orders")
        lagging(spark, scratch, tables.LOG_MESSAGES, [rows], lambda s: metrics.metrics_stream(s, ords, scratch + "/m", scratch + "/c", trigger=ONCE))

    def figures():
        return {(str(r.date), r.hour): (r.dau, float(r.amount)) for r in metrics.read_metrics(spark, scratch + "/m").collect()}

    more(1, [("a", "2024-01-01 10:00"), ("b", "2024-01-01 10:30"), ("a", "2024-01-02 08:00")])
    more(2, [("c", "2024-01-01 10:00")])
    before = figures()
    assert before == {("2024-01-01", "09"): (0, 5.0), ("2024-01-01", "10"): (3, 0.0), ("2024-01-02", "08"): (1, 0.0)}
    for _ in range(2):
        metrics.compact_days(spark, scratch + "/m", "2024-01-02")
        assert figures() == before
    more(3, [("b", "2024-01-01 09:59"), ("b", "2024-01-02 08:00")])
    after = {("2024-01-01", "09"): (1, 7.5), ("2024-01-01", "10"): (2, 0.0), ("2024-01-02", "08"): (2, 0.0)}
    assert figures() == after
    metrics.compact_days(spark, scratch + "/m", "2024-01-03")
    assert figures() == after


def test_devices_of_a_day_share_calls(spark, scratch, monkeypatch):
    """Python runs once for each group of devices, and every device still counts in its earliest hour."""
    monkeypatch.setattr(metrics, "DEVICE_GROUPS", 2)
    calls = spark.sparkContext.accumulator(0)
    work = metrics.first_seen_changes

    def counted(key, batches, state):
        calls.add(1)
        yield from work(key, batches, state)

    monkeypatch.setattr(metrics, "first_seen_changes", counted)
    logs, orders = os.path.join(scratch, "logs"), os.path.join(scratch, "orders")
    spark.createDataFrame([], tables.ORDER_MESSAGES).write.parquet(orders)
    for hour in ("09", "08"):  # half of the devices turn up again, an hour earlier
        time.sleep(0.05)
        rows = [("app_startup", 0, i, ts("2024-01-01 10:00"), startup(f"m{i}", f"2024-01-01 {hour}:00")) for i in range(0, 40, 1 if hour == "09" else 2)]
        spark.createDataFrame(rows, tables.LOG_MESSAGES).coalesce(1).write.mode("append").parquet(logs)
    streams = [spark.readStream.schema(s).option("maxFilesPerTrigger", 1).parquet(p) for s, p in ((tables.LOG_MESSAGES, logs), (tables.ORDER_MESSAGES, orders))]
    metrics.metrics_stream(*streams, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    got = {r.hour: r.dau for r in metrics.read_metrics(spark, os.path.join(scratch, "out")).collect()}
    assert got == {"08": 20, "09": 20}
    assert calls.value <= 4
