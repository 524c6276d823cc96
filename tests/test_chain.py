"""From raw bodies and changes to hourly figures, on hand-built rows."""

import json
import os
from urllib.parse import quote_plus

from daypulse.plans.chain import hourly_figures, run_chain
from daypulse.sources import tables

from .helpers import ms, ts


def body(**log):
    return "log=" + quote_plus(json.dumps(log))


def test_second_run_adds_nothing(spark, scratch):
    sent = [
        ("2024-01-01 09:50", body(type="startup", mid="a", ts=5)), ("2024-01-01 10:10", body(type="startup", mid="a")),
        ("2024-01-02 07:00", body(type="startup", mid="a")), ("2024-01-02 07:30", body(type="startup", mid="b")),
        ("2024-01-02 08:00", body(type="startup", mid="")), ("2024-01-02 08:00", body(type="event", mid="c")), ("2024-01-02 08:00", "log={"),
    ]
    requests = spark.createDataFrame([(i, text, ms(t)) for i, (t, text) in enumerate(sent)], tables.LOG_REQUESTS)

    def order(order_id, created, amount):
        return None, [("id", order_id, None), ("create_time", created, False), ("total_amount", amount, amount is None)]

    changes = [
        # The later entry ran earlier, but the log's order counts.
        (1, "2024-01-05 00:00", [order("1", "2024-01-02 07:00:00", "5.00"), order("1", "2024-01-02 07:00:00", "6.00"), order("", "2024-01-02 07:00:00", "1")]),
        (2, "2024-01-04 00:00", [order("1", "2024-01-02 07:00:00", "7.00"), order("2", "2024-01-03 23:00:00", None), (None, None)]),
    ]
    entries = spark.createDataFrame([(n, "f", n, ts(t), "shop", "order_info", "INSERT", rows) for n, t, rows in changes], tables.CHANGE_ENTRIES)
    for _ in range(2):
        run_chain(requests, entries, scratch)
        got = {(str(r.date), r.hour): (r.dau, r.new_mid, float(r.amount)) for r in hourly_figures(spark, scratch).collect()}
        assert got == {("2024-01-01", "09"): (1, 1, 0.0), ("2024-01-02", "07"): (2, 1, 5.0), ("2024-01-03", "23"): (0, 0, 0.0)}
        stored = {p: spark.read.parquet(os.path.join(scratch, p)) for p in ("logs/quarantine", "changes/quarantine", "bad_startups", "bad_orders", "logs/topics")}
        assert {p: df.count() for p, df in stored.items()} == {"logs/quarantine": 1, "changes/quarantine": 1, "bad_startups": 1, "bad_orders": 1, "logs/topics": 6}
        assert spark.read.text(os.path.join(scratch, "logs/archive")).count() == 6


def test_order_counts_by_its_first_entry_however_large_seq_is(spark, scratch):
    requests = spark.createDataFrame([], tables.LOG_REQUESTS)
    rows = [[(None, [("id", "1", False), ("create_time", "2024-01-02 07:00:00", False), ("total_amount", amount, False)])] for amount in ("5.00", "6.00", "7.00")]
    places = [1 << 40, (1 << 40) + 1, (1 << 62)]
    entries = [(seq, "f", 1, ts("2024-01-05 00:00"), "shop", "order_info", "INSERT", row) for seq, row in zip(places, rows)]
    run_chain(requests, spark.createDataFrame(entries[::-1], tables.CHANGE_ENTRIES), scratch)
    assert [(r.hour, float(r.amount)) for r in hourly_figures(spark, scratch).collect()] == [("07", 5.0)]
