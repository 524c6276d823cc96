"""Sessions and channel revenue on hand-built rows, across hour borders."""

import json
import os

from daypulse.plans import actions, orders
from daypulse.sources import tables

from .helpers import log_messages, ms, startup, ts


def event(mid, when, **extra):
    return json.dumps({"type": "event", "mid": mid, "ts": ms(when), **extra})


def save(df, scratch, name):
    df.write.parquet(os.path.join(scratch, name + ".parquet"))


def test_sessions_last_across_hours(spark, scratch):
    rows = [
        ("app_event", 0, 0, event("a", "2024-01-01 08:59")),  # before the first start-up
        ("app_startup", 0, 0, startup("a", "2024-01-01 09:10")),
        ("app_event", 0, 1, event("a", "2024-01-01 09:10")),
        ("app_event", 0, 2, event("a", "2024-01-01 11:30")),  # nothing in the hour between
        ("app_event", 0, 3, event("a", "2024-01-03 11:29")),
        ("app_event", 0, 4, event("a", "2024-01-03 11:31")),
        ("app_startup", 0, 1, startup("a", "2024-01-03 11:30")),
        ("app_startup", 0, 2, startup("a", "2024-01-03 11:30")),  # same moment: one session
        ("app_startup", 0, 3, startup("a", "2024-01-03 11:45")),
        ("app_event", 0, 5, event("b", "2024-01-01 10:00")),
        ("app_event", 0, 6, event("b", "2024-01-01 13:00")),
        ("app_event", 0, 6, event("b", "2024-01-01 13:00")),  # a copy
    ]
    save(log_messages(spark, [(t, p, o, "2024-01-05 00:00", v) for t, p, o, v in rows]), scratch, "log_messages")
    got = {(r.mid, r.start_ts): (r.end_ts, r.events) for r in actions.device_sessions(spark, scratch).collect()}
    assert got == {
        ("a", None): (ms("2024-01-01 08:59"), 1),
        ("a", ms("2024-01-01 09:10")): (ms("2024-01-03 11:29"), 3),
        ("a", ms("2024-01-03 11:30")): (ms("2024-01-03 11:31"), 1),
        ("a", ms("2024-01-03 11:45")): (ms("2024-01-03 11:45"), 0),
        ("b", None): (ms("2024-01-01 13:00"), 2),
    }


def test_revenue_goes_to_the_latest_earlier_channel(spark, scratch):
    ups = [("u1", "09:00", "web"), ("u1", "09:30", "store"), ("u1", "12:00", None), ("u2", "10:00", "web"), ("", "08:00", "x")]
    rows = [("app_startup", 0, i, "2024-01-05 00:00", startup("m", f"2024-01-01 {t}", uid=u, ch=c)) for i, (u, t, c) in enumerate(ups)]
    save(log_messages(spark, rows), scratch, "log_messages")
    bought = [
        ("u1", "2024-01-01 08:59:59", "1"), ("u1", "2024-01-01 09:30:00", "2"), ("u1", "2024-01-01 11:59:59", "4"), ("u1", "2024-01-01 12:00:00", "8"),
        ("u2", "2024-01-02 10:00:00", "16"), ("u2", "2024-01-02 10:00:01", ""), ("", "2024-01-02 00:00:00", "32"), (None, "2024-01-02 00:00:00", "64"), ("u3", "2024-01-02 00:00:00", "128"),
    ]
    messages = [json.dumps({"id": str(i), "userId": u, "createTime": t, "totalAmount": a}) for i, (u, t, a) in enumerate(bought)]
    save(spark.createDataFrame([(0, i, ts("2024-01-05 00:00"), m) for i, m in enumerate(messages)], tables.ORDER_MESSAGES), scratch, "order_messages")
    got = {(str(r.create_date), r.ch): (r.orders, int(r.amount)) for r in orders.revenue_by_channel(spark, scratch).collect()}
    assert got == {
        ("2024-01-01", None): (2, 9), ("2024-01-01", "store"): (2, 6), ("2024-01-02", "web"): (2, 16), ("2024-01-02", None): (3, 224),
    }


def test_cart_after_click(spark, scratch):
    actions_of = [("a", "clickItem", "10:00"), ("a", "addCart", "09:00"), ("b", "clickItem", "10:00"), ("b", "addCart", "10:00"), ("c", "addCart", "10:00"), ("b", "clickItem", "11:00")]
    rows = [("app_event", 0, i, "2024-01-05 00:00", event(m, f"2024-01-01 {t}", evid=e, itemid=7)) for i, (m, e, t) in enumerate(actions_of)]
    save(log_messages(spark, rows), scratch, "log_messages")
    assert [tuple(r) for r in actions.item_cart_conversion(spark, scratch).collect()] == [(7, 2, 1)]
