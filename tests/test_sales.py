"""The wide sales table against a plain loop over the change log, in several batches and after a restart."""

import os

from daypulse.sources import tables
from daypulse.streaming import sales

from .helpers import ts


def image(**columns):
    return [(name, value, value is None) for name, value in columns.items()]


def entry(seq, table, *rows, kind="INSERT", day="01", database="shop"):
    return (seq, "log", seq, ts(f"2024-01-{day} 00:00"), database, table, kind, [([], row) for row in rows])


BATCHES = [
    [
        entry(1, "order_detail", image(id="a", order_id="1", sku_num="2"), image(id="b", order_id="2", sku_id=None), image(id="", order_id="1")),
        entry(2, "user_info", image(id="u", user_level="1")),
    ],
    [  # the order of a line from another day, and a line that was there before
        entry(3, "order_info", image(id="1", user_id="u", create_time="now"), image(id="1", user_id="v"), day="02"),
        entry(4, "order_detail", image(id="a", order_id="2"), image(id="c", order_id="1") + [("order_id", "3", False)], day="02"),
        entry(1, "order_detail", image(id="a", order_id="1", sku_num="2"), image(id="b", order_id="2", sku_id=None), image(id="", order_id="1")),
    ],
    [
        entry(5, "user_info", image(id="u", user_level="2"), image(id="u", user_level="3"), kind="UPDATE", day="03"),
        entry(6, "user_info", image(id="u", user_level="4"), kind="DELETE", day="03"),
        entry(7, "order_info", image(id="2", user_id="w"), day="03"),
        entry(8, "order_info", image(id="3", user_id="u"), day="03", database="test"),
        entry(9, "order_detail", image(id="d"), day="03"),
    ],
]
SALES = {
    ("a", "1", None, "2", None, "u", "now", "3"), ("b", "2", None, None, None, "w", None, None),
    ("c", "3", None, None, None, None, None, None), ("d", None, None, None, None, None, None, None),
}


def test_lines_are_completed_by_what_comes_later(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for batch in BATCHES:  # each run continues from the checkpoint of the one before
        spark.createDataFrame(batch, tables.CHANGE_ENTRIES).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(tables.CHANGE_ENTRIES).parquet(landing)
        query = sales.sales_detail_stream(stream, scratch + "/out", scratch + "/checkpoint", {"availableNow": True})
        query.awaitTermination()
    sales.add_changes(spark.createDataFrame(BATCHES[-1], tables.CHANGE_ENTRIES), scratch + "/out")  # a batch that runs again
    rows = [tuple(r) for r in sales.read_sales(spark, scratch + "/out").collect()]
    assert len(rows) == 4 and set(rows) == SALES


def plain_sales(entries):
    lines, orders, levels, seen = {}, {}, {}, set()
    for e in sorted(entries, key=lambda e: e.seq):
        if e.database_name != "shop" or e.seq in seen:
            continue
        seen.add(e.seq)
        for row in e.rows or []:
            value = {c.name: None if c.is_null else c.value for c in (row and row.after) or []}
            if value.get("id") and (e.table_name, e.event_type) == ("order_detail", "INSERT"):
                lines.setdefault(value["id"], value)
            elif value.get("id") and (e.table_name, e.event_type) == ("order_info", "INSERT"):
                orders.setdefault(value["id"], value)
            elif value.get("id") and e.table_name == "user_info" and e.event_type in ("INSERT", "UPDATE"):
                levels[value["id"]] = value.get("user_level")
    for key, line in lines.items():
        order = orders.get(line.get("order_id"), {})
        yield (key, *map(line.get, sales.LINE_COLUMNS), *map(order.get, sales.BUYER_COLUMNS), levels.get(order.get("user_id")))


def test_landed_changes_match_a_plain_loop(spark, data_dir, scratch):
    entries = tables.change_entries(spark, os.path.join(data_dir, "odd"))
    middle = entries.approxQuantile("seq", [0.5], 0.1)[0]
    for part in (entries.where(entries.seq <= middle), entries.where(entries.seq > middle)):
        sales.add_changes(part, scratch + "/out")
    rows = [tuple(r) for r in sales.read_sales(spark, scratch + "/out").collect()]
    want = set(plain_sales(entries.collect()))
    assert want and len(rows) == len(want) and set(rows) == want
