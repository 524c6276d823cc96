"""Change capture and the order table on hand-built rows."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from daypulse.operators import orders as ops
from daypulse.sources import tables

from .helpers import ts

ORDER_COLUMNS = ["id", "user_id", "total_amount", "create_time"]

# seq, database, table, event type, id, amount, create time; rows sharing a seq form one entry.
CHANGES = [
    (1, "shop", "order_info", "INSERT", "1", "10.10", "2024-01-01 09:00:00"),
    (1, "shop", "order_info", "INSERT", "2", "20.20", "2024-01-01 09:59:59"),
    (2, "shop", "order_info", "UPDATE", "1", "99.00", "2024-01-01 09:00:00"),
    (3, "shop", "order_info", "DELETE", "2", "20.20", "2024-01-01 09:59:59"),
    (4, "shop", "user_info", "INSERT", "7", "1.00", "2024-01-01 10:00:00"),
    (5, "other", "order_info", "INSERT", "8", "1.00", "2024-01-01 10:00:00"),
    (6, "shop", "order_info", "INSERT", None, None, None),
    (7, "shop", "order_info", "INSERT", "3", "5.00", "2024-01-01 23:59:59"),
    (8, "shop", "order_info", "INSERT", "4", "7.50", "2024-01-02 00:00:00"),
    (9, "shop", "order_info", "INSERT", "4", "7.50", "2024-01-02 00:00:00"),
    (10, "shop", "order_info", "INSERT", "5", "oops", "2024-01-02 01:00:00"),
]


def _image(order_id, amount, created):
    values = [order_id, "u" + order_id, amount, created]
    return [{"name": n, "value": v, "is_null": False} for n, v in zip(ORDER_COLUMNS, values)]


def change_entries(spark):
    entries = {}
    for seq, db, table, kind, oid, amount, created in CHANGES:
        e = entries.setdefault(seq, {"seq": seq, "db": db, "table": table, "kind": kind, "rows": []})
        if oid is not None:
            image = _image(oid, amount, created)
            e["rows"].append({"before": image if kind != "INSERT" else [], "after": image if kind != "DELETE" else []})
    data = [
        (e["seq"], "bin.1", e["seq"] * 10, ts("2024-01-03 00:00"), e["db"], e["table"], e["kind"], e["rows"])
        for e in entries.values()
    ]
    return spark.createDataFrame(data, tables.CHANGE_ENTRIES)


def test_capture_keeps_inserts_of_one_table(spark):
    captured = ops.capture_orders(ops.distinct_entries(change_entries(spark))).collect()
    assert len(captured) == 6
    assert sorted((r.seq, r.row_index) for r in captured) == [(1, 0), (1, 1), (7, 0), (8, 0), (9, 0), (10, 0)]
    for r in captured:
        assert set(r.message) == {"id", "userId", "totalAmount", "createTime"}
        assert r.order_id == r.message["id"]


def test_camel_case_and_sql_null(spark):
    image = [
        {"name": "total_amount", "value": "1.00", "is_null": False},
        {"name": "ORDER_comment", "value": "", "is_null": True},
        {"name": "id", "value": "9", "is_null": False},
        {"name": "out__trade_no", "value": "x", "is_null": False},
    ]
    data = [(1, "b", 1, ts("2024-01-01 00:00"), "shop", "order_info", "INSERT", [{"before": [], "after": image}])]
    row = ops.capture_orders(spark.createDataFrame(data, tables.CHANGE_ENTRIES)).first()
    assert row.message == {"totalAmount": "1.00", "orderComment": None, "id": "9", "outTradeNo": "x"}


def order_messages(spark, messages):
    data = [(0, i, ts(f"2024-01-03 00:{i:02d}"), v) for i, v in enumerate(messages)]
    return spark.createDataFrame(data, tables.ORDER_MESSAGES)


def test_order_facts_and_revenue(spark):
    captured = ops.capture_orders(ops.distinct_entries(change_entries(spark)))
    msgs = [json.dumps(r.message) for r in captured.orderBy("seq", "row_index").collect()]
    # Made-up malformed messages.
    msgs += ['{"id":"6","totalAmount":"1","createTime":"2024-01-01T00:00:01Z"}', '{"id":', '{"totalAmount":"1"}']
    parsed = ops.parse_order_messages(order_messages(spark, msgs))
    reasons = sorted(r.reason for r in parsed.where(F.col("reason").isNotNull()).collect())
    assert reasons == ["bad_amount", "bad_json", "bad_time", "no_id"]
    facts = ops.order_facts(order_messages(spark, msgs))
    assert facts.count() == 4
    by_day = {str(r.create_date): r.amount for r in facts.groupBy("create_date").agg(F.sum("total_amount").alias("amount")).collect()}
    assert by_day == {"2024-01-01": Decimal("35.30"), "2024-01-02": Decimal("7.50")}
    by_hour = {(str(r.create_date), r.create_hour): r.amount for r in
               facts.groupBy("create_date", "create_hour").agg(F.sum("total_amount").alias("amount")).collect()}
    assert by_hour[("2024-01-01", "09")] == Decimal("30.30") and by_hour[("2024-01-01", "23")] == Decimal("5.00")


def test_amount_forms(spark):
    # Made-up amounts: padded, empty, missing, comma decimal, too many digits, JSON null.
    amounts = ['" 12.30 "', '""', None, '"12,30"', '"1.234"', "null", '"7"']
    msgs = []
    for i, a in enumerate(amounts):
        body = {"id": str(i), "createTime": "2024-01-01 00:00:00"}
        text = json.dumps(body)
        if a is not None:
            text = text[:-1] + f', "totalAmount": {a}}}'
        msgs.append(text)
    got = {r.order_id: (r.reason, r.total_amount) for r in ops.parse_order_messages(order_messages(spark, msgs)).collect()}
    assert got["0"] == (None, Decimal("12.30"))
    assert got["1"] == (None, None) and got["2"] == (None, None) and got["5"] == (None, None)
    assert got["3"][0] == "bad_amount" and got["4"][0] == "bad_amount"
    assert got["6"] == (None, Decimal("7.00"))


def test_first_valid_message_wins(spark):
    msgs = [
        '{"id":"1","totalAmount":"oops","createTime":"2024-01-01 00:00:00"}',
        '{"id":"1","totalAmount":"2.00","createTime":"2024-01-01 00:00:00"}',
        '{"id":"1","totalAmount":"3.00","createTime":"2024-01-01 00:00:00"}',
    ]
    facts = ops.order_facts(order_messages(spark, msgs)).collect()
    assert len(facts) == 1 and facts[0].total_amount == Decimal("2.00")


def test_order_table_load_rerun_adds_nothing(spark, scratch):
    from daypulse.plans.orders import load_order_table

    msgs = [
        '{"id":"1","totalAmount":"2.00","createTime":"2024-01-01 00:00:00"}',
        '{"id":"1","totalAmount":"2.00","createTime":"2024-01-01 00:00:00"}',
        '{"id":"2","totalAmount":"x","createTime":"2024-01-02 00:00:00"}',
        '{"id":"3","createTime":"2024-01-02 05:00:00"}',
    ]
    table, quarantine = f"{scratch}/orders", f"{scratch}/quarantine"
    load_order_table(order_messages(spark, msgs), table, quarantine)
    load_order_table(order_messages(spark, msgs), table, quarantine)
    rows = spark.read.parquet(table).collect()
    assert sorted(r.order_id for r in rows) == ["1", "3"]
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["bad_amount"]


def test_order_batches_of_one_day_keep_the_earliest_message(spark, scratch):
    from daypulse.plans.orders import load_order_table

    order = '{"id":"%s","totalAmount":"%s","createTime":"2024-01-01 00:00:00"}'
    batches = [[(5, order % (1, 5)), (6, order % (2, 6))], [(3, order % (1, 3)), (7, order % (3, 7)), (8, "{bad")]]
    table, quarantine = f"{scratch}/orders", f"{scratch}/quarantine"
    for batch in [*batches, batches[0]]:
        rows = [(0, offset, ts(f"2024-01-03 00:0{offset}"), value) for offset, value in batch]
        load_order_table(spark.createDataFrame(rows, tables.ORDER_MESSAGES), table, quarantine)
    got = {r.order_id: int(r.total_amount) for r in spark.read.parquet(table).collect()}
    assert got == {"1": 3, "2": 6, "3": 7}
    assert spark.read.parquet(quarantine).count() == 1


def test_capture_publishes_json_messages(spark, scratch):
    from daypulse.plans.orders import write_capture

    captured = write_capture(ops.distinct_entries(change_entries(spark)), scratch, "1")
    published = [json.loads(r.value) for r in spark.read.parquet(f"{scratch}/topics").collect()]
    assert len(published) == captured.count() == 6
    assert sorted(m["id"] for m in published) == ["1", "2", "3", "4", "4", "5"]


def test_messages_keep_the_order_of_the_log_for_any_seq(spark):
    from daypulse.plans.orders import place_in_log

    ends = [-(1 << 63), -1, 0, 1, (1 << 32) - 1, 1 << 32, 10**15, (1 << 63) - 1]
    entries = [(seq, row) for seq in ends for row in (0, 1, (1 << 31) - 1)]
    places = spark.createDataFrame(entries, "seq BIGINT, row INT").select("seq", "row", *place_in_log("seq", "row")).collect()
    assert [(r.seq, r.row) for r in sorted(places, key=lambda r: (r.kafka_partition, r.kafka_offset))] == entries


def test_capture_publishes_entries_with_large_numbers(spark, scratch):
    from daypulse.plans.orders import write_capture

    entries = change_entries(spark).withColumn("seq", F.col("seq") + F.lit(10**15))
    assert write_capture(entries, scratch, "1").count() == spark.read.parquet(f"{scratch}/topics").count() == 6
