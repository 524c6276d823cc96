"""The mirrored order table and order loads that meet an id on several days."""

import pytest

from daypulse.operators.mirror import mirror_table, read_mirror
from daypulse.plans.orders import load_order_table
from daypulse.sources import tables

from .helpers import ts


def image(**columns):
    return [(name, value, value is None) for name, value in columns.items()]


def entry(seq, kind, *rows, table="order_info"):
    return (seq, "log", seq, ts("2024-01-01 00:00"), "shop", table, kind, list(rows))


CHANGES = [
    entry(1, "INSERT", ([], image(id="1", order_status="new")), ([], image(id="2", order_status="new")), ([], image(id="3", order_comment=None))),
    entry(2, "UPDATE", (image(id="1"), image(id="1", order_status="paid"))),
    entry(3, "DELETE", (image(id="2"), [])),
    entry(4, "UPDATE", (image(id="3"), image(id="4", order_status="moved"))),
    entry(5, "DELETE", (image(id="1"), []), table="order_detail"),
    entry(6, "INSERT", ([], image(order_status="no id")), ([], image(id="")), (None, None)),
    entry(7, "INSERT", ([], image(id="2", order_status="again") + [("order_status", "last", False)])),
    entry(8, "ALTER"),
]
MIRRORED = {"1": "paid", "2": "last", "4": "moved"}


@pytest.mark.parametrize("loads", [[CHANGES], [CHANGES, CHANGES], [CHANGES[4:], CHANGES[:5]], [[c] for c in reversed(CHANGES)]])
def test_mirror_has_the_last_change_of_each_order(spark, scratch, loads):
    """Loads may repeat, overlap or come in any order."""
    for changes in loads:
        mirror_table(spark.createDataFrame(changes, tables.CHANGE_ENTRIES), scratch + "/orders")
    rows = read_mirror(spark, scratch + "/orders").collect()
    assert len(rows) == 3 and {r.id: r.order_status for r in rows} == MIRRORED
    assert all(r.consignee is None for r in rows)


@pytest.mark.parametrize("batches", [[0, 1], [1, 0], [0, 1, 0]])
def test_an_order_id_is_kept_once_whatever_day_it_names(spark, scratch, batches):
    order = '{"id":"%s","totalAmount":"1","createTime":"2024-01-0%s 00:00:00"}'
    loads = [[(0, order % (1, 1)), (1, order % (2, 3))], [(2, order % (1, 2)), (3, order % (3, 3))]]
    for number in batches:
        rows = [(0, offset, ts(f"2024-01-05 00:0{offset}"), value) for offset, value in loads[number]]
        load_order_table(spark.createDataFrame(rows, tables.ORDER_MESSAGES), scratch + "/orders", scratch + "/quarantine")
    got = sorted((r.order_id, str(r.create_date)) for r in spark.read.parquet(scratch + "/orders").collect())
    assert got == [("1", "2024-01-01"), ("2", "2024-01-03"), ("3", "2024-01-03")]


def test_files_of_a_day_do_not_grow_with_the_tasks(spark, scratch):
    import glob

    order = '{"id":"%s","createTime":"2024-01-01 00:00:00"}'
    rows = [(0, i, ts("2024-01-05 00:00"), order % i) for i in range(200)]
    load_order_table(spark.createDataFrame(rows, tables.ORDER_MESSAGES).repartition(40), scratch + "/orders", scratch + "/quarantine")
    assert len(glob.glob(scratch + "/orders/create_date=2024-01-01/*.parquet")) == 1
