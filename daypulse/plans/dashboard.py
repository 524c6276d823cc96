"""Dashboard summary: daily actives, new devices and revenue per day.

The summary of a day is three ordered rows -- ``(1, 'dau', 'daily actives')``,
``(2, 'new_mid', 'new devices')``, ``(3, 'order_amount', 'revenue')`` -- with
the value as a double, and 0 when nothing falls on the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators import activity
from daypulse.operators import orders as order_ops
from daypulse.operators.applog import startups
from daypulse.sources import tables

REPORT_DAY = "2026-03-10"
# Summary rows: position, id and display name.
SUMMARY_ROWS = [
    (1, "dau", "daily actives"),
    (2, "new_mid", "new devices"),
    (3, "order_amount", "revenue"),
]


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def _stack(values: dict[str, Column]) -> Column:
    """One struct per summary row, in order, to be exploded into rows."""
    return F.explode(
        F.array(*[
            F.struct(
                F.lit(pos).cast("int").alias("position"), F.lit(key).alias("id"),
                F.lit(name).alias("name"), F.coalesce(values[key].cast("double"), F.lit(0.0)).alias("value"),
            )
            for pos, key, name in SUMMARY_ROWS
        ])
    )


def _daily_parts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-date daily actives, new devices and revenue.

    Daily actives and first days both come from the distinct device-days,
    so the start-ups are parsed and shuffled once and each device carries
    at most one row per active day into the first-day aggregate.
    """
    days = activity.device_days(startups(tables.log_messages(spark, tables_dir)))
    orders = order_ops.order_facts(tables.order_messages(spark, tables_dir))
    dau = days.groupBy("date").agg(F.count("*").alias("dau"))
    new = activity.first_days(days).groupBy(F.col("first_date").alias("date")).agg(F.count("*").alias("new_mid"))
    amount = orders.groupBy(F.col("create_date").alias("date")).agg(
        F.coalesce(F.sum("total_amount"), _zero()).cast("decimal(18,2)").alias("order_amount")
    )
    return dau, new, amount


def _one_day_devices(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    """One row: ``dau`` and ``new_mid`` of ``day`` from a single pass over start-ups up to that day.

    Per device: its first day (over history up to ``day``) and whether it was
    active on ``day``; later days are filtered out right after parsing.
    """
    d = F.lit(day).cast("date")
    ups = startups(tables.log_messages(spark, tables_dir)).where(F.col("date") <= d)
    per_device = ups.groupBy("mid").agg(
        F.min("date").alias("first_date"), F.max(F.col("date") == d).alias("active")
    )
    return per_device.agg(
        F.count_if(F.col("active")).alias("dau"), F.count_if(F.col("first_date") == d).alias("new_mid")
    )


def realtime_total(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Dashboard summary of one day as three ordered rows.

    Each measure is a scalar subquery, so the result has three rows even for
    an empty day. Devices are counted in one pass over start-ups up to the
    day; revenue reads the day's orders.
    """
    d = F.lit(day).cast("date")
    devices = _one_day_devices(spark, tables_dir, day)
    revenue = order_ops.order_facts(tables.order_messages(spark, tables_dir)).where(F.col("create_date") == d)
    both = devices.select(F.struct("dau", "new_mid")).scalar()
    values = {
        "dau": both.getField("dau"),
        "new_mid": both.getField("new_mid"),
        "order_amount": revenue.agg(F.sum("total_amount")).scalar(),
    }
    return spark.range(1).select(_stack(values).alias("r")).select("r.*")


def realtime_total_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard summary for every day with a start-up or an order: three rows per day."""
    dau, new, amount = _daily_parts(spark, tables_dir)
    days = dau.join(new, "date", "full").join(amount, "date", "full")
    rows = days.select("date", _stack({k: F.col(k) for _, k, _ in SUMMARY_ROWS}).alias("r"))
    return rows.select("date", "r.*")


def realtime_total_json(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's summary serialised as a JSON array of ``{id, name, value}`` objects, in order."""
    rows = realtime_total(spark, tables_dir, day)
    items = F.array_sort(F.collect_list(F.struct("position", "id", "name", "value")))
    summary = F.to_json(F.transform(items, lambda r: F.struct(r["id"].alias("id"), r["name"].alias("name"),
                                                               r["value"].alias("value"))))
    return rows.agg(summary.alias("summary"))


def revenue_per_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with start-ups or orders: daily actives, revenue, and revenue per daily active device."""
    dau, _, amount = _daily_parts(spark, tables_dir)
    days = dau.join(amount, "date", "full")
    d = F.coalesce(F.col("dau"), F.lit(0))
    a = F.coalesce(F.col("order_amount"), _zero()).cast("decimal(18,2)")
    return days.select(
        "date", d.alias("dau"), a.alias("amount"),
        F.when(d > 0, a.cast("double") / d).alias("arpdau"),
    )
