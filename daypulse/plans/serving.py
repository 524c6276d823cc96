"""Dashboard reads over the owned tables instead of the raw topics.

The DAU table is partitioned by ``date`` and holds one row per device-day, and
the order table is partitioned by ``create_date`` with one row per order, so a
single-day metric reads one partition (partition pruning) and needs no
dedup. These are the reads a dashboard should serve from; the jobs in
``plans.activity`` and ``plans.orders`` compute the same figures from the raw
topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators import loads
from daypulse.plans.dashboard import SUMMARY_ROWS, _stack
from daypulse.sources import sinks


def _day(day) -> F.Column:
    return F.lit(day).cast("date")


def order_table(spark: SparkSession, path: str) -> DataFrame:
    return sinks.scan(spark, path, sinks.ORDER_TABLE)


def dau_total(spark: SparkSession, dau_path: str, day) -> DataFrame:
    """One day's daily actives: the row count of its DAU partition (0 if empty)."""
    rows = loads.read_dau_table(spark, dau_path).where(F.col("date") == _day(day))
    return rows.agg(F.count("*").alias("dau")).select(_day(day).alias("date"), "dau")


def dau_by_hour(spark: SparkSession, dau_path: str, day) -> DataFrame:
    """One day's devices by first-seen hour (each DAU row holds its device's earliest start-up)."""
    rows = loads.read_dau_table(spark, dau_path).where(F.col("date") == _day(day))
    return rows.groupBy("hour").agg(F.count("*").alias("dau"))


def new_devices(spark: SparkSession, dau_path: str, day) -> DataFrame:
    """Devices whose first DAU row is on ``day``; only partitions up to ``day`` are read."""
    rows = loads.read_dau_table(spark, dau_path).where(F.col("date") <= _day(day))
    firsts = rows.groupBy("mid").agg(F.min("date").alias("first_date"))
    return firsts.agg(F.count_if(F.col("first_date") == _day(day)).alias("new_mid")).select(
        _day(day).alias("date"), "new_mid"
    )


def order_amount(spark: SparkSession, orders_path: str, day) -> DataFrame:
    """One day's revenue from its order-table partition (0.00 if empty)."""
    rows = order_table(spark, orders_path).where(F.col("create_date") == _day(day))
    return rows.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("amount")
    ).select(_day(day).alias("create_date"), "amount")


def order_amount_by_hour(spark: SparkSession, orders_path: str, day) -> DataFrame:
    """One day's revenue by creation hour, from its order-table partition."""
    rows = order_table(spark, orders_path).where(F.col("create_date") == _day(day))
    zero = F.lit(0).cast("decimal(18,2)")
    return rows.groupBy("create_hour").agg(F.coalesce(F.sum("total_amount"), zero).cast("decimal(18,2)").alias("amount"))


def realtime_total(spark: SparkSession, dau_path: str, orders_path: str, day) -> DataFrame:
    """The three-row dashboard summary of one day, served from the owned tables."""
    values = {
        "dau": dau_total(spark, dau_path, day).select("dau").scalar(),
        "new_mid": new_devices(spark, dau_path, day).select("new_mid").scalar(),
        "order_amount": order_amount(spark, orders_path, day).select("amount").scalar(),
    }
    assert [k for _, k, _ in SUMMARY_ROWS] == list(values)
    return spark.range(1).select(_stack(values).alias("r")).select("r.*")
