"""The whole way from raw collector bodies and database changes to the dashboard.

Each step reads only what the step before has stored: bodies become topic messages, messages become the tables of daily actives
and orders, and the figures come from these tables. Every write belongs to a named load or replaces whole days, so a run that
stopped halfway can start again, and running it twice adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators import intake as intake_ops
from daypulse.operators import loads
from daypulse.plans import intake, orders
from daypulse.session import work_folder
from daypulse.sources import sinks, tables, topics


def run_chain(requests: DataFrame, entries: DataFrame, base: str, load_id: str = intake.FULL_LOAD) -> None:
    """Take in bodies and changes, and bring the stored tables under ``base`` up to date.

    ``base`` gets, under ``logs`` and ``changes``, the topics and what was set aside on the way to them (``logs`` also the archive), the
    tables ``dau`` and ``orders``, and ``bad_startups`` and ``bad_orders`` with the messages that the tables could not take.
    """
    spark = requests.sparkSession
    logs, changes = os.path.join(base, "logs"), os.path.join(base, "changes")
    intake.write_intake(intake_ops.intake(requests), logs, load_id)
    orders.write_capture(entries, changes, load_id)

    startups = topics.read_landed(spark, os.path.join(logs, "topics"), intake.STARTUP_TOPIC_NAME)
    loads.load_dau_table(startups, os.path.join(base, "dau"), os.path.join(base, "bad_startups"))
    ordered = topics.read_landed(spark, os.path.join(changes, "topics"), orders.ORDER_TOPIC_NAME)
    orders.load_order_table(ordered, os.path.join(base, "orders"), os.path.join(base, "bad_orders"))


def hourly_figures(spark: SparkSession, base: str) -> DataFrame:
    """Per day and hour, from the stored tables: devices first seen that day, those never seen before, and revenue."""
    dau = loads.read_dau_table(spark, os.path.join(base, "dau")).select("date", "hour", "mid")
    first = dau.groupBy("mid").agg(F.min(F.struct("date", "hour")).alias("first")).select("first.*")
    sold = sinks.scan(spark, os.path.join(base, "orders"), sinks.ORDER_TABLE)
    none, one, free = F.lit(0).cast("bigint"), F.lit(1).cast("bigint"), F.lit(0).cast("decimal(18,2)")
    counted = dau.select("date", "hour", one.alias("dau"), none.alias("new_mid"), free.alias("amount"))
    new = first.select("date", "hour", none, one, free)
    revenue = sold.select("create_date", "create_hour", none, none, F.coalesce("total_amount", free))
    return counted.union(new).union(revenue).groupBy("date", "hour").agg(
        F.sum("dau").alias("dau"), F.sum("new_mid").alias("new_mid"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )


def dashboard_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly daily actives, new devices and revenue, built from raw bodies and the change log in one run."""
    base = work_folder(spark, "dashboard_from_raw")
    run_chain(tables.log_requests(spark, tables_dir), tables.change_entries(spark, tables_dir), base)
    return hourly_figures(spark, base)
