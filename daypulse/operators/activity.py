"""Daily active devices: first start-up per device-day, seen-device sets, new devices.

Skew: one device may send a third of all logs. Every per-device step here is
an aggregate (``min`` of a struct, ``groupBy().agg``) rather than a
window over the device's rows, so each map task collapses a hot device to
one row before the shuffle (partial aggregation), and no task ever holds one
device's full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.functions import timeparts as tp
from daypulse.operators.applog import STARTUP_DIMENSIONS

# Columns of the DAU table, in order.
DAU_COLUMNS = [
    "date", "mid", *STARTUP_DIMENSIONS, "ts", "event_time", "hour", "minute",
    "kafka_partition", "kafka_offset",
]
DEVICE_DAY = ["date", "mid"]


def first_startup_per_device_day(startups: DataFrame, dimensions: list[str] = STARTUP_DIMENSIONS) -> DataFrame:
    """One row per ``(date, mid)``: the start-up with the smallest ``(ts, kafka_partition, kafka_offset)``.

    ``min`` over a struct ordered as ``(ts, kafka_partition, kafka_offset,
    ...)`` picks exactly that row and is computed partially on the map side,
    so repeats and hot devices shrink before the shuffle on ``(date, mid)``.
    Name the ``dimensions`` needed to carry no others through the shuffle.
    """
    first = F.min(F.struct("ts", "kafka_partition", "kafka_offset", *dimensions)).alias("_first")
    return (
        startups.groupBy(*DEVICE_DAY)
        .agg(first)
        .select(*DEVICE_DAY, "_first.*")
        .select(
            "date", "mid", *dimensions, "ts",
            tp.event_time(F.col("ts")).alias("event_time"),
            tp.utc_hour(F.col("ts")).alias("hour"),
            tp.utc_minute(F.col("ts")).alias("minute"),
            "kafka_partition", "kafka_offset",
        )
    )


def device_days(startups: DataFrame) -> DataFrame:
    """Distinct ``(date, mid)`` pairs with a start-up."""
    return startups.select(*DEVICE_DAY).distinct()


def first_seen_hours(startups: DataFrame) -> DataFrame:
    """Per device-day, the UTC hour of its smallest ``ts``: ``(date, mid, hour)``."""
    return (
        startups.groupBy(*DEVICE_DAY)
        .agg(F.min("ts").alias("first_ts"))
        .select(*DEVICE_DAY, tp.utc_hour(F.col("first_ts")).alias("hour"))
    )


def first_days(startups: DataFrame) -> DataFrame:
    """Per device, its first-ever start-up day: ``(mid, first_date)``."""
    return startups.groupBy("mid").agg(F.min("date").alias("first_date"))


def seen_devices(seen: DataFrame, day) -> DataFrame:
    """Devices already counted on ``day`` (a date or ``yyyy-MM-dd`` string)."""
    return seen.where(F.col("date") == F.lit(day).cast("date")).select("date", "mid")


def drop_seen_devices(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Start-ups whose device is not yet in the seen set of the start-up's own day.

    A left anti join on ``(date, mid)``. The seen set grows with history, so
    no broadcast is forced; adaptive execution broadcasts it only when its
    measured size is small.
    """
    return startups.join(seen.select(*DEVICE_DAY), on=DEVICE_DAY, how="left_anti")


def merge_seen_devices(seen: DataFrame, startups: DataFrame) -> DataFrame:
    """Set union of the seen pairs and the start-ups' ``(date, mid)`` pairs."""
    return seen.select(*DEVICE_DAY).unionByName(startups.select(*DEVICE_DAY)).distinct()
