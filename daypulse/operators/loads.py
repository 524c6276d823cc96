"""DAU table loads: full batch, single-day rebuild, incremental and replayed daily loads.

Each load writes the DAU table partitioned by ``date``. Loads that must also
update the seen-device set compute their new rows once, cut the lineage with
a reliable ``checkpoint()`` in the shared checkpoint folder, and feed both
writes from it, so a lost executor can neither drop nor double rows between
the two writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.functions import timeparts as tp
from daypulse.operators import activity
from daypulse.operators.applog import parse_startups
from daypulse.session import stable
from daypulse.sources import sinks

STARTUP_QUARANTINE = ["kafka_partition", "kafka_offset", "kafka_time", "reason"]
# Load id of the pairs a seen-device table starts with.
INITIAL_LOAD = "initial"


def load_dau_table(messages: DataFrame, dau_path: str, quarantine_path: str | None = None) -> None:
    """Parse start-up messages, quarantine invalid ones with their reason, and
    write one row per device-day to the DAU table.

    Days present in the input are replaced, others untouched, so a rerun over
    the same messages leaves the table unchanged. The input must hold all
    start-ups of its days; ``incremental_load`` adds part of a day.
    """
    parsed = parse_startups(messages)
    if quarantine_path:
        parsed = stable(parsed)
        day = tp.utc_date(F.unix_millis("kafka_time")).alias("date")
        bad = parsed.where(F.col("reason").isNotNull()).select(*STARTUP_QUARANTINE, day)
        sinks.overwrite_days(bad, quarantine_path)
    good = parsed.where(F.col("reason").isNull())
    sinks.overwrite_days(activity.first_startup_per_device_day(good), dau_path)


def rebuild_dau_day(messages: DataFrame, day, dau_path: str) -> None:
    """Recompute one day of the DAU table from all its start-ups; other days stay as they are.

    The day filter sits right after parsing, so only that day's start-ups
    reach the shuffle. A day without start-ups ends up empty.
    """
    good = parse_startups(messages).where(
        F.col("reason").isNull() & (F.col("date") == F.lit(day).cast("date"))
    )
    sinks.replace_day(activity.first_startup_per_device_day(good), dau_path, day)


def create_seen_table(seen: DataFrame, seen_path: str) -> None:
    """Start a seen-device table from existing ``(date, mid)`` pairs."""
    sinks.overwrite_load(seen.select("mid", "date").distinct(), seen_path, INITIAL_LOAD)


def read_seen_table(spark: SparkSession, seen_path: str) -> DataFrame:
    return sinks.scan(spark, seen_path, sinks.SEEN_TABLE, ["date", "mid"])


def read_dau_table(spark: SparkSession, dau_path: str) -> DataFrame:
    return sinks.scan(spark, dau_path, sinks.DAU_TABLE, activity.DAU_COLUMNS)


def incremental_load(startups: DataFrame, seen_path: str, dau_path: str, load_id: str) -> DataFrame:
    """Add start-ups of devices not yet counted that day, then record them as seen.

    ``startups`` are valid start-ups. Returns the added rows (read from the
    checkpoint). Both tables keep ``load_id``. A load looks only at pairs that
    other loads have added and replaces its own, so one that stopped halfway
    can simply run again under its id. Only the seen set's partitions of the
    load's days are read.
    """
    # Reduce to one row per device-day first (partial aggregation collapses
    # a hot device before any shuffle), then drop the pairs already seen:
    # the anti join then carries one row per key on each side.
    first = stable(activity.first_startup_per_device_day(startups))
    seen = sinks.scan(startups.sparkSession, seen_path, sinks.SEEN_TABLE).where(F.col("load_id") != load_id)
    rows = stable(activity.drop_seen_devices(first, sinks.on_days_of(seen, first)))
    sinks.overwrite_load(rows, dau_path, load_id)
    sinks.overwrite_load(rows.select("mid", "date"), seen_path, load_id)
    return rows


def replay_daily_loads(messages: DataFrame, seen: DataFrame, seen_path: str, dau_path: str,
                       arrivals_path: str | None = None) -> None:
    """Replay arrivals one UTC load day (day of ``kafka_time``) at a time.

    Starting from ``seen``, each load day runs ``incremental_load`` on the
    start-ups that arrived that day, in day order, so each load sees the
    seen set left by the one before. The load day is the load's id in the
    DAU table.

    Valid start-ups are parsed once and written as a table partitioned by
    load day (at ``arrivals_path``, by default beside the seen table), so
    each load reads only its own partition. The distinct load
    days are a calendar-bounded list (one per day of arrivals), the only
    thing brought to the driver.
    """
    spark = messages.sparkSession
    create_seen_table(seen, seen_path)
    arrivals_path = arrivals_path or seen_path + "_arrivals"
    arrived = (
        parse_startups(messages)
        .where(F.col("reason").isNull())
        .drop("reason")
        .withColumn("load_day", tp.utc_date(F.unix_millis(F.col("kafka_time"))))
    )
    arrived.write.mode("overwrite").partitionBy("load_day").parquet(arrivals_path)
    stored = spark.read.schema(arrived.schema).parquet(arrivals_path)
    days = [r.load_day for r in stored.select("load_day").distinct().orderBy("load_day").collect()]
    for day in days:
        todays = stored.where(F.col("load_day") == F.lit(day)).drop("load_day")
        incremental_load(todays, seen_path, dau_path, str(day))


def replay_result(spark: SparkSession, dau_path: str) -> DataFrame:
    """Rows appended by ``replay_daily_loads``: ``(date, mid, load_day, ts)``."""
    rows = sinks.scan(spark, dau_path, sinks.DAU_TABLE + ", load_id STRING")
    return rows.select("date", "mid", F.col("load_id").cast("date").alias("load_day"), "ts")


def replay_equivalent(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Set-based form of the daily replay, in one pass.

    A pair not in ``seen`` is appended on the earliest load day among its
    start-ups, with the smallest ``(ts, kafka_partition, kafka_offset)`` of
    that day's start-ups. Used to check the replay.
    """
    arrived = (
        parse_startups(messages)
        .where(F.col("reason").isNull())
        .withColumn("load_day", tp.utc_date(F.unix_millis(F.col("kafka_time"))))
    )
    first = F.min(F.struct("load_day", "ts", "kafka_partition", "kafka_offset")).alias("_f")
    reduced = arrived.groupBy("date", "mid").agg(first).select("date", "mid", "_f.load_day", "_f.ts")
    return activity.drop_seen_devices(reduced, seen)

