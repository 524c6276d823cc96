"""Daily-active-device jobs over the landed start-up topic.

Each job reads ``log_messages`` (and, where named, ``dau_seen``) from
``tables_dir``. A start-up is a message of the start-up topic whose value is
a JSON object with type exactly ``'startup'``, a non-empty string ``mid`` and
an integer or digit-string ``ts`` (epoch ms); days and hours are UTC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.functions import timeparts as tp
from daypulse.operators import activity, loads, metrics
from daypulse.operators.applog import drop_copies, parse_startups, startups
from daypulse.session import work_folder
from daypulse.sources import tables

# The day single-day dashboards and rebuilds use unless told otherwise.
REPORT_DAY = "2026-03-10"
# A start-up reaching the topic more than this long after its ts is late.
LATE_AFTER_MS = 26 * 3_600_000


def _startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return startups(tables.log_messages(spark, tables_dir))


def dau_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the DAU table in batch: one row per device per UTC day, its earliest start-up.

    Invalid start-ups go to a quarantine folder with their reason; the table
    is written partitioned by date, replacing only the days loaded. Returns
    the written table.
    """
    base = work_folder(spark, "dau_batch_load")
    dau_path = os.path.join(base, "dau")
    loads.load_dau_table(tables.log_messages(spark, tables_dir), dau_path, os.path.join(base, "quarantine"))
    return loads.read_dau_table(spark, dau_path)


def dau_day_rebuild(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Rebuild one day of a DAU table from all of that day's start-ups.

    Only that day's partition is overwritten; the rows returned are the
    rebuilt day.
    """
    dau_path = os.path.join(work_folder(spark, "dau_day_rebuild"), "dau")
    loads.rebuild_dau_day(tables.log_messages(spark, tables_dir), day, dau_path)
    return loads.read_dau_table(spark, dau_path).where(F.col("date") == F.lit(day).cast("date"))


def startup_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct start-up-topic message, typed, with the first failed check as ``reason``."""
    parsed = parse_startups(tables.log_messages(spark, tables_dir))
    ms = F.col("ts")
    out = parsed.select(
        "topic", "kafka_partition", "kafka_offset", "reason", "mid", "uid", "ts", "date", "hour", "minute",
        F.when(ms.isNotNull(), tp.minute_text(ms)).alias("time_text"),
    )
    return drop_copies(out).drop("topic")


def startup_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up-topic messages the start-up parse rejects, counted by reason (copies once)."""
    parsed = parse_startups(tables.log_messages(spark, tables_dir))
    bad = parsed.where(F.col("reason").isNotNull()).select("topic", "kafka_partition", "kafka_offset", "reason")
    return drop_copies(bad).groupBy("reason").agg(F.count("*").alias("messages"))


def dau_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental DAU load against the seen-device set.

    Appends the earliest start-up of every device-day not yet in the seen
    set, then adds those pairs to the set. Returns the appended rows.
    """
    base = work_folder(spark, "dau_incremental_load")
    seen_path, dau_path = os.path.join(base, "seen"), os.path.join(base, "dau")
    loads.create_seen_table(tables.dau_seen(spark, tables_dir), seen_path)
    loads.incremental_load(_startups(spark, tables_dir), seen_path, dau_path, "full")
    return loads.read_dau_table(spark, dau_path)


def dau_daily_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay arrivals one UTC day at a time as successive incremental loads.

    Returns every appended ``(date, mid)`` with the load day that added it
    and the kept ``ts``.
    """
    base = work_folder(spark, "dau_daily_replay")
    dau_path = os.path.join(base, "dau")
    loads.replay_daily_loads(
        tables.log_messages(spark, tables_dir), tables.dau_seen(spark, tables_dir),
        os.path.join(base, "seen"), dau_path,
    )
    return loads.replay_result(spark, dau_path)


def seen_devices_for_day(spark: SparkSession, tables_dir: str, day: str = "2026-03-05") -> DataFrame:
    """Devices already counted on one day, from the seen-device set."""
    return activity.seen_devices(tables.dau_seen(spark, tables_dir), day)


def drop_seen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up messages whose device is not yet in the seen set of the start-up's own day."""
    ups = _startups(spark, tables_dir).select("topic", "kafka_partition", "kafka_offset", "date", "mid", "ts")
    kept = activity.drop_seen_devices(drop_copies(ups), tables.dau_seen(spark, tables_dir))
    return kept.select("kafka_partition", "kafka_offset", "date", "mid", "ts")


def merge_seen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seen-device set after adding every device-day found in the start-ups."""
    return activity.merge_seen_devices(tables.dau_seen(spark, tables_dir), _startups(spark, tables_dir))


def late_startup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: start-ups, late start-ups (over 26 h on the way), devices only late start-ups reveal, and the largest delay."""
    ups = drop_copies(
        _startups(spark, tables_dir).select(
            "topic", "kafka_partition", "kafka_offset", "date", "mid", "ts",
            (F.unix_millis("kafka_time") - F.col("ts")).alias("delay_ms"),
        )
    )
    late = F.col("delay_ms") > LATE_AFTER_MS
    per_device = ups.groupBy("date", "mid").agg(
        F.count("*").alias("n"),
        F.count_if(late).alias("n_late"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    return per_device.groupBy("date").agg(
        F.sum("n").alias("startups"),
        F.sum("n_late").alias("late"),
        F.count_if(F.col("n") == F.col("n_late")).alias("late_only_devices"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )


def dau_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users (and their devices) with a start-up per day."""
    ups = _startups(spark, tables_dir).where(F.col("uid").isNotNull() & (F.col("uid") != ""))
    users = metrics.distinct_count(ups, ["date"], "uid", "users")
    devices = metrics.distinct_count(ups, ["date"], "mid", "devices")
    return users.join(devices, "date", "full").select(
        "date", F.coalesce("users", F.lit(0)).alias("users"), F.coalesce("devices", F.lit(0)).alias("devices")
    )


# HLL sketch size: 2^14 buckets, about 0.8% relative standard error once a
# sketch leaves its exact (coupon list) mode.
HLL_LG_K = 14


def device_sketches(ups: DataFrame, keys: list[str]) -> DataFrame:
    """A mergeable HLL sketch of the devices per group (bounded size, combinable across days)."""
    return ups.groupBy(*keys).agg(F.hll_sketch_agg("mid", HLL_LG_K).alias("sketch"))


def _estimate(sketch: str) -> F.Column:
    return F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("double")


def dau_approx_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily active devices from per-day HLL sketches.

    Each map task builds partial sketches, so a hot device costs nothing
    extra, and the sketches could be stored and merged for longer spans.
    """
    sketches = device_sketches(_startups(spark, tables_dir), ["date"])
    return sketches.select("date", _estimate("sketch").alias("dau_estimate"))


def dau_approx_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per day and area (a device counts in every area it used)."""
    sketches = device_sketches(_startups(spark, tables_dir), ["date", "area"])
    return sketches.select("date", "area", _estimate("sketch").alias("devices_estimate"))


def dau_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices for every UTC day with a start-up."""
    return metrics.distinct_count(_startups(spark, tables_dir), ["date"], "mid", "dau")


def dau_total(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's daily active devices; a single row, 0 when the day has no start-up.

    The day filter is applied before the device dedup, so only that day's
    start-ups are shuffled.
    """
    d = F.lit(day).cast("date")
    ups = _startups(spark, tables_dir).where(F.col("date") == d)
    n = ups.select("mid").distinct().agg(F.count("*").alias("dau"))
    return n.select(d.alias("date"), "dau")


def dau_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per day by the UTC hour each was first seen that day; hours sum to the day's DAU."""
    return activity.first_seen_hours(_startups(spark, tables_dir)).groupBy("date", "hour").agg(
        F.count("*").alias("dau")
    )


def top_hour_buckets(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's first-seen hours ranked by device count (ties by hour); at most 24, none cut."""
    ups = _startups(spark, tables_dir).where(F.col("date") == F.lit(day).cast("date"))
    hours = activity.first_seen_hours(ups).groupBy("hour").agg(F.count("*").alias("dau"))
    ranked = metrics.top_n_per_group(hours, [], [F.desc("dau"), F.asc("hour")], 24)
    return ranked.select("hour", "dau", F.col("rank").cast("int").alias("rank"))


def dau_hour_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, an hour -> first-seen-device-count map."""
    hourly = dau_by_hour(spark, tables_dir)
    return metrics.hour_map(hourly, ["date"], "hour", "dau")


def _dau_by_dimension(spark: SparkSession, tables_dir: str, dim: str) -> DataFrame:
    first = activity.first_startup_per_device_day(_startups(spark, tables_dir), [dim])
    return first.groupBy("date", dim).agg(F.count("*").alias("devices"))


def dau_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days per day and area, the area taken from each device-day's earliest start-up."""
    return _dau_by_dimension(spark, tables_dir, "area")


def dau_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days per day and install channel (``ch`` of the earliest start-up)."""
    return _dau_by_dimension(spark, tables_dir, "ch")


def dau_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days per day and app version (``vs`` of the earliest start-up)."""
    return _dau_by_dimension(spark, tables_dir, "vs")


def dau_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days per day and app (``appid`` of the earliest start-up)."""
    return _dau_by_dimension(spark, tables_dir, "appid")


def dau_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days per day and platform (``os`` of the earliest start-up)."""
    return _dau_by_dimension(spark, tables_dir, "os")


def new_devices_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices counted on the day of their first-ever start-up."""
    firsts = activity.first_days(_startups(spark, tables_dir))
    return firsts.groupBy(F.col("first_date").alias("date")).agg(F.count("*").alias("new_mid"))


def new_devices(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Devices whose first-ever start-up falls on one day; a single row, 0 if none."""
    d = F.lit(day).cast("date")
    firsts = activity.first_days(_startups(spark, tables_dir).where(F.col("date") <= d))
    n = firsts.agg(F.count_if(F.col("first_date") == d).alias("new_mid"))
    return n.select(d.alias("date"), "new_mid")


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the devices first seen on each day, how many start up again 1 to 7 days later."""
    ups = _startups(spark, tables_dir)
    days = activity.device_days(ups)
    firsts = activity.first_days(ups)
    cohorts = firsts.groupBy(F.col("first_date").alias("cohort_date")).agg(F.count("*").alias("cohort"))
    # Each device-day within 7 days after its device's first day, tagged with the offset.
    returns = (
        days.join(firsts, "mid")
        .select(
            F.col("first_date").alias("cohort_date"),
            F.date_diff("date", "first_date").alias("day_n"),
        )
        .where(F.col("day_n").between(1, 7))
        .groupBy("cohort_date", "day_n")
        .agg(F.count("*").alias("retained"))
    )
    grid = cohorts.select("cohort_date", "cohort", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_n"))
    return grid.join(returns, ["cohort_date", "day_n"], "left").select(
        "cohort_date", F.col("day_n").cast("int").alias("day_n"), "cohort",
        F.coalesce("retained", F.lit(0)).alias("retained"),
    )


def active_days_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: number of active days, first and last active day."""
    days = activity.device_days(_startups(spark, tables_dir))
    return days.groupBy("mid").agg(
        F.count("*").alias("active_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def wau_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices active in the trailing seven days ending on each day with a start-up.

    Each device-day is fanned out to the seven windows it falls in (a fixed
    factor of 7, not a pair explosion), then devices are counted once per
    window end. Window ends without start-ups of their own are dropped.
    """
    days = activity.device_days(_startups(spark, tables_dir))
    active_dates = days.select("date").distinct()
    spread = days.select(
        "mid", F.explode(F.sequence(F.col("date"), F.date_add("date", 6))).alias("end_date")
    )
    wau = metrics.distinct_count(spread, ["end_date"], "mid", "wau")
    return wau.join(active_dates, wau.end_date == active_dates.date, "left_semi").select(
        F.col("end_date").alias("date"), "wau"
    )
