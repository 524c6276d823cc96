"""User-action (event topic) jobs and landed-topic health reports.

An event is a message of the event topic whose value is a JSON object with
type exactly ``'event'``, a non-empty string ``mid`` and an integer or
digit-string ``ts``. Whole-row copies (same topic, partition and offset)
count once; a retried value under a new offset is a new event.

Parsing is map-only and projects the few columns each job needs before the
copy-removal shuffle, so the shuffled rows are narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse.functions import jsonlog
from daypulse.functions import timeparts as tp
from daypulse.operators import histories, metrics
from daypulse.operators.applog import (
    EVENT_INTEGERS, EVENT_STRINGS, EVENT_TYPE, drop_copies, events, materialize, parse_app_logs, parse_events, parse_logs, startups, unpack,
)
from daypulse.sources import tables

EVENT_COLUMNS = [
    "kafka_partition", "kafka_offset", "mid", "uid", "os", "appid", "area", "evid",
    "pgid", "npgid", "itemid", "ts", "event_time", "date", "hour",
]
CLICK = "clickItem"
CART = "addCart"


def _events(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Distinct valid events, projected to ``columns`` before copies are removed."""
    topic = tables.log_messages(spark, tables_dir).where(F.col("topic") == tables.EVENT_TOPIC)
    strings, integers = ([c for c in some if c in columns] for some in (EVENT_STRINGS, EVENT_INTEGERS))
    ev = parse_app_logs(topic, EVENT_TYPE, strings, integers).where(F.col("reason").isNull())
    return drop_copies(ev.select("topic", "kafka_partition", "kafka_offset", *columns))


def event_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-topic messages the event parse rejects, counted by reason (copies once)."""
    parsed = parse_events(tables.log_messages(spark, tables_dir))
    bad = parsed.where(F.col("reason").isNotNull()).select("topic", "kafka_partition", "kafka_offset", "reason")
    return drop_copies(bad).groupBy("reason").agg(F.count("*").alias("messages"))


def event_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event topic typed as a table of user actions with UTC time parts."""
    cols = [c for c in EVENT_COLUMNS if c not in ("kafka_partition", "kafka_offset")]
    return _events(spark, tables_dir, cols).select(*EVENT_COLUMNS)


def event_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct devices per day and action type."""
    ev = _events(spark, tables_dir, ["date", "evid", "mid"])
    # A null evid is its own group, so both measures come from one aggregate
    # (a join on a null key would lose it).
    return ev.groupBy("date", "evid").agg(
        F.count("*").alias("events"), F.count_distinct("mid").alias("devices")
    )


def _clicks(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    ev = _events(spark, tables_dir, ["date", "evid", "itemid"])
    return (
        ev.where((F.col("evid") == CLICK) & F.col("itemid").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("clicks"))
    )


def item_event_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most clicked items of each day (ties by item id)."""
    clicks = _clicks(spark, tables_dir, ["date", "itemid"])
    ranked = metrics.top_n_per_group(clicks, ["date"], [F.desc("clicks"), F.asc("itemid")], 10)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "itemid", "clicks")


def item_top_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most clicked items over the whole period.

    Click counts per item are exact here (a partial hash aggregate followed
    by a take-ordered top ten), so the estimate has no error; the item
    space is what bounds the aggregate's state.
    """
    clicks = _clicks(spark, tables_dir, ["itemid"])
    top = metrics.top_n(clicks, [F.desc("clicks"), F.asc("itemid")], 10)
    return top.select("itemid", F.col("clicks").cast("double").alias("clicks_estimate"))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct devices per (page, next page) pair."""
    ev = _events(spark, tables_dir, ["pgid", "npgid", "mid"]).where(
        F.col("pgid").isNotNull() & F.col("npgid").isNotNull()
    )
    return ev.groupBy("pgid", "npgid").agg(
        F.count("*").alias("transitions"), F.count_distinct("mid").alias("devices")
    )


def events_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: events, distinct actions, first and last ts."""
    ev = _events(spark, tables_dir, ["date", "mid", "evid", "ts"])
    return ev.groupBy("date", "mid").agg(
        F.count("*").alias("events"), F.count_distinct("evid").alias("actions"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def item_cart_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicked item: devices that clicked it, and those that put it in the cart at or after their first click.

    The first click and the last cart event of a device tell whether any cart event followed a click, so clicks and cart
    events are never joined, and repeats don't matter.
    """
    ev = events(tables.log_messages(spark, tables_dir)).where(F.col("itemid").isNotNull() & F.col("evid").isin(CLICK, CART))
    per_device = ev.groupBy("itemid", "mid").agg(
        F.min(F.when(F.col("evid") == CLICK, F.col("ts"))).alias("first_click"),
        F.max(F.when(F.col("evid") == CART, F.col("ts"))).alias("last_cart"),
    )
    return per_device.where(F.col("first_click").isNotNull()).groupBy("itemid").agg(
        F.count("*").alias("clicked"), F.count_if(F.col("last_cart") >= F.col("first_click")).alias("carted")
    )


def shared_device_alerts(spark: SparkSession, tables_dir: str, users: int = 3, within_ms: int = 300_000) -> DataFrame:
    """Devices on which ``users`` or more users were active within ``within_ms``, per day: when first, and how many at most.

    A user counts from each log until ``within_ms`` after it. Counting up where a user's stretch begins and down where it ends gives the
    users at any moment. Time is cut into slots of ``within_ms``, and each slot also gets the logs of the one before: so
    a busy device is spread over its slots.
    """
    logs = parse_logs(tables.log_messages(spark, tables_dir), strings=["uid"]).where(F.col("reason").isNull() & (F.col("uid") != ""))
    slot = F.floor(F.col("ts") / within_ms)
    own = logs.select("mid", "uid", "ts").distinct().select("mid", "uid", "ts", slot.alias("home"), F.explode(F.array(slot, slot + 1)).alias("slot"))

    of_user = Window.partitionBy("mid", "slot", "uid").orderBy("ts")
    begins = F.coalesce(F.col("ts") - F.lag("ts").over(of_user) > within_ms, F.lit(True)).cast("int")
    ends = F.coalesce(F.lead("ts").over(of_user) - F.col("ts") > within_ms, F.lit(True)).cast("int")
    stretches = own.select("mid", "slot", "ts", (F.col("home") == F.col("slot")).alias("counts"), begins.alias("up"), ends.alias("down"))
    moments = stretches.select("mid", "slot", F.inline(F.array(
        F.struct(F.col("ts").alias("at"), F.col("up").alias("change"), F.col("counts").alias("is_log")),
        F.struct((F.col("ts") + within_ms + 1).alias("at"), (-F.col("down")).alias("change"), F.lit(False).alias("is_log")),
    )))
    until_now = Window.partitionBy("mid", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    active = moments.withColumn("users", F.sum("change").over(until_now)).where(F.col("is_log") & (F.col("users") >= users))
    return active.groupBy(tp.utc_date(F.col("at")).alias("date"), "mid").agg(F.min("at").alias("alert_ts"), F.max("users").alias("max_users"))


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of every device: a start-up with the actions that follow it until the next one.

    Actions before a device's first start-up form a row without ``start_ts``.
    """
    ups = startups(tables.log_messages(spark, tables_dir)).select("mid", "ts", F.col("ts").alias("start_ts"), F.lit(0).alias("n"))
    ev = _events(spark, tables_dir, ["mid", "ts"]).select("mid", "ts", F.lit(None).cast("bigint").alias("start_ts"), F.lit(1).alias("n"))
    parts = histories.by_latest_opening(
        ups.unionByName(ev), "mid", "ts", "start_ts", F.max("ts").alias("end_ts"), F.sum("n").alias("events")
    )
    return parts.groupBy("mid", "start_ts").agg(F.max("end_ts").alias("end_ts"), F.sum("events").alias("events"))


def orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: events, events of devices with no start-up that day, and those devices.

    Both topics are read in one pass, and a device-day is one row before days are summed up.
    """
    logs = parse_logs(tables.log_messages(spark, tables_dir)).where(F.col("reason").isNull())
    is_event = F.col("topic") == tables.EVENT_TOPIC
    device_days = drop_copies(logs.select("topic", "kafka_partition", "kafka_offset", "date", "mid")).groupBy("date", "mid").agg(
        F.count_if(is_event).alias("n"), F.bool_and(is_event).alias("orphan")
    )
    return device_days.where("n > 0").groupBy("date").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("orphan"), F.col("n"))), F.lit(0)).alias("orphan_events"),
        F.count_if("orphan").alias("orphan_devices"),
    )


def top_devices_by_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten devices sending the most messages on any topic, with their share."""
    messages = tables.log_messages(spark, tables_dir)
    parsed = materialize(
        messages, ["topic", "kafka_partition", "kafka_offset"], jsonlog.read_fields(F.col("value"), ["mid"]), "_f"
    )
    mids = unpack(
        parsed, ["topic", "kafka_partition", "kafka_offset"], jsonlog.field_kinds_and_texts(F.col("_f"), ["mid"])
    ).select(
        "topic", "kafka_partition", "kafka_offset",
        F.when(F.col("_ok"), jsonlog.as_string(F.col("mid__kind"), F.col("mid__text"))).alias("mid"),
    )
    mids = drop_copies(mids.where(F.col("mid").isNotNull() & (F.col("mid") != "")))
    per = mids.groupBy("mid").agg(F.count("*").alias("messages"))
    total = per.agg(F.sum("messages")).scalar()
    top = metrics.top_n(per, [F.desc("messages"), F.asc("mid")], 10)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "mid", "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed topic: rows, distinct messages, distinct values, copies and retries."""
    logs = tables.log_messages(spark, tables_dir).select("topic", "kafka_partition", "kafka_offset", "value")
    orders = tables.order_messages(spark, tables_dir).select(
        F.lit("orders").alias("topic"), "kafka_partition", "kafka_offset", "value"
    )
    landed = logs.unionByName(orders)
    # Values are compared through their SHA-256 digest and byte length, so
    # long values (several-KB traces) are not shuffled whole.
    fingerprint = F.struct(F.sha2("value", 256).alias("sha"), F.octet_length("value").alias("n"))
    # Copies of a message are equal. Reducing step by step needs one scan.
    messages = landed.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count("*").alias("rows"), F.first(F.when(F.col("value").isNotNull(), fingerprint)).alias("fp")
    )
    values = messages.groupBy("topic", "fp").agg(F.sum("rows").alias("rows"), F.count("*").alias("messages"))
    totals = values.groupBy("topic").agg(F.sum("rows").alias("rows"), F.sum("messages").alias("messages"), F.count("*").alias("values"))
    return totals.select(
        "topic", "rows", "messages", "values",
        (F.col("rows") - F.col("messages")).alias("repeated_rows"),
        (F.col("messages") - F.col("values")).alias("retried"),
    )
