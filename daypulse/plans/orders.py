"""Order jobs: change capture, the order table and revenue metrics.

Valid orders are order messages that are JSON objects with a non-empty
string ``id``, ``createTime`` exactly ``yyyy-MM-dd HH:mm:ss`` (UTC) and
``totalAmount`` missing, empty (null) or a decimal of at most two fraction
digits after trimming spaces. Each id counts once, from its earliest valid
message by arrival. Amounts are summed as exact decimals.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.functions import timeparts as tp
from daypulse.operators import histories, metrics, mirror, versions
from daypulse.operators import orders as ops
from daypulse.operators.applog import events, startups
from daypulse.session import stable, work_folder
from daypulse.sources import sinks, tables, topics

REPORT_DAY = "2026-03-10"
# Topic the captured order messages go to.
ORDER_TOPIC_NAME = "orders"

LATE_AFTER_MS = 3_600_000


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def _no_amount():
    return F.lit(None).cast("decimal(18,2)").alias("total_amount")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.order_facts(tables.order_messages(spark, tables_dir))


def place_in_log(seq: str, row_index: str) -> list[Column]:
    """Partition and offset of a message that sort like its place in the change log, for every ``seq`` there can be.

    The offset has room for the lower 32 bits of ``seq`` and for any row of an entry; the upper bits are the partition.
    """
    lower = F.col(seq).bitwiseAND(F.lit((1 << 32) - 1))
    offset = F.shiftleft(lower, 31).bitwiseOR(F.col(row_index).cast("bigint"))
    return [F.shiftright(seq, 32).cast("int").alias("kafka_partition"), offset.alias("kafka_offset")]


def write_capture(entries: DataFrame, base: str, load_id: str, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Publish captured order messages as JSON text to the order topic and quarantine undecodable rows.

    Both outputs come from one checkpointed pass over the entries. Running
    the load ``load_id`` again replaces its own output only. Returns the
    captured messages.
    """
    rows = stable(ops.capture_rows(entries))
    good = rows.where(F.col("reason").isNull())
    # Messages follow each other as in the change log, whatever time it gives.
    messages = good.select(
        F.lit(ORDER_TOPIC_NAME).alias("topic"), F.to_json("message").alias("value"), "date", *place_in_log("seq", "row_index"),
        F.lit(None).cast("timestamp").alias("kafka_time"),
    )
    topics.publish(messages, os.path.join(base, "topics"), load_id, fmt, options)
    bad = rows.where(F.col("reason").isNotNull()).select("seq", "row_index", "reason", "date")
    sinks.overwrite_load(bad, os.path.join(base, "quarantine"), load_id)
    return rows.drop("reason", "date")


def order_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted order rows of the change log as camelCase order messages; published to the order topic."""
    return write_capture(tables.change_entries(spark, tables_dir), work_folder(spark, "order_capture"), "full")


def order_capture_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted order rows that cannot form a message, per day and reason, over the current and the older change log."""
    logs = [tables.change_entries(spark, tables_dir), tables.change_history(spark, tables_dir)]
    current, older = (ops.capture_rejects(log) for log in logs)
    return current.unionByName(older).groupBy("date", "reason").agg(F.count("*").alias("rows"))


def load_order_table(messages: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Type order messages and load them as ``load_orders`` does."""
    load_orders(stable(ops.parse_order_messages(messages)), table_path, quarantine_path)


def load_orders(parsed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Quarantine bad messages, by their ``date`` or else their day of arrival, and add the orders to the table, one row per order id.

    The table is partitioned by ``create_date``. New ids are looked up on all
    stored days, because a message may name another day than the one before.
    Each id keeps its earliest message by arrival, so
    batches may come in any order and a rerun adds nothing.
    """
    bad = parsed.where(F.col("reason").isNotNull()).select(
        *ops.ARRIVAL, "reason", F.col("date") if "date" in parsed.columns else tp.utc_date(F.unix_millis("kafka_time")).alias("date")
    )
    sinks.merge_days(bad, quarantine_path, lambda rows: rows.dropDuplicates(["kafka_partition", "kafka_offset"]))
    columns = [*ops.ORDER_COLUMNS, *ops.ARRIVAL]
    valid = parsed.where(F.col("reason").isNull()).select("order_id", *columns)
    sinks.merge_keys(valid, table_path, "order_id", lambda rows: ops.first_per_order(rows, columns), "create_date")


def order_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the order table (one row per valid order id) and return it."""
    base = work_folder(spark, "order_table_load")
    table = os.path.join(base, "orders")
    load_order_table(tables.order_messages(spark, tables_dir), table, os.path.join(base, "quarantine"))
    return sinks.scan(spark, table, sinks.ORDER_TABLE, ["order_id", *ops.ORDER_COLUMNS])


def load_orders_by_arrival(messages: DataFrame, base: str) -> str:
    """Load messages one UTC day of arrival after the other, as a daily job would, and return the table's path.

    Messages are parsed once and stored by arrival day; each load reads its own day. Only the list of days comes to the driver.
    """
    spark, arrivals, table = messages.sparkSession, os.path.join(base, "arrivals"), os.path.join(base, "orders")
    parsed = ops.parse_order_messages(messages)
    arrived = parsed.withColumn("load_day", tp.utc_date(F.unix_millis("kafka_time")))
    sinks.overwrite_days(arrived, arrivals, "load_day")
    stored = spark.read.schema(arrived.schema).parquet(arrivals)
    for day in stored.select("load_day").distinct().orderBy("load_day").collect():
        load_orders(stored.where(F.col("load_day") == F.lit(day.load_day)), table, os.path.join(base, "quarantine"))
    return table


def order_table_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue from an order table loaded day by day, and how much of it later loads added."""
    table = load_orders_by_arrival(tables.order_messages(spark, tables_dir), work_folder(spark, "order_table_hours"))
    late = tp.utc_date(F.unix_millis("kafka_time")) > F.col("create_date")
    return sinks.scan(spark, table, sinks.ORDER_TABLE).groupBy("create_date", "create_hour").agg(
        F.coalesce(F.sum("total_amount"), _zero()).cast("decimal(18,2)").alias("amount"),
        F.coalesce(F.sum(F.when(late, F.col("total_amount"))), _zero()).cast("decimal(18,2)").alias("late_amount"),
    )


def order_table_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's order table as it is now, kept by applying every change in its log."""
    path = os.path.join(work_folder(spark, "order_table_mirror"), "orders")
    mirror.mirror_table(tables.change_entries(spark, tables_dir), path)
    return mirror.read_mirror(spark, path)


def order_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each shop order with the time it was valid."""
    path = os.path.join(work_folder(spark, "order_history_table"), "versions")
    versions.write_versions(tables.change_entries(spark, tables_dir), path)
    return versions.read_versions(spark, path).select("id", "version", "valid_from", "valid_to", *mirror.ORDER_COLUMNS[1:])


def purchase_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: users who started the app, then clicked an item, then filled the cart, then ordered.

    Of each step, a user's earliest time after the step before decides. So a step is one join with a single row per user and day.
    """
    logs = tables.log_messages(spark, tables_dir)
    started = startups(logs).select("date", "uid", F.col("ts").alias("ms"), F.lit(0).alias("step"))
    step = F.when(F.col("evid") == "clickItem", F.lit(1)).when(F.col("evid") == "addCart", F.lit(2))
    acted = events(logs).select("date", "uid", F.col("ts").alias("ms"), step.alias("step"))
    bought = _orders(spark, tables_dir).select("create_date", "user_id", F.unix_millis("create_time"), F.lit(3))
    steps = stable(started.union(acted).union(bought).where((F.col("uid") != "") & F.col("step").isNotNull()))

    reached = stable(steps.where("step = 0").groupBy("date", "uid").agg(F.min("ms").alias("since")))
    counted = reached.select("date", F.lit(0).alias("step"))
    for number in (1, 2, 3):
        later = steps.where(F.col("step") == number).join(reached, ["date", "uid"]).where("ms >= since")
        reached = stable(later.groupBy("date", "uid").agg(F.min("ms").alias("since")))
        counted = counted.union(reached.select("date", F.lit(number)))
    names = ["started", "clicked", "carted", "ordered"]
    return counted.groupBy("date").agg(*[F.count_if(F.col("step") == n).alias(name) for n, name in enumerate(names)])


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per creation day and install channel of the app that the buyer last started before ordering.

    Orders without a user, or without an earlier start-up, have no channel.
    """
    ups = startups(tables.log_messages(spark, tables_dir)).where(F.col("uid") != "")
    orders = _orders(spark, tables_dir).select("user_id", "create_date", F.unix_millis("create_time").alias("ms"), "total_amount")
    no_opening = F.lit(None).cast("struct<ts: bigint, kafka_partition: int, kafka_offset: bigint, ch: string>")
    bought = orders.where(F.col("user_id") != "").select(F.col("user_id").alias("uid"), "ms", no_opening.alias("up"), F.lit(1).alias("n"), "total_amount")
    started = ups.select(
        "uid", F.col("ts").alias("ms"), F.struct("ts", "kafka_partition", "kafka_offset", "ch").alias("up"), F.lit(0).alias("n"), _no_amount()
    )
    per_start = histories.by_latest_opening(
        bought.unionByName(started), "uid", "ms", "up", F.sum("n").alias("orders"), F.sum("total_amount").alias("amount")
    )
    # An hour lies within one day.
    known = per_start.where("orders > 0").select(tp.utc_date(F.col("slice") * tp.MS_PER_HOUR).alias("create_date"), "up.ch", "orders", "amount")
    nobody = orders.where(F.coalesce("user_id", F.lit("")) == "").groupBy("create_date").agg(
        F.lit(None).cast("string").alias("ch"), F.count("*").alias("orders"), F.sum("total_amount").alias("amount")
    )
    return known.unionByName(nobody).groupBy("create_date", "ch").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("amount"), _zero()).cast("decimal(18,2)").alias("amount")
    )


def order_amount_total(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's revenue; a single row, 0.00 when the day has no order."""
    d = F.lit(day).cast("date")
    total = _orders(spark, tables_dir).where(F.col("create_date") == d).agg(
        F.coalesce(F.sum("total_amount"), _zero()).cast("decimal(18,2)").alias("amount")
    )
    return total.select(d.alias("create_date"), "amount")


def order_amount_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and number of orders per creation day."""
    return _orders(spark, tables_dir).groupBy("create_date").agg(
        F.coalesce(F.sum("total_amount"), _zero()).cast("decimal(18,2)").alias("amount"),
        F.count("*").alias("orders"),
    )


def order_amount_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per creation day and hour; hours of a day sum to the day."""
    return _orders(spark, tables_dir).groupBy("create_date", "create_hour").agg(
        F.coalesce(F.sum("total_amount"), _zero()).cast("decimal(18,2)").alias("amount")
    )


def order_hour_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day, an hour -> revenue map."""
    return metrics.hour_map(order_amount_by_hour(spark, tables_dir), ["create_date"], "create_hour", "amount")


def order_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages the order load rejects, counted by reason (copies once)."""
    parsed = ops.parse_order_messages(tables.order_messages(spark, tables_dir))
    bad = parsed.where(F.col("reason").isNotNull()).select("kafka_partition", "kafka_offset", "reason")
    return bad.dropDuplicates(["kafka_partition", "kafka_offset"]).groupBy("reason").agg(
        F.count("*").alias("messages")
    )


def order_late_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day: orders, orders over an hour late to the topic, and the largest delay."""
    parsed = ops.parse_order_messages(tables.order_messages(spark, tables_dir)).where(F.col("time_ok"))
    delayed = parsed.withColumn("delay_ms", F.unix_millis("kafka_time") - F.unix_millis("create_time"))
    kept = ops.first_per_order(delayed, ["create_date", "delay_ms"])
    return kept.groupBy("create_date").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("delay_ms") > LATE_AFTER_MS).alias("late_1h"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def revenue_by_user_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the highest revenue (ties by user id)."""
    per_user = _orders(spark, tables_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.coalesce(F.sum("total_amount"), _zero()).cast("decimal(18,2)").alias("amount"),
        F.count("*").alias("orders"),
    )
    top = metrics.top_n(per_user, [F.desc("amount"), F.asc("user_id")], 10)
    return top.select(F.col("rank").cast("int").alias("rank"), "user_id", "amount", "orders")


def new_buyers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users placing their first order on each day, and what they spent that day."""
    per_day = _orders(spark, tables_dir).where(F.col("user_id").isNotNull()).groupBy("user_id", "create_date").agg(
        F.coalesce(F.sum("total_amount"), _zero()).alias("spent")
    )
    first = per_day.groupBy("user_id").agg(F.min(F.struct("create_date", "spent")).alias("_f"))
    return first.groupBy(F.col("_f.create_date").alias("date")).agg(
        F.count("*").alias("new_buyers"),
        F.sum("_f.spent").cast("decimal(18,2)").alias("first_amount"),
    )


def order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order amount per creation day.

    ``percentile_approx`` keeps a bounded sketch per day (accuracy 10,000:
    rank error at most 0.01% of the day's count), so a day of any size fits
    in one task.
    """
    amounts = _orders(spark, tables_dir).where(F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9], 10000)
    return amounts.groupBy("create_date").agg(F.count("*").alias("orders"), q.alias("_q")).select(
        "create_date", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def cdc_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-log profile: entries, row images, empty entries and NULL after-image columns per table and change type."""
    entries = ops.distinct_entries(tables.change_entries(spark, tables_dir))
    nulls = F.aggregate(
        F.coalesce(F.col("rows"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.coalesce(F.size(F.filter(r["after"], lambda c: c["is_null"])), F.lit(0)),
    )
    n_rows = F.coalesce(F.size("rows"), F.lit(0))
    return entries.groupBy("database_name", "table_name", "event_type").agg(
        F.count("*").alias("entries"),
        F.sum(n_rows).cast("bigint").alias("rows"),
        F.count_if(n_rows == 0).alias("empty_entries"),
        F.sum(nulls).cast("bigint").alias("null_values"),
    )


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order status transitions recorded by updates: changes and distinct orders per (old, new)."""
    updates = ops.table_changes(tables.change_entries(spark, tables_dir), ops.UPDATE)
    rows = updates.select(F.explode("rows").alias("row"))
    pairs = rows.select(
        ops.image_value(F.col("row.before"), "order_status").alias("old_status"),
        ops.image_value(F.col("row.after"), "order_status").alias("new_status"),
        ops.image_value(F.col("row.after"), "id").alias("order_id"),
    )
    return pairs.groupBy("old_status", "new_status").agg(
        F.count("*").alias("changes"), F.count_distinct("order_id").alias("orders")
    )
