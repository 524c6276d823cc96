"""Hourly metrics kept current from the start-up and order streams.

The metric is exact: a device counts in the hour of its smallest ``ts`` of
the day, and each order id counts once, however late anything arrives. The
stream's state store keeps the smallest ``ts`` of each device-day and the
order ids seen, without expiry. What a micro-batch changes is added to one
table, ``changes``, partitioned by day: a device that turns up in an earlier
hour adds 1 there and takes 1 from the hour it was in. Adding up a day's
changes gives its metrics.

Every batch adds a small file to the days it changes. ``compact_days`` adds up what past days have so far, in the table
``days``, with the last batch that went into it; readers then need only the changes of later batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from daypulse.functions import timeparts as tp
from daypulse.operators import orders as order_ops
from daypulse.operators.applog import startups
from daypulse.session import stable
from daypulse.sources import sinks
from daypulse.streaming.sink import MICRO_BATCH

# The devices of a day are dealt into so many groups, each with one state and one call of Python in a batch.
DEVICE_GROUPS = 512
FIGURES = ["dau", "orders", "amount"]
CHANGES = "hour STRING, dau BIGINT, orders BIGINT, amount DECIMAL(18,2), date DATE, load_id BIGINT"
DAYS = "hour STRING, dau BIGINT, orders BIGINT, amount DECIMAL(18,2), last_batch BIGINT, date DATE"


def first_seen_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How new start-ups of some devices on one day change the hours they count in, each hour given by a ``ts``."""
    first = dict(zip(*state.get)) if state.exists else {}
    before = {}
    for batch in batches:
        for mid, ts in zip(batch["mid"].tolist(), batch["ts"].tolist()):
            known = first.get(mid)
            if known is None or ts < known:
                before.setdefault(mid, known)
                first[mid] = ts
    if before:
        state.update((list(first), list(first.values())))
        left = [ts for ts in before.values() if ts is not None]
        yield pd.DataFrame({"ts": [first[mid] for mid in before] + left, "dau": [1] * len(before) + [-1] * len(left)})


def changes(log_stream: DataFrame, order_stream: DataFrame) -> DataFrame:
    """What start-ups and orders change in the hourly metrics."""
    # Days go to Python as numbers: client clocks name years that its dates cannot hold.
    group = F.pmod(F.xxhash64("mid"), F.lit(DEVICE_GROUPS))
    ups = startups(log_stream).select(F.unix_date("date").alias("day"), group.alias("devices"), "mid", "ts")
    devices = ups.groupBy("day", "devices").applyInPandasWithState(
        first_seen_changes, "ts BIGINT, dau BIGINT", "mid ARRAY<STRING>, first_ts ARRAY<BIGINT>", "append", GroupStateTimeout.NoTimeout
    )
    valid = order_ops.parse_order_messages(order_stream).where(F.col("reason").isNull())
    orders = valid.dropDuplicates(["order_id"])
    return devices.select(
        tp.utc_hour(F.col("ts")).alias("hour"), "dau", F.lit(0).cast("bigint").alias("orders"),
        F.lit(0).cast("decimal(18,2)").alias("amount"), tp.utc_date(F.col("ts")).alias("date"),
    ).unionByName(orders.select(
        F.col("create_hour").alias("hour"), F.lit(0).cast("bigint").alias("dau"), F.lit(1).cast("bigint").alias("orders"),
        F.col("total_amount").alias("amount"), F.col("create_date").alias("date"),
    ))


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "hour").agg(*[F.sum(c).cast(t).alias(c) for c, t in zip(FIGURES, ("bigint", "bigint", "decimal(18,2)"))])


def metrics_stream(log_stream: DataFrame, order_stream: DataFrame, base: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start the hourly metrics stream over start-up and order messages.

    A batch writes one row per day and hour that it changes, under its own number: a batch that runs again after a stop replaces what it
    wrote. So ``base`` and ``checkpoint`` belong together.
    """

    def write(batch: DataFrame, number: int) -> None:
        sinks.overwrite_load(_hourly(batch), os.path.join(base, "changes"), str(number))

    writer = changes(log_stream, order_stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or MICRO_BATCH)).start()


def _figures(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sums of compacted days and of the changes since."""
    changed = spark.read.schema(CHANGES).parquet(os.path.join(base, "changes"))
    path = os.path.join(base, "days")
    if not sinks.exists(spark, path):
        return _hourly(changed)
    days = spark.read.schema(DAYS).parquet(path)
    done = days.select("date", "last_batch").distinct()
    later = changed.join(done, "date", "left").where(F.col("load_id") > F.coalesce("last_batch", F.lit(-1)))
    return _hourly(days.select("date", "hour", *FIGURES).unionByName(later.select("date", "hour", *FIGURES)))


def compact_days(spark: SparkSession, base: str, before: str) -> None:
    """Add up the changes of all days before ``before``; their figures stay the same, and late changes still count.

    Run it between batches of the stream, or while it is stopped.
    """
    last = spark.read.schema(CHANGES).parquet(os.path.join(base, "changes")).agg(F.max("load_id")).first()[0]
    past = _figures(spark, base).where(F.col("date") < F.lit(before).cast("date"))
    sinks.overwrite_days(stable(past.withColumn("last_batch", F.lit(last))), os.path.join(base, "days"))


def read_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The current hourly metrics: ``(date, hour, dau, amount)``; a filter on ``date`` reads only those days."""
    hours = _figures(spark, base).where("dau > 0 OR orders > 0")
    return hours.select("date", "hour", "dau", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"))
