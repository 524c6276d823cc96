"""Log-collector intake jobs over ``log_requests`` (raw form bodies).

Every job first decodes bodies with ``operators.intake``; rows repeated
whole (same ``seq``) count once, while a client retry under a new ``seq``
is a separate request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.functions import timeparts as tp
from daypulse.operators import intake as ops
from daypulse.session import stable, work_folder
from daypulse.sources import sinks, tables, topics

# Topic names the intake publishes to.
STARTUP_TOPIC_NAME = "app_startup"
EVENT_TOPIC_NAME = "app_event"
# Load id of the jobs that take in a whole table at once.
FULL_LOAD = "full"


def _intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.intake(tables.log_requests(spark, tables_dir))


def _archive(good: DataFrame, base: str, load_id: str) -> None:
    """File stamped logs as JSON lines under their UTC day and load."""
    lines = good.select(F.col("stamped").alias("value"), "date")
    sinks.overwrite_load(lines, os.path.join(base, "archive"), load_id, fmt="text")


def write_intake(routed: DataFrame, base: str, load_id: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """Archive, publish and quarantine routed requests under ``base``.

    ``routed`` is the output of ``operators.intake.intake``; it is checkpointed
    first so that all three outputs come from the same stamped rows. The
    archive is JSON lines partitioned by UTC day; the topics get the stamped
    logs; quarantine keeps ``seq``, reason and receive time. ``load_id`` names
    the batch: other batches of the same day stay, and running a batch again
    replaces its own output. Returns the checkpointed routed rows.
    """
    routed = stable(routed)
    good = routed.where(F.col("route") != ops.QUARANTINE)
    _archive(good, base, load_id)
    messages = good.select(
        F.when(F.col("route") == ops.STARTUP_ROUTE, F.lit(STARTUP_TOPIC_NAME))
        .otherwise(F.lit(EVENT_TOPIC_NAME)).alias("topic"),
        F.col("stamped").alias("value"),
        F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"), tp.event_time(F.col("received_ms")).alias("kafka_time"),
        "date",
    )
    topics.publish(messages, os.path.join(base, "topics"), load_id, fmt, options)
    bad = routed.where(F.col("route") == ops.QUARANTINE).select("seq", "reason", "received_ms", "date")
    sinks.overwrite_load(bad, os.path.join(base, "quarantine"), load_id)
    return routed


def log_intake_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch intake: archive, publish to the start-up or event topic, or quarantine each request."""
    base = work_folder(spark, "log_intake_fanout")
    routed = write_intake(_intake(spark, tables_dir), base, FULL_LOAD)
    return routed.select("seq", "route", "reason", "ts", "log_type", "mid")


def log_form_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON app log carried in each body's ``log`` field, or the reason it cannot be read."""
    decoded = ops.decode_bodies(tables.log_requests(spark, tables_dir))
    return decoded.select("seq", "log", "reason").dropDuplicates(["seq"])


def log_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decodable log with ``ts`` set to the server receive time."""
    return _intake(spark, tables_dir).where(F.col("reason").isNull()).select("seq", "stamped")


def log_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic of each decodable log: ``startup`` for type exactly ``'startup'``, else ``event``."""
    return _intake(spark, tables_dir).where(F.col("reason").isNull()).select(
        "seq", F.col("route").alias("topic")
    )


def raw_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stamped log as one JSON line under its UTC receive day; written, then returned."""
    base = work_folder(spark, "raw_log_archive")
    good = stable(_intake(spark, tables_dir).where(F.col("reason").isNull()))
    _archive(good, base, FULL_LOAD)
    return good.select("date", "seq", F.col("stamped").alias("line"))


def log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies that cannot be decoded into a JSON object log, with the first failed check."""
    decoded = ops.decode_bodies(tables.log_requests(spark, tables_dir))
    return (
        decoded.where(F.col("reason").isNotNull())
        .select("seq", "reason", "received_ms")
        .dropDuplicates(["seq"])
    )


def intake_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC receive day, hour and outcome (start-up, event or quarantine)."""
    routed = _intake(spark, tables_dir)
    return routed.groupBy(
        "date", tp.utc_hour(F.col("received_ms")).alias("hour"), "route"
    ).agg(F.count("*").alias("logs"))


def retried_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of first receipt: distinct bodies, bodies sent under several seqs, and extra copies.

    Bodies are grouped through a SHA-256 digest plus byte length instead of
    the full text, so the shuffle carries short keys.
    """
    req = tables.log_requests(spark, tables_dir).where(F.col("body").isNotNull() & (F.col("body") != ""))
    keyed = req.select(
        "seq", "received_ms", F.sha2("body", 256).alias("_digest"), F.octet_length("body").alias("_len")
    ).dropDuplicates(["seq"])
    per_body = keyed.groupBy("_digest", "_len").agg(
        F.count("*").alias("copies"), F.min("received_ms").alias("first_ms")
    )
    return per_body.groupBy(tp.utc_date(F.col("first_ms")).alias("date")).agg(
        F.count("*").alias("bodies"),
        F.count_if(F.col("copies") >= 2).alias("retried"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
    )
