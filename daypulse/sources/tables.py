"""Explicit schemas and scans of the landed tables.

Every scan names its schema, so a file with an extra or re-typed column
cannot silently change a job, and Parquet column pruning and filter pushdown
apply. Tables live in one folder as ``<name>.parquet`` (a file or a folder of
part files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Messages landed from the start-up and event topics.
LOG_MESSAGES = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_time TIMESTAMP, value STRING"
)
# Raw form bodies received by the log collector.
LOG_REQUESTS = "seq BIGINT, body STRING, received_ms BIGINT"
# Database change entries; each row image is a list of name/value columns.
COLUMN_IMAGE = "ARRAY<STRUCT<name: STRING, value: STRING, is_null: BOOLEAN>>"
CHANGE_ENTRIES = (
    "seq BIGINT, log_file STRING, log_pos BIGINT, execute_time TIMESTAMP, "
    "database_name STRING, table_name STRING, event_type STRING, "
    f"rows ARRAY<STRUCT<before: {COLUMN_IMAGE}, after: {COLUMN_IMAGE}>>"
)
# Messages landed from the order topic.
ORDER_MESSAGES = "kafka_partition INT, kafka_offset BIGINT, kafka_time TIMESTAMP, value STRING"
# Devices already counted per day.
DAU_SEEN = "date DATE, mid STRING"

SCHEMAS = {
    "log_messages": LOG_MESSAGES,
    "log_requests": LOG_REQUESTS,
    "change_entries": CHANGE_ENTRIES,
    "change_history": CHANGE_ENTRIES,
    "order_messages": ORDER_MESSAGES,
    "dau_seen": DAU_SEEN,
}

# Topic names in the landed log table.
STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_messages")


def log_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_requests")


def change_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_entries")


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that an older capture client landed; their ``seq`` values are their own."""
    return read_table(spark, tables_dir, "change_history")


def order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_messages")


def dau_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dau_seen")
