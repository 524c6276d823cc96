"""Table sinks and scans of the tables the jobs own.

Owned tables are Parquet folders partitioned by day. There are three ways to
write them, and a rerun adds no row with any:

* ``overwrite_days`` replaces the days it is given, which must be whole;
* ``overwrite_load`` adds a load to the days and replaces only what the same
  load wrote before;
* ``merge_days`` reduces new rows together with the stored rows of their days (or of
  other small whole numbers that a table is partitioned by), and ``merge_keys`` also finds keys on other days.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType

from daypulse.session import stable

# The DAU table: one row per (date, mid).
DAU_TABLE = (
    "mid STRING, uid STRING, os STRING, appid STRING, area STRING, ch STRING, vs STRING, "
    "ts BIGINT, event_time TIMESTAMP, hour STRING, minute STRING, "
    "kafka_partition INT, kafka_offset BIGINT, date DATE"
)
# The seen-device set: one row per (date, mid), with the load that added it.
SEEN_TABLE = "mid STRING, date DATE, load_id STRING"
# The order table: one row per order id, with the place of the message it comes from.
ORDER_TABLE = (
    "order_id STRING, user_id STRING, total_amount DECIMAL(18,2), create_time TIMESTAMP, "
    "create_hour STRING, kafka_time TIMESTAMP, kafka_partition INT, kafka_offset BIGINT, create_date DATE"
)
# Days are told apart by their number modulo this when partitions are pruned.
DAY_SLOTS = 4096


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of a partition together, so that it gets a few files of good size instead of one from every task.

    Adaptive execution splits a partition that is too large for one task.
    """
    return df.hint("rebalance", *keys)


def overwrite_days(df: DataFrame, path: str, day_column: str = "date") -> None:
    """Write ``df`` partitioned by ``day_column``, replacing only the days it holds."""
    (
        gathered(df, day_column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(path)
    )


def overwrite_load(df: DataFrame, path: str, load_id: str, keys: tuple[str, ...] = ("date",),
                   fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one load's rows partitioned by ``keys`` and the load.

    Other loads of the same day stay. Running the load again over the same
    input replaces its own rows.
    """
    (
        gathered(df, *keys).withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys, "load_id")
        .format(fmt)
        .options(**(options or {}))
        .save(path)
    )


def replace_day(df: DataFrame, path: str, day, day_column: str = "date") -> None:
    """Make ``df`` the whole content of one day, also when it has no rows."""
    df.drop(day_column).write.mode("overwrite").parquet(os.path.join(path, f"{day_column}={day}"))


def merge_days(df: DataFrame, path: str, reduce: Callable[[DataFrame], DataFrame], day_column: str = "date") -> None:
    """Rewrite the days that ``df`` holds with ``reduce(stored rows and new rows)``."""
    spark = df.sparkSession
    if exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path)
        df = df.unionByName(on_days_of(stored, df, day_column))
    overwrite_days(stable(reduce(df)), path, day_column)


def merge_keys(df: DataFrame, path: str, key: str, reduce: Callable[[DataFrame], DataFrame], day_column: str = "date") -> None:
    """Like ``merge_days`` for tables that hold a key once, whatever its day.

    The new keys are looked up in the table's key column, which serves as an index from key to day. Days that hold one of them are
    rewritten as well, so that a key which moves to another day leaves the old one.
    """
    spark, moved = df.sparkSession, []
    if exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path)
        new = df.select(key, F.col(day_column).alias("_new"))
        moved = stored.select(key, day_column).join(new, key).where(F.col(day_column) != F.col("_new")).select(day_column).distinct().collect()
        touched = df.select(day_column)
        if moved:
            touched = touched.union(spark.createDataFrame(moved, touched.schema))
        df = df.unionByName(on_days_of(stored, touched, day_column))
    merged = stable(reduce(df))
    overwrite_days(merged, path, day_column)
    days = [row[0] for row in moved]
    left = {row[0] for row in merged.where(F.col(day_column).isin(days)).select(day_column).distinct().collect()} if days else set()
    for day in set(days) - left:
        replace_day(merged.limit(0), path, day, day_column)


def _slot(rows: DataFrame, column: str) -> Column:
    value = F.col(column)
    if rows.schema[column].dataType == DateType():
        value = F.pmod(F.unix_date(value), F.lit(DAY_SLOTS))
    return F.coalesce(value, F.lit(-1))


def on_days_of(table: DataFrame, rows: DataFrame, day_column: str = "date") -> DataFrame:
    """``table`` without the day partitions that ``rows`` do not touch.

    Days that lie a multiple of 4,096 days apart are not told apart, so a few
    more whole days may be read. That bounds what the filter holds, however
    many days wrong client clocks make up.
    """
    slots = [r[0] for r in rows.select(_slot(rows, day_column)).distinct().collect()]
    return table.where(_slot(table, day_column).isin(slots))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def scan(spark: SparkSession, path: str, schema: str, columns: list[str] | None = None) -> DataFrame:
    """Read an owned table with its schema, optionally in a given column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df
