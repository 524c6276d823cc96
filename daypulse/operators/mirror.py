"""A current copy of a database table, kept by its change log.

Only the last change of each key counts, so changes need not be replayed in order: an aggregate picks it, and
map tasks reduce a key that changes all the time before the shuffle. The stored copy keeps removed keys
as well, with the place of their removal in the log. So loads may overlap, repeat or come late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators.orders import DELETE, INSERT, ORDER_DATABASE, ORDER_TABLE, UPDATE
from daypulse.sources import sinks

ORDER_COLUMNS = [
    "id", "user_id", "consignee", "consignee_tel", "total_amount", "order_status", "payment_way",
    "delivery_address", "order_comment", "out_trade_no", "create_time", "operate_time",
]
# The copy is stored in this many parts, and a load rewrites the parts it changes.
BUCKETS = 32


def column_text(image: Column, name: str) -> Column:
    """Text of the last column called ``name`` in a row image; null when absent or SQL NULL."""
    hit = F.try_element_at(F.filter(image, lambda c: c["name"] == F.lit(name)), F.lit(-1))
    return F.when(~F.coalesce(hit["is_null"], F.lit(False)), hit["value"])


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of each key, by its place in the log."""
    latest = F.max(F.struct("seq", "row_index", "stored", "image")).alias("last")
    return changes.groupBy("key", "bucket").agg(latest).select("key", "last.*", "bucket")


def key_changes(entries: DataFrame, columns: list[str], key: str, database: str, table: str) -> DataFrame:
    """What each changed row does: an update or delete removes the old key, an insert or update stores the new image."""
    of_table = entries.where((F.col("database_name") == database) & (F.col("table_name") == table))
    rows = of_table.where(F.col("event_type").isin(INSERT, UPDATE, DELETE)).select(
        "seq", "execute_time", "event_type", F.posexplode("rows").alias("row_index", "row")
    )
    image = F.struct(*[column_text(F.col("row.after"), c).alias(c) for c in columns])
    removal = F.struct(
        F.when(F.col("event_type") != INSERT, column_text(F.col("row.before"), key)).alias("key"),
        F.lit(False).alias("stored"), F.lit(None).cast(f"struct<{', '.join(f'{c}: string' for c in columns)}>").alias("image"),
    )
    storing = F.struct(
        F.when(F.col("event_type") != DELETE, column_text(F.col("row.after"), key)).alias("key"), F.lit(True).alias("stored"), image.alias("image")
    )
    steps = rows.select("seq", "execute_time", "row_index", F.inline(F.array(removal, storing))).where(F.col("key") != "")
    return steps.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).cast("int"))


def mirror_table(entries: DataFrame, path: str, columns: list[str] = ORDER_COLUMNS, key: str = "id",
                 database: str = ORDER_DATABASE, table: str = ORDER_TABLE) -> None:
    """Apply change-log entries to the stored copy at ``path``; applying them again changes nothing.

    Images whose key is absent, null or empty change nothing. If an image repeats a column, the last one counts.
    """
    changes = last_changes(key_changes(entries, columns, key, database, table))
    sinks.merge_days(changes, path, last_changes, "bucket")


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the mirrored table has now."""
    return spark.read.parquet(path).where("stored").select("image.*")
