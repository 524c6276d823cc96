"""Every version that the rows of a database table had, with the time it was valid, from the table's change log.

A version ends with the next change of its key. One key may have a third of all changes, so histories are cut into stretches of the
log: a version's end and number are found within its stretch, and a short row per key and stretch links them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse.functions import timeparts as tp
from daypulse.operators.mirror import ORDER_COLUMNS, key_changes
from daypulse.operators.orders import ORDER_DATABASE, ORDER_TABLE, distinct_entries
from daypulse.sources import sinks

STRETCH = 100_000  # entries of the log


def table_versions(entries: DataFrame, columns: list[str] = ORDER_COLUMNS, key: str = "id",
                   database: str = ORDER_DATABASE, table: str = ORDER_TABLE) -> DataFrame:
    """One row per stored image: its ``columns``, ``version`` (from 1 for each key), ``valid_from`` and ``valid_to`` (null while it is valid)."""
    of_table = distinct_entries(entries.where((F.col("database_name") == database) & (F.col("table_name") == table)))
    changes = key_changes(of_table, columns, key, database, table).withColumn("stretch", F.floor(F.col("seq") / STRETCH))

    place = ["seq", "row_index", "stored"]
    within = Window.partitionBy("key", "stretch").orderBy(*place)
    numbered = changes.withColumn("next", F.lead("execute_time").over(within)).withColumn("n", F.count_if("stored").over(within))

    stretches = changes.groupBy("key", "stretch").agg(F.min(F.struct(*place, "execute_time")).alias("first"), F.count_if("stored").alias("stored"))
    in_order = Window.partitionBy("key").orderBy("stretch")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    links = stretches.select(
        "key", "stretch", F.lead("first.execute_time").over(in_order).alias("later"), F.coalesce(F.sum("stored").over(before), F.lit(0)).alias("earlier")
    )
    return numbered.where("stored").join(links, ["key", "stretch"]).select(
        "image.*", (F.col("n") + F.col("earlier")).alias("version"), F.col("execute_time").alias("valid_from"), F.coalesce("next", "later").alias("valid_to")
    )


def write_versions(entries: DataFrame, path: str) -> None:
    """Write the order history by the day on which versions began; ``entries`` must be the whole log of these days and later ones."""
    versions = table_versions(entries)
    sinks.overwrite_days(versions.withColumn("date", tp.utc_date(F.unix_millis("valid_from"))), path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("date")
