"""A wide sales table from the shop's change log: order lines with their orders and buyers, whichever comes first.

Lines and orders are stored by the day they were written in the shop. A batch rewrites the days of its own lines and of those
that waited for one of its orders; all other days stay. Buyers' levels change for all their past sales at once, so they
are kept in a table of their own, which ``read_sales`` joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daypulse.functions import timeparts as tp
from daypulse.operators.mirror import BUCKETS, column_text
from daypulse.operators.orders import INSERT, ORDER_DATABASE, ORDER_TABLE, UPDATE
from daypulse.session import stable
from daypulse.sources import sinks
from daypulse.streaming.sink import MICRO_BATCH

LINE_COLUMNS = ["order_id", "sku_id", "sku_num", "order_price"]
BUYER_COLUMNS = ["user_id", "create_time"]
SALES_TABLE = "id STRING, order_id STRING, sku_id STRING, sku_num STRING, order_price STRING, user_id STRING, create_time STRING, date DATE"
LEVELS_TABLE = "id STRING, seq BIGINT, row_index INT, user_level STRING, bucket INT"


def written_rows(entries: DataFrame, table: str, columns: list[str], event_types: tuple[str, ...] = (INSERT,)) -> DataFrame:
    """Rows written to one table, with their place in the log; those without an id are left out."""
    of_table = entries.where((F.col("database_name") == ORDER_DATABASE) & (F.col("table_name") == table) & F.col("event_type").isin(*event_types))
    rows = of_table.select("seq", tp.utc_date(F.unix_millis("execute_time")).alias("date"), F.posexplode("rows").alias("row_index", "row"))
    values = [column_text(F.col("row.after"), c).alias(c) for c in ["id", *columns]]
    return rows.select(*values, "seq", "row_index", "date").where(F.col("id") != "")


def one_per_id(pick: Callable[[Column], Column]) -> Callable[[DataFrame], DataFrame]:
    """Keep the first (``F.min``) or last (``F.max``) row of each id by its place in the log."""

    def reduce(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in ("id", "seq", "row_index")]
        return rows.groupBy("id").agg(pick(F.struct("seq", "row_index", *others)).alias("row")).select("id", "row.*")

    return reduce


def add_changes(entries: DataFrame, base: str) -> None:
    """Bring the tables under ``base`` up to date with a batch of the change log; doing it again changes nothing.

    Batches must follow the order of the log, as those of a stream do.
    """
    spark = entries.sparkSession
    lines = stable(written_rows(entries, "order_detail", LINE_COLUMNS))
    orders = stable(written_rows(entries, ORDER_TABLE, BUYER_COLUMNS))
    levels = written_rows(entries, "user_info", ["user_level"], (INSERT, UPDATE)).drop("date")
    sinks.merge_keys(lines, base + "/lines", "id", one_per_id(F.min))
    sinks.merge_keys(orders, base + "/orders", "id", one_per_id(F.min))
    by_id = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")
    sinks.merge_days(levels.withColumn("bucket", by_id), base + "/levels", one_per_id(F.max), "bucket")

    all_lines = spark.read.schema(lines.schema).parquet(base + "/lines")
    all_orders = spark.read.schema(orders.schema).parquet(base + "/orders").select(F.col("id").alias("order_id"), *BUYER_COLUMNS)
    waited = all_lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    touched = sinks.on_days_of(all_lines, lines.select("date").union(waited.select("date")))
    sales = touched.join(all_orders, "order_id", "left").select("id", *LINE_COLUMNS, *BUYER_COLUMNS, "date")
    sinks.overwrite_days(sales, base + "/sales")


def sales_detail_stream(entries: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the sales table under ``base`` current. A batch that was cut short runs again after a restart."""
    writer = entries.writeStream.foreachBatch(lambda batch, _: add_changes(batch, base)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or MICRO_BATCH)).start()


def read_sales(spark: SparkSession, base: str) -> DataFrame:
    """Every order line with its order and the buyer's present level; null for what has not come yet."""
    levels = sinks.scan(spark, base + "/levels", LEVELS_TABLE).select(F.col("id").alias("user_id"), "user_level")
    sales = sinks.scan(spark, base + "/sales", SALES_TABLE)
    return sales.join(levels, "user_id", "left").select("id", *LINE_COLUMNS, *BUYER_COLUMNS, "user_level")
