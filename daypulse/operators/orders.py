"""Orders: change capture from the database log, and typed order facts from order messages.

Change capture keeps ``INSERT`` entries of one table, emits one message per
inserted row from its after-image (never the before-image), and renames
columns to camelCase. Order facts type the messages of the order topic,
derive the creation day and hour (UTC), quarantine bad messages and keep
each order id once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.functions import jsonlog
from daypulse.functions import timeparts as tp
from daypulse.functions.naming import camel_case
from daypulse.operators.applog import materialize, unpack

# Where new orders come from in the change log.
ORDER_DATABASE = "shop"
ORDER_TABLE = "order_info"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

CREATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
ORDER_FIELDS = ["id", "userId", "totalAmount", "createTime"]
ARRIVAL = ["kafka_time", "kafka_partition", "kafka_offset"]


# --- change capture -------------------------------------------------------

def distinct_entries(entries: DataFrame) -> DataFrame:
    """Change entries with whole-row copies (same ``seq``) removed."""
    return entries.dropDuplicates(["seq"])


def table_changes(entries: DataFrame, event_type: str, database: str = ORDER_DATABASE,
                  table: str = ORDER_TABLE) -> DataFrame:
    """Distinct entries of one table and change type (exact, case-sensitive) that carry rows.

    Copies are removed last: entries of other tables don't reach that shuffle.
    """
    return distinct_entries(entries.where(
        (F.col("database_name") == database)
        & (F.col("table_name") == table)
        & (F.col("event_type") == event_type)
        & (F.coalesce(F.size("rows"), F.lit(0)) > 0)
    ))


def image_value(image: Column, name: str) -> Column:
    """Value of column ``name`` in a row image; null when absent or SQL NULL."""
    hit = F.get(F.filter(image, lambda c: c["name"] == F.lit(name)), 0)
    return F.when(~F.coalesce(hit["is_null"], F.lit(False)), hit["value"])


def after_image_message(image: Column) -> Column:
    """The after-image as a camelCase-keyed map of text values (SQL NULL stays null).

    If two columns map to the same key, the first one wins.
    """
    entries = F.transform(
        image, lambda c: F.struct(camel_case(c["name"]).alias("k"), F.when(~F.coalesce(c["is_null"], F.lit(False)), c["value"]).alias("v"))
    )
    keys = F.transform(entries, lambda e: e["k"])
    first_of_key = F.filter(
        entries, lambda e, i: e["k"].isNotNull() & (F.array_position(keys, e["k"]) == i + 1)
    )
    return F.map_from_entries(first_of_key)


def capture_rows(entries: DataFrame) -> DataFrame:
    """One order message per inserted row, with a ``reason`` when the row cannot be decoded.

    Output: ``seq``, ``row_index``, ``order_id``, ``message``, ``reason``
    (``no_after_image``: no after-image columns; ``unnamed_column``: a column
    without a name; null otherwise) and ``date`` (UTC day the statement ran).
    Narrow and map-only: ``posexplode`` flattens multi-row entries in place.
    """
    inserts = table_changes(entries, INSERT)
    rows = inserts.select(
        "seq", tp.utc_date(F.unix_millis("execute_time")).alias("date"),
        F.posexplode("rows").alias("row_index", "row"),
    )
    after = F.col("row.after")
    reason = (
        F.when(F.coalesce(F.size(after), F.lit(0)) == 0, F.lit("no_after_image"))
        .when(F.exists(after, lambda c: c["name"].isNull()), F.lit("unnamed_column"))
    )
    return rows.select(
        "seq",
        F.col("row_index").cast("int").alias("row_index"),
        image_value(after, "id").alias("order_id"),
        after_image_message(after).alias("message"),
        reason.alias("reason"),
        "date",
    )


def capture_orders(entries: DataFrame) -> DataFrame:
    """One order message per inserted row: ``seq``, ``row_index``, ``order_id``, ``message``."""
    return capture_rows(entries).drop("reason", "date")


def capture_rejects(entries: DataFrame) -> DataFrame:
    """Inserted rows that cannot be decoded, with their reason and day; they are not published."""
    return capture_rows(entries).where(F.col("reason").isNotNull()).select("seq", "row_index", "reason", "date")


# --- order facts ----------------------------------------------------------

def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Type every order message and give its first failed check.

    Output: arrival columns, the ``date`` that messages are filed under if they have one, ``reason`` (null when valid; else ``bad_json``,
    ``no_id``, ``bad_time`` or ``bad_amount``), ``order_id``, ``user_id``,
    ``total_amount`` (DECIMAL(18,2), null when missing or empty),
    ``create_time`` (UTC), ``create_date``, ``create_hour``, and
    ``time_ok`` (id and creation time valid, whatever the amount).
    """
    keep = [c for c in [*ARRIVAL, "date"] if c in messages.columns]
    parsed = materialize(messages, keep, jsonlog.read_fields(F.col("value"), ORDER_FIELDS), "_f")
    typed = unpack(parsed, keep, jsonlog.field_kinds_and_texts(F.col("_f"), ORDER_FIELDS))

    def string(n: str) -> Column:
        return jsonlog.as_string(F.col(f"{n}__kind"), F.col(f"{n}__text"))

    order_id, created, amount_text = string("id"), string("createTime"), string("totalAmount")
    create_time = F.when(
        created.rlike(CREATE_TIME_PATTERN),
        # The text is UTC wall time; the explicit offset keeps it independent of the session zone.
        F.try_to_timestamp(F.concat(created, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
    amount_kind = F.col("totalAmount__kind")
    trimmed = F.trim(amount_text)
    amount_absent = amount_kind.isNull() | (amount_kind == "VOID") | F.coalesce(amount_text == "", F.lit(False))
    amount = F.when(trimmed.rlike(AMOUNT_PATTERN), trimmed.try_cast("decimal(18,2)"))
    staged = typed.select(
        *keep,
        F.col("_ok"),
        order_id.alias("order_id"),
        string("userId").alias("user_id"),
        create_time.alias("create_time"),
        amount_absent.alias("_absent"),
        F.when(~amount_absent, amount).alias("total_amount"),
    )
    reason = (
        F.when(~F.col("_ok"), F.lit("bad_json"))
        .when(F.col("order_id").isNull() | (F.col("order_id") == ""), F.lit("no_id"))
        .when(F.col("create_time").isNull(), F.lit("bad_time"))
        .when(~F.col("_absent") & F.col("total_amount").isNull(), F.lit("bad_amount"))
    )
    ms = F.unix_millis(F.col("create_time"))
    return staged.select(
        *keep,
        reason.alias("reason"),
        "order_id", "user_id", "total_amount", "create_time",
        tp.utc_date(ms).alias("create_date"),
        tp.utc_hour(ms).alias("create_hour"),
        (F.col("_ok") & (F.col("order_id") != "") & F.col("create_time").isNotNull()).alias("time_ok"),
    )


def first_per_order(orders: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``order_id``: the earliest message by (kafka_time, kafka_partition, kafka_offset).

    A ``min`` over a struct led by the arrival position, computed partially
    before the shuffle on ``order_id``.
    """
    first = F.min(F.struct(*ARRIVAL, *[c for c in columns if c not in ARRIVAL])).alias("_first")
    return orders.groupBy("order_id").agg(first).select("order_id", *[F.col(f"_first.{c}") for c in columns])


ORDER_COLUMNS = ["user_id", "total_amount", "create_time", "create_date", "create_hour"]


def order_facts(messages: DataFrame) -> DataFrame:
    """The order table: one row per valid order id, from its earliest valid message."""
    valid = parse_order_messages(messages).where(F.col("reason").isNull())
    return first_per_order(valid, ORDER_COLUMNS).select("order_id", *ORDER_COLUMNS)
