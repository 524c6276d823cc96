"""Parsing landed app logs into typed start-up and event rows.

A landed log message is ``(topic, kafka_partition, kafka_offset, kafka_time,
value)`` with ``value`` a stamped JSON app log. Validity rules:

* the value is a JSON object (unique keys);
* ``type`` is exactly the JSON string ``'startup'`` (start-ups) or ``'event'``
  (events) -- case and spaces count;
* ``mid`` is a non-empty JSON string, kept exactly as sent;
* ``ts`` is a JSON integer or a string of ASCII digits, read as epoch ms.

Days, hours and minutes are UTC parts of ``ts``. Parsing is a narrow,
map-only step: no shuffle, and the JSON text is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.functions import jsonlog
from daypulse.functions import timeparts as tp
from daypulse.sources.tables import EVENT_TOPIC, STARTUP_TOPIC

STARTUP_TYPE = "startup"
EVENT_TYPE = "event"

# String dimensions of a start-up log.
STARTUP_DIMENSIONS = ["uid", "os", "appid", "area", "ch", "vs"]
# String fields of an event log.
EVENT_STRINGS = ["uid", "os", "appid", "area", "evid"]
# Integer fields of an event log.
EVENT_INTEGERS = ["pgid", "npgid", "itemid"]

LOCATION = ["kafka_partition", "kafka_offset"]


def materialize(df: DataFrame, keep: list[str], value: Column, name: str) -> DataFrame:
    """Evaluate ``value`` once per row into column ``name``.

    A one-element ``explode`` is a barrier for the optimizer: projections
    and filters that use ``name`` are not merged or pushed below it, which
    would otherwise copy an expensive expression (a JSON parse) into every
    place that reads it.
    """
    return df.select(*keep, F.explode(F.array(value)).alias(name))


def unpack(df: DataFrame, keep: list[str], fields: Column) -> DataFrame:
    """Evaluate a struct of derived fields once per row and expose them as columns (see ``materialize``)."""
    return df.select(*keep, F.inline(F.array(fields)))


def parse_app_logs(messages: DataFrame, log_type: str | Column, strings: list[str], integers: list[str] = (),
                   zone: str = tp.UTC, extra: list[str] = ()) -> DataFrame:
    """Type every message of one log kind and give the first failed check.

    Output: the message location and ``kafka_time``, ``reason`` (null when
    valid; else ``bad_json``, ``bad_type``, ``no_mid`` or ``bad_ts``),
    ``mid``, the requested string and integer fields, ``ts`` and its
    ``event_time``, ``date``, ``hour``, ``minute`` (null unless valid; days
    in ``zone``, UTC by default). Columns named in ``extra`` are passed on.

    The value is parsed once, reading only the named fields (unknown fields
    such as large traces are skipped, not materialised); then each field's
    JSON type and text are taken once, and the checks run on plain columns.
    """
    keep = [c for c in ["topic", *LOCATION, "kafka_time", *extra] if c in messages.columns]
    names = ["type", "mid", "ts", *[n for n in [*strings, *integers] if n not in ("type", "mid", "ts")]]
    parsed = materialize(messages, keep, jsonlog.read_fields(F.col("value"), names), "_f")
    typed = unpack(parsed, keep, jsonlog.field_kinds_and_texts(F.col("_f"), names))

    def kind(n: str) -> Column:
        return F.col(f"{n}__kind")

    def text(n: str) -> Column:
        return F.col(f"{n}__text")

    typ, mid = jsonlog.as_string(kind("type"), text("type")), jsonlog.as_string(kind("mid"), text("mid"))
    ts = jsonlog.as_integer(kind("ts"), text("ts"), "bigint")
    reason = (
        F.when(~F.col("_ok"), F.lit("bad_json"))
        .when(typ.isNull() | (typ != log_type), F.lit("bad_type"))
        .when(mid.isNull() | (mid == ""), F.lit("no_mid"))
        .when(ts.isNull(), F.lit("bad_ts"))
    )
    staged = typed.select(
        *keep,
        reason.alias("reason"),
        mid.alias("mid"),
        *[jsonlog.as_string(kind(c), text(c)).alias(c) for c in strings],
        *[jsonlog.as_integer(kind(c), text(c), "int").alias(c) for c in integers],
        ts.alias("_ts"),
    )
    ms = F.when(F.col("reason").isNull(), F.col("_ts"))
    parts = tp.time_parts(ms, zone)
    return staged.select(
        *keep, "reason", "mid", *strings, *integers, ms.alias("ts"), *[v.alias(k) for k, v in parts.items()]
    )


def parse_startups(messages: DataFrame, zone: str = tp.UTC) -> DataFrame:
    """All messages of the start-up topic, typed, with a ``reason`` for invalid ones."""
    topic = messages.where(F.col("topic") == STARTUP_TOPIC)
    return parse_app_logs(topic, STARTUP_TYPE, STARTUP_DIMENSIONS, zone=zone)


def startups(messages: DataFrame, zone: str = tp.UTC) -> DataFrame:
    """Valid start-ups only (every repeat kept; dedup is the caller's choice)."""
    return parse_startups(messages, zone).where(F.col("reason").isNull()).drop("reason")


def parse_events(messages: DataFrame, zone: str = tp.UTC) -> DataFrame:
    """All messages of the event topic, typed, with a ``reason`` for invalid ones."""
    topic = messages.where(F.col("topic") == EVENT_TOPIC)
    return parse_app_logs(topic, EVENT_TYPE, EVENT_STRINGS, EVENT_INTEGERS, zone=zone)


def events(messages: DataFrame, zone: str = tp.UTC) -> DataFrame:
    """Valid events only (every repeat kept)."""
    return parse_events(messages, zone).where(F.col("reason").isNull()).drop("reason")


def parse_logs(messages: DataFrame, strings: list[str] = (), extra: list[str] = ()) -> DataFrame:
    """Messages of the start-up and event topics in one pass: ``reason``, ``mid``, time and the string fields they share."""
    expected = F.when(F.col("topic") == STARTUP_TOPIC, F.lit(STARTUP_TYPE)).otherwise(F.lit(EVENT_TYPE))
    logs = messages.where(F.col("topic").isin(STARTUP_TOPIC, EVENT_TOPIC)).withColumn("_expected", expected)
    return parse_app_logs(logs, F.col("_expected"), strings, extra=["_expected", *extra]).drop("_expected")


def rejected_logs(messages: DataFrame) -> DataFrame:
    """Messages of the start-up and event topics that can't be used: their place, ``reason`` and ``value``."""
    return parse_logs(messages, extra=["value"]).where(F.col("reason").isNotNull()).select("topic", *LOCATION, "kafka_time", "reason", "value")


def drop_copies(messages: DataFrame) -> DataFrame:
    """Remove whole-row repeats of landed messages.

    Rows with equal ``(topic, kafka_partition, kafka_offset)`` are copies of
    one message. A retry of the same value under a new offset is a new
    message and stays. The dedup key is nearly unique, so the shuffle it
    needs is evenly spread even when one device dominates the traffic.
    """
    key = [c for c in ["topic", *LOCATION] if c in messages.columns]
    return messages.dropDuplicates(key)
