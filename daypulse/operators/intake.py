"""Log intake: decode collector bodies, stamp the receive time, route by type.

Each distinct request ``seq`` ends in exactly one place: the start-up topic,
the event topic, or quarantine with the first failed check:

1. ``no_body``          -- the body is null or empty;
2. ``no_log_field``     -- no field is named exactly ``log``;
3. ``bad_encoding``     -- the ``log`` value has a broken percent escape;
4. ``not_json_object``  -- the decoded text is not a JSON object with unique keys.

A decoded log is stamped with ``ts`` = the server receive time, replacing any
client ``ts``; every other key keeps its value and JSON type. The stamp and
the route are computed once and feed the archive, the topics and the
quarantine alike, so they cannot disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.functions import form, jsonlog
from daypulse.functions import timeparts as tp
from daypulse.operators.applog import STARTUP_TYPE, materialize

QUARANTINE = "quarantine"
STARTUP_ROUTE = "startup"
EVENT_ROUTE = "event"


def with_receive_time(requests: DataFrame, column: str = "received_ms") -> DataFrame:
    """Ensure a receive-time column: keep the source's own (replayable) time, else stamp the clock.

    A source column, such as the landing time of the request, gives the same
    stamp on every rerun; the clock is only a fallback for sources without one.
    """
    if column in requests.columns:
        return requests
    return requests.withColumn(column, tp.now_ms())


def decode_bodies(requests: DataFrame) -> DataFrame:
    """Decode every body: ``seq``, ``received_ms``, ``reason``, ``log`` (text) and ``_log`` (VARIANT).

    ``log`` and ``_log`` are null unless the body decodes to a JSON object.
    Map-only; copies of a ``seq`` decode identically, so dedup can follow
    on the narrow result.
    """
    body = F.col("body")
    raw = form.form_field(body, "log")
    staged = requests.select(
        "seq", "received_ms",
        F.when(body.isNull() | (body == ""), F.lit("no_body"))
        .when(raw.isNull(), F.lit("no_log_field"))
        .alias("_early"),
        form.percent_decode(raw).alias("_text"),
    )
    # Parse once, behind a barrier, so the checks and fields below share it.
    parsed = materialize(
        staged, ["seq", "received_ms", "_early", "_text"], jsonlog.json_object(F.col("_text")), "_log"
    )
    reason = (
        F.when(F.col("_early").isNotNull(), F.col("_early"))
        .when(F.col("_text").isNull(), F.lit("bad_encoding"))
        .when(F.col("_log").isNull(), F.lit("not_json_object"))
    )
    return parsed.select(
        "seq", "received_ms", reason.alias("reason"),
        F.when(reason.isNull(), F.col("_text")).alias("log"),
        F.when(reason.isNull(), F.col("_log")).alias("_log"),
    )


def stamp(log: Column, received_ms: Column) -> Column:
    """JSON text of ``log`` (an object VARIANT) with ``ts`` set to ``received_ms``.

    Every other key keeps its value and JSON type (numbers stay numbers,
    nested objects and arrays are kept); key order is not preserved.
    """
    entries = log.try_cast("map<string,variant>")
    kept = F.map_filter(entries, lambda k, v: k != F.lit("ts"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), received_ms.cast("variant"))))


def route(log: Column) -> Column:
    """``'startup'`` for type exactly the JSON string ``'startup'``, else ``'event'``; null for no log."""
    typ = jsonlog.string_field(log, "type")
    return F.when(log.isNull(), F.lit(None)).when(typ == STARTUP_TYPE, F.lit(STARTUP_ROUTE)).otherwise(
        F.lit(EVENT_ROUTE)
    )


def intake(requests: DataFrame) -> DataFrame:
    """Decode, stamp and route each distinct request.

    Output: ``seq``, ``received_ms``, ``route`` (``startup``, ``event`` or
    ``quarantine``), ``reason``, ``ts`` (the stamp), ``log_type``, ``mid``,
    ``stamped`` (JSON text) and ``date`` (UTC day of the receive time).
    Whole-row copies of a ``seq`` count once.
    """
    decoded = decode_bodies(requests)
    log = F.col("_log")
    ok = F.col("reason").isNull()
    out = decoded.select(
        "seq", "received_ms",
        F.when(ok, route(log)).otherwise(F.lit(QUARANTINE)).alias("route"),
        "reason",
        F.when(ok, F.col("received_ms")).alias("ts"),
        jsonlog.string_field(log, "type").alias("log_type"),
        jsonlog.string_field(log, "mid").alias("mid"),
        F.when(ok, stamp(log, F.col("received_ms"))).alias("stamped"),
        tp.utc_date(F.col("received_ms")).alias("date"),
    )
    return out.dropDuplicates(["seq"])
