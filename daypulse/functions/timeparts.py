"""Calendar parts of epoch-millisecond times, computed in UTC.

The parts are pure arithmetic on the epoch number, so they do not depend on
the session time zone: ``date`` is the UTC day, ``hour`` and ``minute`` are
zero-padded two-character strings ('00'-'23', '00'-'59').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
# timestamp_millis overflows beyond this magnitude (about year 287,000).
MAX_TIMESTAMP_MS = 9_000_000_000_000_000


def event_time(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP (null when not representable)."""
    return F.when(F.abs(ms) <= F.lit(MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def utc_date(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).try_cast("int"))


def utc_hour(ms: Column) -> Column:
    """UTC hour of day, '00'-'23'."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("string"), 2, "0")


def utc_minute(ms: Column) -> Column:
    """UTC minute of hour, '00'-'59'."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(MS_PER_HOUR)) / MS_PER_MINUTE).cast("string"), 2, "0")


def minute_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` in UTC."""
    return F.concat(utc_date(ms).cast("string"), F.lit(" "), utc_hour(ms), F.lit(":"), utc_minute(ms))


UTC = "UTC"


def time_parts(ms: Column, zone: str = UTC) -> dict[str, Column]:
    """``event_time``, ``date``, ``hour`` and ``minute`` columns for ``ms``.

    Days are UTC by default. For a business time zone (an IANA name such as
    ``Asia/Shanghai``) the parts are the local wall-clock day, hour and
    minute in that zone, independent of the session time zone.
    """
    if zone == UTC:
        return {
            "event_time": event_time(ms),
            "date": utc_date(ms),
            "hour": utc_hour(ms),
            "minute": utc_minute(ms),
        }
    # Shift the instant to the zone's wall clock, expressed again as epoch ms,
    # and reuse the arithmetic parts on the shifted value.
    wall = F.to_utc_timestamp(event_time(ms), F.lit("UTC"))
    local_ms = F.unix_millis(F.from_utc_timestamp(wall, F.lit(zone)))
    return {
        "event_time": event_time(ms),
        "date": utc_date(local_ms),
        "hour": utc_hour(local_ms),
        "minute": utc_minute(local_ms),
    }


def now_ms() -> Column:
    """The current time in epoch milliseconds (one value per query)."""
    return F.unix_millis(F.current_timestamp())
