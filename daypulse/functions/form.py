"""Form-body decoding for the log collector.

A collector request body is ``name=value`` fields joined by ``&``; the app
log travels percent-encoded in the field named exactly ``log``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_field(body: Column, name: str) -> Column:
    """Raw (still encoded) value of the first field named exactly ``name``.

    Null when no field has that name; a bare ``name`` without ``=`` has an
    empty value.
    """
    fields = F.split(body, "&")
    named = F.filter(fields, lambda f: F.substring_index(f, "=", 1) == F.lit(name))
    first = F.get(named, 0)
    return F.when(first.contains("="), F.substr(first, F.instr(first, "=") + 1)).when(first.isNotNull(), F.lit(""))


# A '%' that does not start two hex digits; checked explicitly because the
# built-in decoder also accepts a sign there (as in "%+2").
BROKEN_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def percent_decode(raw: Column) -> Column:
    """Percent-decoding with ``+`` as a space; null for a broken escape."""
    return F.when(~raw.rlike(BROKEN_ESCAPE), F.try_url_decode(raw))
