"""Typed access to open JSON objects.

App logs and order messages are open JSON objects: unknown fields must
survive, and a field's JSON type matters (a device id must be a JSON string,
a timestamp a JSON integer or a string of digits). Text is parsed once into a
VARIANT with ``try_parse_json`` (null for malformed text or repeated keys),
and fields are read from it with ``variant_get`` plus ``schema_of_variant``
to check the JSON type. Everything stays inside Spark's codegen; no Python
runs per row.

Callers should materialise ``json_object(...)`` or ``read_fields(...)`` as its own
column in one ``select`` and read fields from that column in the next, so the
text is parsed once per row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"

# The text is parsed as the first element of an array whose last element is an object with one
# field of this name. Only a whole object leaves that one in second place; a parser
# alone would ignore what follows the object. No text can know the name.
_MARK = uuid.uuid4().hex
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":true}}]'))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is a JSON object with unique keys, else null.

    Arrays, scalars, ``null``, truncated text, text after the object and objects
    with a repeated key all give null.
    """

    def first(both: Column) -> Column:
        whole = F.try_variant_get(both, f"$[1]['{_MARK}']", "boolean")
        return F.when(whole & text.rlike(r"^\s*\{"), F.variant_get(both, "$[0]", "variant"))

    return once(F.try_parse_json(_marked(text)), first)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field(obj: Column, name: str) -> Column:
    """The raw VARIANT value of a top-level field (null when absent)."""
    return F.variant_get(obj, _path(name), "variant")


def json_kind(obj: Column, name: str) -> Column:
    """JSON type of a field as ``schema_of_variant`` names it (``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(field(obj, name))


def string_field(obj: Column, name: str) -> Column:
    """The field's text when it is a JSON string; null when missing or of another type."""
    return F.when(json_kind(obj, name) == "STRING", F.variant_get(obj, _path(name), "string"))


def read_fields(text: Column, names: list[str]) -> Column:
    """Parse a JSON object once, keeping only ``names`` as VARIANT fields.

    Returns a struct with one VARIANT per name plus ``_ok``: true when the
    text is a well-formed JSON object. Malformed text, arrays, scalars and
    ``null`` are not objects. Fields not named are skipped by the parser,
    so large unknown fields cost a scan but no allocation.
    """
    fields = ", ".join(f"`{n}`: VARIANT" for n in names)

    def read(both: Column) -> Column:
        obj = F.get(both, 0)
        ok = F.coalesce(obj.isNotNull() & F.get(both, 1)[_MARK], F.lit(False))
        return F.struct(ok.alias("_ok"), *[obj[n].alias(n) for n in names])

    return once(F.from_json(_marked(text), f"ARRAY<STRUCT<{fields}, `{_MARK}`: BOOLEAN>>", STRICT), read)


def field_kinds_and_texts(fields: Column, names: list[str]) -> Column:
    """Struct of ``_ok`` and, per name, ``<name>__kind`` (JSON type) and ``<name>__text`` (text form)."""
    cols = [fields["_ok"].alias("_ok")]
    for n in names:
        cols.append(F.schema_of_variant(fields[n]).alias(f"{n}__kind"))
        cols.append(F.variant_get(fields[n], "$", "string").alias(f"{n}__text"))
    return F.struct(*cols)


def as_string(kind: Column, text: Column) -> Column:
    """The text when the JSON type is a string, else null."""
    return F.when(kind == "STRING", text)


def as_integer(kind: Column, text: Column, sql_type: str = "bigint") -> Column:
    """A JSON integer or a string of ASCII digits as ``sql_type``; null otherwise or when out of range."""
    integral = (kind == "BIGINT") | ((kind == "STRING") & text.rlike(DIGITS))
    return F.when(integral, text.try_cast(sql_type))
