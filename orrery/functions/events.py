"""Typed access to JSON event payloads through Spark's VARIANT type.

A payload is parsed once with ``try_parse_json``; malformed text gives NULL.
Fields are read only when they hold the expected JSON type, so a number
where text is expected (or the reverse) reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload(c: str | Column) -> Column:
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def is_object(v: Column) -> Column:
    """True when the payload parsed to a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def text_field(v: Column, name: str) -> Column:
    return F.when(field_type(v, name) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def int_field(v: Column, name: str) -> Column:
    return F.when(field_type(v, name) == "BIGINT", F.variant_get(v, f"$.{name}", "bigint"))


def has_field(v: Column, name: str) -> Column:
    """The key is present with a non-null value."""
    t = field_type(v, name)
    return t.isNotNull() & (t != "VOID")
