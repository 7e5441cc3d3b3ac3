"""Expressions that decode page-create payloads.

Payloads are parsed as variants, which keep the JSON type of every value, so a
number is never taken for text.  The parser rejects single quotes, truncation,
NaN and raw control characters inside strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Columns read from a payload: path and type.
PAYLOAD_FIELDS = {
    "dt": ("meta.dt", "string"),
    "domain": ("meta.domain", "string"),
    "uri": ("meta.uri", "string"),
    "page_id": ("page_id", "bigint"),
    "page_title": ("page_title", "string"),
    "user_id": ("performer.user_id", "bigint"),
    "user_text": ("performer.user_text", "string"),
    "user_is_bot": ("performer.user_is_bot", "boolean"),
}


def payload_text(value: Column) -> Column:
    """The record value, UTF-8 bytes or text, as a string."""
    return value.cast("string")


def _mark(text: Column) -> Column:
    return F.xxhash64(text)


def parse_value(text: Column) -> Column:
    """A variant whose first element is the text's JSON value.

    The parser stops after one value and ignores what follows.  So the text is
    read as the first element of an array that ends with a mark; only exactly
    one value leaves the mark in second place (see ``holds_one_value``).
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), _mark(text).cast("string"), F.lit("]")))


def holds_one_value(parsed: Column, text: Column) -> Column:
    """True when the text is exactly one strict JSON value."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "bigint") == _mark(text), F.lit(False))


def is_json_value(text: Column) -> Column:
    """True when the text is one strict JSON value of any kind."""
    return holds_one_value(parse_value(text), text)


def looks_like_object(text: Column) -> Column:
    """True when the text starts with a brace, after JSON white space."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def payload_values(parsed: Column) -> Column:
    """Struct of the values that jobs read, as variants, and of the objects that hold them; each is looked up once."""
    paths = {name: path for name, (path, _) in PAYLOAD_FIELDS.items()} | {"meta": "meta", "performer": "performer"}
    return F.struct(*(F.try_variant_get(parsed, f"$[0].{path}", "variant").alias(name) for name, path in paths.items()))


def payload_fields(values: Column) -> Column:
    """Struct of the fields that jobs read, null where absent or of another JSON type.

    ``values`` comes from ``payload_values``.  ``misfit`` tells whether any field
    has a value of another type.
    """
    fields, misfit = [], F.lit(False)
    for name, (_, kind) in PAYLOAD_FIELDS.items():
        found = F.schema_of_variant(values[name])
        fits = found == kind.upper()
        fields.append(F.when(fits, F.try_variant_get(values[name], "$", kind)).alias(name))
        misfit = misfit | F.coalesce(~fits & (found != "VOID"), F.lit(False))
    there = lambda name: values[name].isNotNull() & ~F.is_variant_null(values[name])
    return F.struct(*fields, misfit.alias("misfit"), there("meta").alias("has_meta"), there("performer").alias("has_performer"))
