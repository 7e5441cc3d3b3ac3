"""Ingest: decode topic records, validate them and flatten accepted events.

A record is accepted when its value is a JSON object whose ``meta.dt`` is
exactly ``yyyy-MM-ddTHH:mm:ssZ``, whose ``meta.domain``, ``meta.uri``,
``page_title`` and ``performer.user_text`` are strings, whose ``page_id`` is
an integer and whose ``performer.user_is_bot`` is a boolean.  An absent or
null ``performer.user_id`` becomes 0.  Every other record is rejected with the
code of the first rule it breaks, so accepted plus rejected is the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.payload import holds_one_value, looks_like_object, parse_value, payload_fields, payload_text, payload_values
from pagepulse.functions.time import hour_of_day, parse_event_time
from pagepulse.schema import EVENT_COLUMNS, EVENT_SCHEMA, FLAT_FIELDS

# Reject codes, in the order the rules are checked.
REJECT_REASONS = [
    "null_value",
    "empty_value",
    "malformed_json",
    "not_an_object",
    "field_type_mismatch",
    "missing_meta",
    "bad_event_time",
    "missing_domain",
    "missing_uri",
    "missing_page_id",
    "missing_page_title",
    "missing_performer",
    "missing_user_text",
    "missing_user_is_bot",
]


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``text`` (the value as a string), ``valid`` (it is one JSON value) and ``j`` (fields of an object).

    Parse, values and fields are produced by one-row generators: filters on them
    then stay above instead of being pushed below with the parse inlined into
    every condition, so each payload is parsed and each value looked up once.
    """
    text = F.col("text")
    parsed = (
        records.withColumn("text", payload_text(F.col("value")))
        .withColumn("__parsed", F.explode(F.array(parse_value(text))))
        .withColumn("valid", holds_one_value(F.col("__parsed"), text))
    )
    values = F.when(F.col("valid") & looks_like_object(text), payload_values(F.col("__parsed")))
    found = parsed.withColumn("__values", F.explode(F.array(values))).drop("__parsed")
    fields = F.when(F.col("__values").isNotNull(), payload_fields(F.col("__values")))
    return found.withColumn("j", F.explode(F.array(fields))).drop("__values")


def _reason(j: Column, text: Column, date: Column) -> Column:
    checks = [
        (text.isNull(), "null_value"),
        (F.trim(text) == "", "empty_value"),
        (~F.col("valid"), "malformed_json"),
        (j.isNull(), "not_an_object"),
        (j["misfit"], "field_type_mismatch"),
        (~j["has_meta"], "missing_meta"),
        (date.isNull(), "bad_event_time"),
        (j["domain"].isNull(), "missing_domain"),
        (j["uri"].isNull(), "missing_uri"),
        (j["page_id"].isNull(), "missing_page_id"),
        (j["page_title"].isNull(), "missing_page_title"),
        (~j["has_performer"], "missing_performer"),
        (j["user_text"].isNull(), "missing_user_text"),
        (j["user_is_bot"].isNull(), "missing_user_is_bot"),
    ]
    expr = F.lit(None).cast("string")
    for cond, code in reversed(checks):
        expr = F.when(cond, F.lit(code)).otherwise(expr)
    return expr


def classify_records(records: DataFrame, parse_time: Callable[[Column], Column] = parse_event_time) -> DataFrame:
    """Topic records with their flat event fields and a ``reason`` column.

    ``reason`` is null for accepted records.  The record's own columns
    (``value``, ``partition``, ``offset``, ``timestamp``) are kept.
    ``parse_time`` reads ``meta.dt`` and gives null for text it refuses.  Like
    the fields, its result comes from a one-row generator: the checks and the hour use
    it without parsing the text again.
    """
    j, date = F.col("j"), F.col("__date")
    decoded = decode_records(records).withColumn("__date", F.explode(F.array(parse_time(j["dt"]))))
    return decoded.select(
        *[c for c in records.columns],
        F.col("text"),
        _reason(j, F.col("text"), date).alias("reason"),
        date.alias("date"),
        j["domain"].alias("domain"),
        j["page_id"].alias("page_id"),
        j["page_title"].alias("page_title"),
        j["uri"].alias("url"),
        F.coalesce(j["user_id"], F.lit(0).cast("bigint")).alias("user_id"),
        j["user_is_bot"].alias("user_is_bot"),
        j["user_text"].alias("user_text"),
        hour_of_day(date).alias("hour_of_day"),
    )


def flatten_events(records: DataFrame) -> DataFrame:
    """Accepted records as ``partition, offset`` plus the nine event columns."""
    classified = classify_records(records)
    return classified.filter(F.col("reason").isNull()).select(
        "partition", "offset", *FLAT_FIELDS
    )


def accepted_events(records: DataFrame) -> DataFrame:
    """Accepted records with their arrival columns and the nine event columns."""
    classified = classify_records(records)
    return classified.filter(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", *FLAT_FIELDS
    )


def reject_malformed_payloads(records: DataFrame) -> DataFrame:
    """The rejected records, with their raw text and the failed rule's code."""
    classified = classify_records(records)
    return classified.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("text").alias("value"), "reason"
    )


def decode_topic_records(records: DataFrame) -> DataFrame:
    """Every record with its nested fields pulled out; null where unusable.

    A field is null when the value is null or not a JSON object, when the
    field is missing, or when its JSON type does not fit the column.
    ``parsed`` is true when the value is a JSON object.
    """
    decoded = decode_records(records)
    j = F.col("j")
    return decoded.select(
        "partition",
        "offset",
        "timestamp",
        j.isNotNull().alias("parsed"),
        j["dt"].alias("dt"),
        j["domain"].alias("domain"),
        j["uri"].alias("uri"),
        j["page_id"].alias("page_id"),
        j["page_title"].alias("page_title"),
        j["user_id"].alias("performer_user_id"),
        j["user_text"].alias("performer_user_text"),
        j["user_is_bot"].alias("performer_user_is_bot"),
    )


def parse_record_times(records: DataFrame) -> DataFrame:
    """Records whose value is an object with a text ``meta.dt``, with its parse."""
    decoded = decode_topic_records(records)
    return decoded.filter(F.col("parsed") & F.col("dt").isNotNull()).select(
        "partition",
        "offset",
        F.col("dt").alias("dt_text"),
        parse_event_time(F.col("dt")).alias("date"),
    )


def conform_events(events: DataFrame) -> DataFrame:
    """Any event input under the fixed flat schema, in declared order.

    Missing columns are an error; extra columns are dropped; types are cast
    to the declared ones.  An empty input gives an empty table.
    """
    return events.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields]
    )


def arrival_seq(events: DataFrame, base: int = 0) -> DataFrame:
    """Add ``seq``, from ``base`` on, in the order of timestamp, partition and offset; it has gaps.

    Rows are dealt to sorted ranges and numbered by range and place, so any
    number of them may share one timestamp.
    """
    arrival = ("timestamp", "partition", "offset")
    in_order = events.repartitionByRange(*arrival).sortWithinPartitions(*arrival)
    return in_order.withColumn("seq", F.lit(base) + F.monotonically_increasing_id())


def append_events(history: DataFrame, records: DataFrame) -> DataFrame:
    """The event history plus the accepted topic records, as a bag.

    Nothing is deduplicated.  Topic rows get ``seq`` values after every
    history row, in (timestamp, partition, offset) order.
    """
    new = accepted_events(records)
    top = history.agg(F.max("seq")).first()[0]
    base = (top if top is not None else -1) + 1
    topic = arrival_seq(new, base).select(
        F.lit("topic").alias("source"), *EVENT_COLUMNS
    )
    hist = conform_events(history).select(F.lit("history").alias("source"), *EVENT_COLUMNS)
    return hist.unionByName(topic)
