"""Declared schemas of every table the engine reads or writes.

Schemas are fixed: nothing is inferred from the data.  Ids and counts are
64-bit throughout, hours are 32-bit integers, and all timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The flat event row: one row per delivered page-create event.
EVENT_COLUMNS = [
    "seq",
    "date",
    "domain",
    "page_id",
    "page_title",
    "url",
    "user_id",
    "user_is_bot",
    "user_text",
    "hour_of_day",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_is_bot", T.BooleanType()),
        T.StructField("user_text", T.StringType()),
        T.StructField("hour_of_day", T.IntegerType()),
    ]
)

# The nine event columns carried by a flattened topic record, after its
# (partition, offset) position.
FLAT_FIELDS = [
    "date",
    "domain",
    "page_id",
    "page_title",
    "url",
    "user_id",
    "user_is_bot",
    "user_text",
    "hour_of_day",
]

FLAT_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
    + [EVENT_SCHEMA[name] for name in FLAT_FIELDS]
)

# Records as a topic consumer receives them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Captured server-sent feed frames.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)

# Stored user-pages lookup, as written by micro-batches.
USER_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# A table of lookup and report requests.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]
)

# Report snapshot statistics.
DOMAIN_MAP_TYPE = T.MapType(T.StringType(), T.LongType())

BOT_STAT_TYPE = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("created_by_bots", T.LongType()),
    ]
)

TOP_USER_TYPE = T.StructType(
    [
        T.StructField("user_text", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("titles", T.ArrayType(T.StringType())),
    ]
)


def snapshot_schema(statistics_type: T.DataType) -> T.StructType:
    """Schema of one report snapshot table."""
    return T.StructType(
        [
            T.StructField("time_start", T.TimestampType()),
            T.StructField("time_end", T.TimestampType()),
            T.StructField("statistics", statistics_type),
        ]
    )


A1_SCHEMA = snapshot_schema(DOMAIN_MAP_TYPE)
A2_SCHEMA = snapshot_schema(T.ArrayType(BOT_STAT_TYPE))
A3_SCHEMA = snapshot_schema(T.ArrayType(TOP_USER_TYPE))

# Every stored table the engine knows, by name.
TABLE_SCHEMAS = {
    "page_creates": EVENT_SCHEMA,
    "topic_records": TOPIC_SCHEMA,
    "feed_frames": FEED_SCHEMA,
    "user_pages": USER_PAGES_SCHEMA,
    "query_requests": REQUESTS_SCHEMA,
}
