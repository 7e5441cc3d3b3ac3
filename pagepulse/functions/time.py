"""Time expressions: event-time parsing, hours and report window bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted event-time text: ISO 8601 in UTC, whole seconds.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# ISO 8601 with an optional fraction and either Z or an offset of up to 18 hours.
ZONED_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)\z"
)

# Parameter text for range bounds, in UTC.
BOUND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp named by exact ``yyyy-MM-ddTHH:mm:ssZ`` text, else null.

    Fractions, zone offsets, unpadded fields and impossible dates give null.
    """
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)),
    )


def parse_zoned_time(text: Column) -> Column:
    """UTC timestamp, in whole seconds, of ISO 8601 text with a fraction or a zone offset, else null."""
    local = parse_event_time(F.concat(F.substring(text, 1, 19), F.lit("Z")))
    offset = F.regexp_extract(text, r"([+-][0-9]{2}:[0-9]{2})\z", 1)
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    east = F.when(offset == "", 0).when(offset.startswith("-"), -minutes).otherwise(minutes)
    return F.when(text.rlike(ZONED_TIME_PATTERN), F.timestamp_seconds(F.unix_seconds(local) - east * 60))


def parse_bound(text: Column) -> Column:
    """UTC timestamp named by exact ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return F.when(
        text.rlike(BOUND_PATTERN), F.try_to_timestamp(text, F.lit(BOUND_FORMAT))
    )


def hour_of_day(ts: Column) -> Column:
    """The UTC hour of a timestamp, 0 to 23, as an int."""
    return F.hour(ts).cast("int")


def hour_text(ts: Column) -> Column:
    """The UTC hour of a timestamp as two-digit text, '00' to '23'."""
    return F.date_format(ts, "HH")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.date_trunc("hour", ts)


def hours(n: int) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.make_dt_interval(F.lit(0), F.lit(n))


def shift_hours(ts: Column, n: int) -> Column:
    """``ts`` moved by ``n`` hours (negative moves back)."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(n)) if n >= 0 else ts - F.make_dt_interval(F.lit(0), F.lit(-n))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` as a bigint."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def utc_datetime(value) -> dt.datetime:
    """A UTC-aware datetime from ``yyyy-MM-dd HH:mm:ss`` text or a datetime.

    Naive datetimes are taken as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.strptime(value.strip(), "%Y-%m-%d %H:%M:%S")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def utc_literal(value) -> Column:
    """A timestamp literal for a parameter, so filters on it reach the scan."""
    return F.lit(utc_datetime(value))


def hour_floor(value) -> dt.datetime:
    """The parameter truncated to its UTC hour."""
    return utc_datetime(value).replace(minute=0, second=0, microsecond=0)


def hours_before(value, n: int) -> Column:
    """Literal: the hour of ``value`` moved back ``n`` hours."""
    return F.lit(hour_floor(value) - dt.timedelta(hours=n))
