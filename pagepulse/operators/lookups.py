"""Lookup tables and the single-key queries they serve.

Three keyed projections of the event history answer point lookups:

* domain pages: the set of ``(domain, url)``;
* user pages: one row per ``(user_id, date, url)``, the latest name winning;
* page ids: the set of ``(page_id, url)``.

The lookups are plain aggregates over the event history, so a filter on a key
column passes through the aggregate down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.time import utc_literal


def _ts(value) -> Column:
    return utc_literal(value)


def resolve_user_pages(rows: DataFrame) -> DataFrame:
    """One row per ``(user_id, date, url)`` with its latest name.

    The name is that of the key's row with the greatest ``seq``; equal
    ``seq`` values are broken by the greatest ``user_text``.  Output columns:
    ``user_id, user_text, url, date, seq``.
    """
    latest = F.max(F.struct(F.col("seq"), F.col("user_text"))).alias("latest")
    return (
        rows.groupBy("user_id", "date", "url")
        .agg(latest)
        .select(
            "user_id",
            F.col("latest.user_text").alias("user_text"),
            "url",
            "date",
            F.col("latest.seq").alias("seq"),
        )
    )


def domain_pages(events: DataFrame) -> DataFrame:
    """The set of ``(domain, url)`` pairs of all created pages."""
    return events.select("domain", "url").distinct()


def page_ids(events: DataFrame) -> DataFrame:
    """The set of ``(page_id, url)`` pairs of all created pages."""
    return events.select("page_id", "url").distinct()


def distinct_page_ids(events: DataFrame) -> DataFrame:
    """Every page id in the page-id lookup."""
    return events.select("page_id").distinct()


def created_domains(events: DataFrame) -> DataFrame:
    """Every domain with at least one created page."""
    return events.select("domain").distinct()


def user_created_pages(events: DataFrame, user_id: int) -> DataFrame:
    """The user's urls, one per resolved ``(date, url)``, ordered by date and url."""
    rows = events.filter(F.col("user_id") == F.lit(user_id).cast("bigint"))
    return resolve_user_pages(rows).orderBy("date", "url").select("url")


def key_lookup(events: DataFrame, user_id: int) -> DataFrame:
    """All resolved user-page rows of one user id, ordered by date then url."""
    rows = events.filter(F.col("user_id") == F.lit(user_id).cast("bigint"))
    return (
        resolve_user_pages(rows)
        .orderBy("date", "url")
        .select("user_id", "user_text", "url", "date")
    )


def created_articles(events: DataFrame, domain: str) -> DataFrame:
    """Number of distinct urls created in the domain; one row, 0 when none."""
    return (
        events.filter(F.col("domain") == F.lit(domain))
        .agg(F.count_distinct("url").alias("count"))
    )


def pageid(events: DataFrame, page_id: int) -> DataFrame:
    """Distinct urls carrying the page id, across domains, ordered by url."""
    return (
        events.filter(F.col("page_id") == F.lit(page_id).cast("bigint"))
        .select("url")
        .distinct()
        .orderBy("url")
    )


def time_range(events: DataFrame, start, end) -> DataFrame:
    """Resolved user-page rows with ``start <= date <= end`` (both included)."""
    rows = events.filter(F.col("date").between(_ts(start), _ts(end)))
    return resolve_user_pages(rows).select("user_id", "user_text", "url", "date")


def all_created_pages(events: DataFrame, start, end) -> DataFrame:
    """Per user id and resolved name, the resolved keys created in the range."""
    rows = events.filter(F.col("date").between(_ts(start), _ts(end)))
    return (
        resolve_user_pages(rows)
        .groupBy("user_id", "user_text")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def all_created_pages_total(events: DataFrame, start, end) -> DataFrame:
    """Number of resolved user-page keys in the range, as one row."""
    rows = events.filter(F.col("date").between(_ts(start), _ts(end)))
    return rows.select("user_id", "date", "url").distinct().agg(
        F.count(F.lit(1)).alias("count")
    )


def compact_user_pages(stored: DataFrame) -> DataFrame:
    """One current row per key of the batch-partitioned user-pages table.

    ``seq`` is the key's greatest; ``user_text`` the greatest among rows with
    that seq; ``batch_id`` the greatest among rows with that seq and name.
    """
    best = F.max(F.struct("seq", "user_text", "batch_id")).alias("best")
    return (
        stored.groupBy("user_id", "date", "url")
        .agg(best)
        .select(
            "user_id",
            F.col("best.user_text").alias("user_text"),
            "url",
            "date",
            F.col("best.seq").alias("seq"),
            F.col("best.batch_id").alias("batch_id"),
        )
    )


def merge_user_pages(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Stored user pages merged with new events: one row per key, latest name.

    Replaying either input changes nothing, as the merge is a max per key.
    """
    cols = ["user_id", "user_text", "url", "date", "seq"]
    bag = stored.select(*cols).unionByName(events.select(*cols))
    return resolve_user_pages(bag)


def as_timestamp(value) -> dt.datetime:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
