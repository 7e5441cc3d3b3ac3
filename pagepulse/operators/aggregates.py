"""Whole-history counts, the top-user ranking and per-user summaries.

Counts use Spark's partial aggregation, so a domain or a user holding a large
share of the rows is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOP_K = 20


def count_rows(events: DataFrame) -> DataFrame:
    """One row: the number of rows, 0 for an empty table."""
    return events.agg(F.count(F.lit(1)).alias("count"))


def count_by_domain(events: DataFrame) -> DataFrame:
    """Rows per domain, repeated deliveries included."""
    return events.groupBy("domain").agg(F.count(F.lit(1)).alias("count"))


def bot_events(events: DataFrame) -> DataFrame:
    """Rows created by bot accounts; null and false flags are dropped."""
    return events.filter(F.col("user_is_bot"))


def bot_count_by_domain(events: DataFrame) -> DataFrame:
    """Bot rows per domain; domains without bot rows are absent."""
    return (
        bot_events(events)
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("created_by_bots"))
    )


def count_by_user(events: DataFrame) -> DataFrame:
    """Rows per user name (exact text), bots included."""
    return events.groupBy("user_text").agg(F.count(F.lit(1)).alias("count"))


def top_users(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` names with most rows; ties by name ascending; ``rank`` 1..k.

    Planned as a take-ordered over the per-name counts: each task keeps its
    own best ``k`` and only those reach the final merge.
    """
    best = count_by_user(events).orderBy(F.desc("count"), F.asc("user_text")).limit(k)
    order = Window.orderBy(F.desc("count"), F.asc("user_text"))
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"), "user_text", "count"
    )


def top_user_events(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Every row of the ``k`` busiest names, unchanged.

    The ranking has at most ``k`` rows, so it is broadcast to a semi-join.
    """
    names = top_users(events, k).select("user_text")
    return events.join(F.broadcast(names), "user_text", "left_semi").select(*events.columns)


def user_page_summary(events: DataFrame) -> DataFrame:
    """Per name: id of its lowest-seq row, row count, titles in seq order.

    Titles keep repeats and nulls and are ordered by ``seq`` then title.
    ``collect_list`` is combined partially in each task before the shuffle.
    """
    entry = F.struct("seq", "page_title")
    return (
        events.groupBy("user_text")
        .agg(
            F.min_by("user_id", F.struct("seq", "user_id")).alias("user_id"),
            F.count(F.lit(1)).alias("count"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .select(
            "user_text",
            "user_id",
            "count",
            F.transform("entries", lambda e: e["page_title"]).alias("titles"),
        )
    )
