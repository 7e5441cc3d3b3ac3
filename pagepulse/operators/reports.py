"""Hourly report snapshots.

Three reports describe recent page creation:

* ``a1``: pages created per domain in each hour, as a domain-to-count map;
* ``a2``: bot-created pages per domain over six-hour windows sliding hourly;
* ``a3``: the twenty busiest user names over the same six-hour windows, with
  the id of each name's first row, its count and every title it created.

A snapshot row holds exactly the events with ``time_start <= date < time_end``.
For a refresh at time ``as_of`` with ``H`` its hour, the six ``a1`` windows
start at ``H-7h`` .. ``H-2h`` and the six ``a2``/``a3`` windows end at
``H-6h`` .. ``H-1h``.  A refresh always returns six rows; a window without
events has an empty map or list.

Sliding windows are built from hourly partial aggregates: each event is
counted once in its hour, and each hourly partial is then added to the six
windows that contain that hour.  This keeps the expansion at six rows per
(hour, key) partial instead of six copies of every event, and a late event is
counted in all six of its windows alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagepulse.functions.time import (
    hour_of_day,
    hour_start,
    hour_text,
    hours_before,
    shift_hours,
    utc_datetime,
    utc_literal,
)
from pagepulse.schema import BOT_STAT_TYPE, DOMAIN_MAP_TYPE, TOP_USER_TYPE
from pagepulse.session import stored

TOP_K = 20
WINDOW_HOURS = 6
REFRESH_SPAN = 6


def _ts(value) -> Column:
    return utc_literal(value)


# ---------------------------------------------------------------- filters


def hour_of_day_of(value, back: int = 0) -> int:
    """UTC hour of day of a parameter moved back ``back`` hours."""
    return (utc_datetime(value) - dt.timedelta(hours=back)).hour


def hour_slice(events: DataFrame, hour, clock: str = "absolute") -> DataFrame:
    """Rows of one clock hour: ``hour <= date < hour + 1h``.

    ``clock='hour_of_day'`` instead keeps every row whose hour of day equals
    that of ``hour``, whatever the day.
    """
    if clock == "hour_of_day":
        return events.filter(F.col("hour_of_day") == F.lit(hour_of_day_of(hour)))
    return events.filter((F.col("date") >= _ts(hour)) & (F.col("date") < hours_before(hour, -1)))


def retain_recent(events: DataFrame, as_of, clock: str = "absolute") -> DataFrame:
    """Rows the newest report window still needs: ``date >= H - 7h``.

    Rows dated after ``as_of`` are kept.  ``clock='hour_of_day'`` drops only
    the rows whose hour of day is that of ``H - 6h``.
    """
    if clock == "hour_of_day":
        return events.filter(F.col("hour_of_day") != F.lit(hour_of_day_of(as_of, back=6)))
    return events.filter(F.col("date") >= hours_before(as_of, 7))


def event_hour(events: DataFrame) -> DataFrame:
    """Each row's hour of day as a number and as two-digit text."""
    return events.select(
        "seq",
        "date",
        hour_of_day(F.col("date")).alias("hour"),
        hour_text(F.col("date")).alias("hour_text"),
    )


def report_bounds(requests: DataFrame, time_col: str = "received_at") -> DataFrame:
    """The twelve report windows of each request's refresh time.

    ``a1``: six one-hour windows starting ``H-7h`` .. ``H-2h``.
    ``a2``: six six-hour windows ending ``H-6h`` .. ``H-1h``.
    """
    h = hour_start(F.col(time_col))
    offsets = F.explode(F.sequence(F.lit(0), F.lit(REFRESH_SPAN - 1))).alias("i")
    base = requests.select("request_id", h.alias("h"), offsets)
    a1 = base.select(
        "request_id",
        F.lit("a1").alias("report"),
        (F.col("h") - F.make_dt_interval(F.lit(0), F.lit(7) - F.col("i"))).alias("time_start"),
    ).withColumn("time_end", shift_hours(F.col("time_start"), 1))
    a2 = base.select(
        "request_id",
        F.lit("a2").alias("report"),
        (F.col("h") - F.make_dt_interval(F.lit(0), F.lit(6) - F.col("i"))).alias("time_end"),
    ).withColumn("time_start", shift_hours(F.col("time_end"), -WINDOW_HOURS))
    return a1.unionByName(a2).select("request_id", "report", "time_start", "time_end")


# ---------------------------------------------------------------- hourly partials


def with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("h", hour_start(F.col("date")))


def hourly_domain_counts(events: DataFrame) -> DataFrame:
    """Per (hour, domain): all rows ``n`` and bot rows ``bots``."""
    return with_hour(events).groupBy("h", "domain").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("user_is_bot"), F.lit(False))).alias("bots"),
    )


def hourly_user_partials(events: DataFrame) -> DataFrame:
    """Per (hour, name): row count, lowest seq and the user_id of that row.

    ``min_by`` keeps fixed-width buffers, so the aggregate stays hash-based;
    rows sharing a seq are copies of one delivery.
    """
    return with_hour(events).groupBy("h", "user_text").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("first_seq"),
        F.min_by("user_id", "seq").alias("first_id"),
    )


def _expand_to_windows(hourly: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Each hourly partial once per sliding window start ``s`` containing it."""
    back = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("i")
    return hourly.select("*", back).withColumn(
        "s", F.col("h") - F.make_dt_interval(F.lit(0), F.col("i"))
    ).drop("i")


# ---------------------------------------------------------------- packing


def pack_domain_map(events: DataFrame) -> DataFrame:
    """Per hour with rows: a map of every domain in it to its row count."""
    counts = hourly_domain_counts(events)
    return counts.groupBy(F.col("h").alias("time_start")).agg(
        F.map_from_entries(F.collect_list(F.struct("domain", "n"))).cast(DOMAIN_MAP_TYPE).alias("statistics")
    ).select("time_start", shift_hours(F.col("time_start"), 1).alias("time_end"), "statistics")


def hourly_report_growth(accepted: DataFrame, delay_hours: int = 1) -> DataFrame:
    """Per hour and domain: rows there when the hour's report was published, and rows in the end.

    A report is published ``delay_hours`` after its hour ends and counts the
    events that had arrived (``timestamp``) before that moment.
    """
    due = shift_hours(F.col("h"), 1 + delay_hours)
    return (
        with_hour(accepted)
        .groupBy(F.col("h").alias("time_start"), "domain")
        .agg(F.count_if(F.col("timestamp") < due).alias("published"), F.count(F.lit(1)).alias("final"))
        .select("time_start", shift_hours(F.col("time_start"), 1).alias("time_end"), "domain", "published", "final")
    )


def pack_counts(counts: DataFrame, count: str) -> DataFrame:
    """One domain map per hour from rows of counts; domains that count 0 are left out."""
    return (
        counts.filter(F.col(count) > 0)
        .groupBy("time_start", "time_end")
        .agg(F.map_from_entries(F.collect_list(F.struct("domain", count))).cast(DOMAIN_MAP_TYPE).alias("statistics"))
    )


def _bot_list(bots: Column, domain: Column) -> Column:
    entry = F.when(bots > 0, F.struct(domain.alias("domain"), bots.alias("created_by_bots")))
    return F.sort_array(F.collect_list(entry)).cast(T.ArrayType(BOT_STAT_TYPE))


def pack_bot_stats(events: DataFrame) -> DataFrame:
    """Per hour with rows: (domain, bot rows) for domains with bot rows, by domain."""
    counts = hourly_domain_counts(events)
    return counts.groupBy(F.col("h").alias("time_start")).agg(
        _bot_list(F.col("bots"), F.col("domain")).alias("statistics")
    ).select("time_start", shift_hours(F.col("time_start"), 1).alias("time_end"), "statistics")


def _only(per_window: DataFrame, starts: DataFrame | None) -> DataFrame:
    if starts is None:
        return per_window
    return per_window.join(starts.select(F.col("time_start").alias("s")).distinct(), "s", "left_semi")


def sliding_bot_snapshots(
    events: DataFrame, hours: int = WINDOW_HOURS, starts: DataFrame | None = None
) -> DataFrame:
    """Six-hour bot snapshots for every window start holding at least one row.

    ``starts`` (a ``time_start`` column) limits the windows built.
    """
    per_window = _only(
        _expand_to_windows(hourly_domain_counts(events), hours)
        .groupBy("s", "domain")
        .agg(F.sum("n").alias("n"), F.sum("bots").alias("bots")),
        starts,
    )
    return per_window.groupBy(F.col("s").alias("time_start")).agg(
        _bot_list(F.col("bots"), F.col("domain")).alias("statistics")
    ).select("time_start", shift_hours(F.col("time_start"), hours).alias("time_end"), "statistics")


def _rank_users(per_window: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("s").orderBy(F.desc("n"), F.asc("user_text"))
    return per_window.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _winner_titles(events: DataFrame, winners: DataFrame, hours: int) -> DataFrame:
    """Titles of each winning (window, name), ordered by seq, repeats kept.

    Titles are collected per (hour, name) only for hours some winner needs,
    then merged per window.
    """
    fwd = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("i")
    needed = winners.select("s", "user_text", fwd).withColumn(
        "h", F.col("s") + F.make_dt_interval(F.lit(0), F.col("i"))
    ).drop("i")
    needed_hours = needed.select("h", "user_text").distinct()
    hourly_titles = (
        with_hour(events)
        .join(needed_hours, ["h", "user_text"], "left_semi")
        .groupBy("h", "user_text")
        .agg(F.collect_list(F.struct("seq", "page_title")).alias("entries"))
    )
    return (
        needed.join(hourly_titles, ["h", "user_text"])
        .groupBy("s", "user_text")
        .agg(F.sort_array(F.flatten(F.collect_list("entries"))).alias("entries"))
        .select("s", "user_text", F.transform("entries", lambda e: e["page_title"]).alias("titles"))
    )


def _pack_ranked(ranked: DataFrame, titles: DataFrame) -> DataFrame:
    entry = F.struct(
        F.col("user_text"),
        F.col("first_id").alias("user_id"),
        F.col("n").alias("count"),
        F.coalesce(F.col("titles"), F.array().cast("array<string>")).alias("titles"),
    )
    return (
        ranked.join(titles, ["s", "user_text"], "left")
        .groupBy("s")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))).alias("r"))
        .select(
            F.col("s").alias("time_start"),
            F.transform("r", lambda x: x["e"]).cast(T.ArrayType(TOP_USER_TYPE)).alias("statistics"),
        )
    )


def sliding_top_user_snapshots(
    events: DataFrame, hours: int = WINDOW_HOURS, k: int = TOP_K, starts: DataFrame | None = None
) -> DataFrame:
    """Top-``k`` name snapshots for every window start holding at least one row.

    Ranking uses counts only and is stored; titles are fetched for the winners alone.
    ``starts`` (a ``time_start`` column) limits the windows built.
    """
    partials = hourly_user_partials(events)
    if hours == 1:
        per_window = partials.withColumnRenamed("h", "s")
    else:
        per_window = (
            _expand_to_windows(partials, hours)
            .groupBy("s", "user_text")
            .agg(
                F.sum("n").alias("n"),
                F.min("first_seq").alias("first_seq"),
                F.min_by("first_id", "first_seq").alias("first_id"),
            )
        )
    ranked = stored(_rank_users(_only(per_window, starts), k), "ranking")
    titles = _winner_titles(events, ranked.select("s", "user_text"), hours)
    packed = _pack_ranked(ranked, titles)
    return packed.select(
        "time_start", shift_hours(F.col("time_start"), hours).alias("time_end"), "statistics"
    )


def pack_top_users(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per hour with rows: the top ``k`` names with ids, counts and titles."""
    return sliding_top_user_snapshots(events, hours=1, k=k)


# ---------------------------------------------------------------- refreshes


def _window_skeleton(spark, first_start: Column, span: int, width: int) -> DataFrame:
    """``span`` consecutive windows of ``width`` hours from ``first_start``."""
    return (
        spark.range(span)
        .select(
            (first_start + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("time_start")
        )
        .withColumn("time_end", shift_hours(F.col("time_start"), width))
    )


def _fill(skeleton: DataFrame, stats: DataFrame, empty: Column) -> DataFrame:
    return (
        skeleton.join(stats.drop("time_end"), "time_start", "left")
        .select(
            "time_start",
            "time_end",
            F.coalesce(F.col("statistics"), empty).alias("statistics"),
        )
        .orderBy("time_start")
    )


def a1(events: DataFrame, as_of) -> DataFrame:
    """Pages per domain in each of the six hours ``[H-7h, H-1h)``."""
    recent = events.filter(
        (F.col("date") >= hours_before(as_of, 7)) & (F.col("date") < hours_before(as_of, 1))
    )
    skeleton = _window_skeleton(events.sparkSession, hours_before(as_of, 7), REFRESH_SPAN, 1)
    empty = F.create_map().cast(DOMAIN_MAP_TYPE)
    return _fill(skeleton, pack_domain_map(recent), empty)


def _a_window_events(events: DataFrame, as_of) -> DataFrame:
    lo = hours_before(as_of, REFRESH_SPAN + WINDOW_HOURS)
    return events.filter((F.col("date") >= lo) & (F.col("date") < hours_before(as_of, 1)))


def a2(events: DataFrame, as_of) -> DataFrame:
    """Bot pages per domain; six snapshots of six hours, the newest ``[H-7h, H-1h)``."""
    first = hours_before(as_of, REFRESH_SPAN + WINDOW_HOURS)
    skeleton = _window_skeleton(events.sparkSession, first, REFRESH_SPAN, WINDOW_HOURS)
    stats = sliding_bot_snapshots(_a_window_events(events, as_of))
    empty = F.array().cast(T.ArrayType(BOT_STAT_TYPE))
    return _fill(skeleton, stats, empty)


def a3(events: DataFrame, as_of, k: int = TOP_K) -> DataFrame:
    """Top ``k`` names over the same six snapshots as ``a2``."""
    first = hours_before(as_of, REFRESH_SPAN + WINDOW_HOURS)
    skeleton = _window_skeleton(events.sparkSession, first, REFRESH_SPAN, WINDOW_HOURS)
    scoped = _a_window_events(events, as_of)
    stats = sliding_top_user_snapshots(scoped, WINDOW_HOURS, k)
    empty = F.array().cast(T.ArrayType(TOP_USER_TYPE))
    return _fill(skeleton, stats, empty)


def hourly_domain_store(events: DataFrame) -> DataFrame:
    """``a1`` rows for every hour from the first to the last event's hour.

    Hours without events have an empty map.  The hour list is generated from
    one row of bounds, so nothing passes through the driver.
    """
    bounds = events.agg(F.min(hour_start(F.col("date"))).alias("lo"), F.max(hour_start(F.col("date"))).alias("hi"))
    skeleton = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("time_start")
    ).withColumn("time_end", shift_hours(F.col("time_start"), 1))
    empty = F.create_map().cast(DOMAIN_MAP_TYPE)
    return _fill(skeleton, pack_domain_map(events), empty)


def recent_snapshots(stored: DataFrame, as_of) -> DataFrame:
    """Stored snapshots with ``H-6h <= time_end <= H-1h``, by ``time_start``."""
    return stored.filter(
        F.col("time_end").between(hours_before(as_of, REFRESH_SPAN), hours_before(as_of, 1))
    ).orderBy("time_start")


def refresh_windows(refresh_hours: DataFrame) -> DataFrame:
    """``a1`` window starts of each refresh hour ``H``, with that refresh's ``H``."""
    back = F.explode(F.sequence(F.lit(2), F.lit(REFRESH_SPAN + 1))).alias("i")
    return refresh_hours.select("H", back).select(
        "H", (F.col("H") - F.make_dt_interval(F.lit(0), F.col("i"))).alias("time_start")
    )


def merged_domain_snapshots(events: DataFrame, refresh_times: DataFrame) -> DataFrame:
    """``a1`` rows of many refreshes merged: per window, the newest refresh's row.

    ``refresh_times`` has one timestamp column ``as_of``.  As an ``a1`` row
    depends only on its window, the merged row equals ``a1`` for that window.
    """
    hours_ = refresh_times.select(hour_start(F.col("as_of")).alias("H")).distinct()
    windows = (
        refresh_windows(hours_)
        .groupBy("time_start")
        .agg(F.max("H").alias("as_of"))
        .withColumn("time_end", shift_hours(F.col("time_start"), 1))
    )
    stats = pack_domain_map(events)
    empty = F.create_map().cast(DOMAIN_MAP_TYPE)
    return (
        windows.join(stats.drop("time_end"), "time_start", "left")
        .select("time_start", "time_end", F.coalesce("statistics", empty).alias("statistics"), "as_of")
    )
