"""Exports: JSON lines, topic payloads rebuilt from history, and feed capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.sources import feed, sinks


def event_payloads(events: DataFrame) -> DataFrame:
    """Each event row as a page-create payload: ``seq, value``.

    ``meta.dt`` is ``yyyy-MM-ddTHH:mm:ssZ``; ``performer.user_id`` is left out
    when it is 0, as events without an account carry none.  Flattening the
    payload again gives back the row.
    """
    meta = F.struct(
        F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("dt"),
        F.col("domain").alias("domain"),
        F.col("url").alias("uri"),
    )
    performer = F.struct(
        F.col("user_text").alias("user_text"),
        F.col("user_is_bot").alias("user_is_bot"),
        F.when(F.col("user_id") != 0, F.col("user_id")).alias("user_id"),
    )
    payload = F.struct(
        meta.alias("meta"),
        F.col("page_id").alias("page_id"),
        F.col("page_title").alias("page_title"),
        performer.alias("performer"),
    )
    return events.select("seq", F.to_json(payload).alias("value"))


def republish_history(events: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Publish every event back as an unkeyed topic payload; return ``seq, value``.

    Payloads are built once and stored under ``path/payloads``; the topic
    rows (``key`` null, ``value`` bytes) are published from that table.
    """
    event_payloads(events).write.mode("errorifexists").parquet(path + "/payloads")
    stored = events.sparkSession.read.parquet(path + "/payloads")
    sinks.publish(stored, fmt, path + "/topic")
    return stored


def export_json(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON lines to ``path``; return them as one ``json`` column."""
    sinks.write_json(rows, path)
    return rows.sparkSession.read.text(path).select(F.col("value").alias("json"))


def capture_feed_to_topic(frames: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Publish the kept message payloads of captured frames, unkeyed."""
    kept = feed.capture_feed_to_topic(frames)
    kept.select("capture_id", "received_at", "value").write.mode("errorifexists").parquet(path + "/captured")
    stored = frames.sparkSession.read.parquet(path + "/captured")
    sinks.publish(stored, fmt, path + "/topic")
    return stored
