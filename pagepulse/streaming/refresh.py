"""One continuous refresh of the three hourly reports from the topic.

Every micro-batch stores its events, closes the hours that event time has left
behind by the delay, and publishes the reports that end with them.  Counts,
ranking and titles are computed from the stored events of the last six hours
when a window closes, so nothing is kept as stream state, and titles are read
for the winners alone.  An event whose hour is closed already is late: it goes
to a table of its own and into no report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators import ingest, reports
from pagepulse.plans import ingest_job
from pagepulse.schema import A1_SCHEMA, A2_SCHEMA, A3_SCHEMA, BOT_STAT_TYPE, DOMAIN_MAP_TYPE
from pagepulse.sources import manifest, store
from pagepulse.streaming.topic import TOP_K, query_name, run_stream

HOUR = 3600
DELAY = HOUR
REPORTS = ("a1", "a2", "a3")


def _spans(spark: SparkSession, root: str, writer: str, before: int) -> dict[int, tuple[int, int]]:
    """Earliest and latest event second of the writer's batches before a number."""
    found = {}
    for piece, span in manifest.read_version(spark, root).pieces.items():
        name, by, batch_id = piece.split("/")
        if name == "span" and by == writer and int(batch_id) < before:
            first, last = span.split()
            found[int(batch_id)] = (int(first), int(last))
    return found


def _publish(events: DataFrame, root: str, closed: int, now: int, kinds: tuple[str, ...], k: int) -> None:
    """Store the reports of all windows that end after ``closed`` and not after ``now``."""
    snapshots = {
        "a1": reports.pack_domain_map,
        "a2": reports.sliding_bot_snapshots,
        "a3": lambda rows: reports.sliding_top_user_snapshots(rows, k=k),
    }
    ends = F.unix_seconds("time_end")
    for kind in kinds:
        store.write_snapshots(snapshots[kind](events).filter((ends > closed) & (ends <= now)), f"{root}/{kind}")


def refresh_reports(
    batch: DataFrame, batch_id: int, root: str, writer: str, kinds: tuple[str, ...] = REPORTS, k: int = TOP_K
) -> None:
    """Store one micro-batch of events and publish the windows that it closes.

    What is late follows from the batches before it, so a repeated batch gives
    the same rows.
    """
    spark = batch.sparkSession
    spans = _spans(spark, root, writer, batch_id)
    closed = max((last for _, last in spans.values()), default=0) - DELAY
    batch = batch.persist()
    try:
        first, last = batch.agg(F.unix_seconds(F.min("date")), F.unix_seconds(F.max("date"))).first()
        if first is None:
            return
        hour_end = F.unix_seconds(F.date_trunc("hour", "date")) + HOUR
        tables = {"recent": batch.filter(hour_end > closed), "late": batch.filter(hour_end <= closed)}
        store.write_batch(tables, root, batch_id, writer, notes={"span": f"{first} {last}"})
    finally:
        batch.unpersist()
    now = last - DELAY
    if now // HOUR <= closed // HOUR:
        return
    oldest = closed // HOUR * HOUR - (reports.WINDOW_HOURS - 1) * HOUR
    wanted = [(writer, i) for i, span in (spans | {batch_id: (first, last)}).items() if span[1] >= oldest]
    recent = store.read_batches(spark, root, "recent", ingest_job.FACT_SCHEMA, wanted)
    events = recent.filter(F.unix_seconds("date").between(max(oldest, -(1 << 40)), now - 1))
    numbered = ingest.arrival_seq(events.drop("writer", "batch_id")).persist()
    try:
        _publish(numbered, root, closed, now, kinds, k)
    finally:
        numbered.unpersist()


def stream_refresh_reports(
    records: DataFrame, root: str, checkpoint: str, trigger_once: bool = True, kinds: tuple[str, ...] = REPORTS, k: int = TOP_K
) -> StreamingQuery:
    """Follow the topic and publish the reports of each hour once event time is an hour past it.

    Snapshots are stored under ``root`` by report; rows with the same window
    start are replaced.
    """
    accepted = ingest.accepted_events(records)
    write = lambda batch, batch_id: refresh_reports(batch, batch_id, root, query_name(batch), kinds, k)
    return run_stream(accepted.writeStream.foreachBatch(write), checkpoint, trigger_once)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that came after their hour was closed."""
    return store.read_batches(spark, root, "late", ingest_job.FACT_SCHEMA)


def published_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per published hour: domain counts of the hour, bot counts and top users of the six hours up to it."""
    read = lambda name, schema, column: store.read_snapshots(spark, f"{root}/{name}", schema).select(
        "time_end", F.col("statistics").alias(column)
    )
    return (
        read("a3", A3_SCHEMA, "top_users")
        .join(read("a2", A2_SCHEMA, "bot_counts"), "time_end", "left")
        .join(read("a1", A1_SCHEMA, "domain_counts"), "time_end", "left")
        .select(
            "time_end",
            F.coalesce("domain_counts", F.create_map().cast(DOMAIN_MAP_TYPE)).alias("domain_counts"),
            F.coalesce("bot_counts", F.array().cast(f"array<{BOT_STAT_TYPE.simpleString()}>")).alias("bot_counts"),
            "top_users",
        )
    )
