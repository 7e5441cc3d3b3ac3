"""Structured Streaming jobs over the topic and the feed capture.

Sources are any streaming DataFrame of topic-shaped records (``value``,
``partition``, ``offset``, ``timestamp``): a broker read with
``format('kafka')`` or a folder of topic-shaped files.  The record logic is
the batch ingest's, applied per micro-batch or as stateless projections.

* Ingest fans each micro-batch out to the fact, rejects and lookup tables
  with ``foreachBatch``.  All tables show a micro-batch at once, and a replayed
  one replaces itself; the checkpoint makes a restart resume after the last
  committed batch.
* Report streams aggregate by event time with a one-hour watermark in append
  mode, so a window is emitted once, when event time has passed it, and its
  state is then dropped.  Six-hour sliding windows are chained on the hourly
  results, so an event too late for its hour is dropped from all six windows
  alike.  Ranking and packing happen per micro-batch, outside the stateful
  aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators import ingest
from pagepulse.plans import ingest_job
from pagepulse.schema import BOT_STAT_TYPE, DOMAIN_MAP_TYPE, FEED_SCHEMA, TOPIC_SCHEMA
from pagepulse.session import ensure_utc
from pagepulse.sources import feed, sinks, store

WATERMARK = "1 hour"
TOP_K = 20

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("records", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def read_topic_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Topic records as a stream: from a broker (``fmt='kafka'``) or a folder."""
    ensure_utc(spark)
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select("value", "partition", "offset", "timestamp")
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt).options(**options)
    return reader.load(path)


def read_frame_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Captured feed frames as a stream from a folder."""
    ensure_utc(spark)
    return spark.readStream.schema(FEED_SCHEMA).format(fmt).options(**options).load(path)


def run_stream(writer, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def query_name(batch: DataFrame) -> str:
    """The id that a query keeps in its checkpoint, from inside its ``foreachBatch``."""
    return "stream-" + batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


# ---------------------------------------------------------------- ingest


def counted(records: DataFrame) -> DataFrame:
    """Classified records with per-batch counts published as progress metrics."""
    classified = ingest.classify_records(records)
    return classified.observe(
        "ingest_counts",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def stream_ingest_topic(records: DataFrame, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Continuously ingest topic records into the tables under ``root``.

    Each micro-batch writes its accepted rows, rejects, lookup rows and
    counts under its own batch id.  It is kept while they are written, so it holds
    no payloads but those of rejects, the only ones that are stored.
    """
    payload = F.when(F.col("reason").isNotNull(), F.col("text"))
    kept = counted(records).withColumn("text", payload).drop("value")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counts = batch.agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("reason").isNull()).alias("accepted"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            )
            ingest_job.write_ingest_batch(batch, root, batch_id, query_name(batch), counts=counts)
        finally:
            batch.unpersist()

    return run_stream(kept.writeStream.foreachBatch(write), checkpoint, trigger_once)


def ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of records read, accepted and rejected by a streaming ingest."""
    counts = store.read_batches(spark, root, "counts", COUNTS_SCHEMA)
    return counts.agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )


def domain_url_pages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (domain, url, page_id) of the ingested events."""
    return ingest_job.read_facts(spark, root).select("domain", "url", "page_id").distinct()


# ---------------------------------------------------------------- feed capture


def stream_feed_capture(frames: DataFrame, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Continuously turn captured frames into unkeyed topic records.

    Each micro-batch stores its kept frames under its batch id and publishes
    their payloads to ``root/topic``, also under the batch id.
    """
    kept = feed.capture_feed_to_topic(frames)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.write_batch({"captured": batch, "topic": sinks.topic_rows(batch)}, root, batch_id, query_name(batch))
        finally:
            batch.unpersist()

    return run_stream(kept.writeStream.foreachBatch(write), checkpoint, trigger_once)


CAPTURED_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def captured_frames(spark: SparkSession, root: str) -> DataFrame:
    return store.read_batches(spark, root, "captured", CAPTURED_SCHEMA).drop("writer", "batch_id")


# ---------------------------------------------------------------- report streams


def accepted_stream(records: DataFrame) -> DataFrame:
    """Accepted events of a record stream, with the event-time watermark."""
    classified = ingest.classify_records(records)
    return (
        classified.filter(F.col("reason").isNull())
        .select("partition", "offset", "timestamp", *ingest.FLAT_FIELDS)
        .withWatermark("date", WATERMARK)
    )


def hourly_domain_stream(events: DataFrame) -> DataFrame:
    """Closed one-hour windows per domain: rows and bot rows."""
    return events.groupBy(F.window("date", "1 hour"), "domain").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.coalesce(F.col("user_is_bot"), F.lit(False))).alias("bots"),
    )


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def stream_hourly_domains(records: DataFrame, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Tumbling hourly counts per domain, stored as rows and as snapshot maps."""
    hourly = hourly_domain_stream(accepted_stream(records)).select(
        F.col("window.start").alias("time_start"), F.col("window.end").alias("time_end"), "domain", "count"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.write_batch({"hourly": batch}, root, batch_id, query_name(batch))
            packed = batch.groupBy("time_start", "time_end").agg(
                F.map_from_entries(F.collect_list(F.struct("domain", "count"))).cast(DOMAIN_MAP_TYPE).alias("statistics")
            )
            store.write_snapshots(packed, f"{root}/a1")
        finally:
            batch.unpersist()

    return run_stream(hourly.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger_once)


def hourly_rows(spark: SparkSession, root: str) -> DataFrame:
    return store.read_batches(spark, root, "hourly", HOURLY_SCHEMA).drop("writer", "batch_id")


def stream_bot_domains(records: DataFrame, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Six-hour bot counts per domain, sliding hourly, stored as snapshots.

    Bots are counted with ``count_if`` rather than filtered out first, so
    non-bot events still advance the watermark and close windows.
    """
    hourly = accepted_stream(records).groupBy(F.window("date", "1 hour"), "domain").agg(
        F.count_if(F.coalesce(F.col("user_is_bot"), F.lit(False))).alias("bots")
    )
    sliding = hourly.groupBy(F.window(F.window_time("window"), "6 hours", "1 hour").alias("w"), "domain").agg(
        F.sum("bots").alias("bots")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        entry = F.when(F.col("bots") > 0, F.struct(F.col("domain"), F.col("bots").cast("bigint").alias("created_by_bots")))
        packed = (
            batch.groupBy(F.col("w.start").alias("time_start"), F.col("w.end").alias("time_end"))
            .agg(F.sort_array(F.collect_list(entry)).cast(T.ArrayType(BOT_STAT_TYPE)).alias("statistics"))
            .filter(F.size("statistics") > 0)
        )
        store.write_snapshots(packed, f"{root}/a2")

    return run_stream(sliding.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger_once)
