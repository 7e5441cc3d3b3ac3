"""Feed records pass a topic in a folder once each, whatever stops and starts again."""

import pytest
from pyspark.sql import functions as F

from pagepulse.operators import ingest
from pagepulse.sources import feed, folder_topic, store
from pagepulse.sources.tables import scan_table
from pagepulse.streaming import topic, transport

from .compare import same_bag, spark_rows
from .conftest import folder


def offsets_are_gapless(rows):
    for partition in {r["partition"] for r in rows}:
        found = sorted(r["offset"] for r in rows if r["partition"] == partition)
        assert found == list(range(len(found)))


def test_restarts_neither_lose_nor_repeat(spark, scratch, monkeypatch):
    frames = scan_table(spark, folder("sf0.01"), "feed_frames")
    source, log, out = f"{scratch}/feed", f"{scratch}/topic", f"{scratch}/out"

    def publish():
        stream = topic.read_frame_stream(spark, source, maxFilesPerTrigger="1")
        transport.publish_feed(stream, log, f"{scratch}/publisher").awaitTermination()

    def consume():
        transport.consume_topic(spark, log, out, f"{scratch}/consumer").awaitTermination()

    def failing_after(call):
        def stopped(*args, **options):
            call(*args, **options)
            raise RuntimeError("stopped for the test")

        return stopped

    frames.filter("capture_id % 3 = 0").coalesce(1).write.parquet(source)
    for step, module, name in ((publish, folder_topic, "publish_batch"), (consume, store, "write_batch")):
        # The work is done, but the stream stops before its checkpoint says so.
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped for the test"):
            patch.setattr(module, name, failing_after(getattr(module, name)))
            step()
        step()
    first = transport.consumed_records(spark, out).collect()
    assert len({r["partition"] for r in first}) == 3
    for rest in (1, 2):
        frames.filter(f"capture_id % 3 = {rest}").coalesce(1).write.mode("append").parquet(source)
        publish()
    consume()
    rows = transport.consumed_records(spark, out).collect()
    offsets_are_gapless(rows)
    assert set(first) <= set(rows)
    kept = spark_rows(feed.capture_feed_to_topic(frames).select("capture_id", "value"))
    assert same_bag([(r["capture_id"], r["value"]) for r in rows], kept)


def test_offsets_of_a_batch_rise_with_capture_id(spark, scratch):
    frames = feed.capture_feed_to_topic(scan_table(spark, folder("sf0.001"), "feed_frames"))
    for _ in range(2):
        folder_topic.publish_batch(frames.repartition(5), scratch + "/topic", "w", 0)
    folder_topic.publish_batch(frames.limit(0), scratch + "/topic", "w", 1)
    transport.consume_topic(spark, scratch + "/topic", scratch + "/out", scratch + "/ck").awaitTermination()
    rows = transport.consumed_records(spark, scratch + "/out").collect()
    assert len(rows) == frames.count()
    offsets_are_gapless(rows)
    for partition in range(3):
        ids = [r["capture_id"] for r in sorted(rows, key=lambda r: r["offset"]) if r["partition"] == partition]
        assert ids and ids == sorted(ids)


def test_ingest_reads_the_topic(spark, scratch):
    frames = feed.capture_feed_to_topic(scan_table(spark, folder("sf0.001"), "feed_frames"))
    folder_topic.publish_batch(frames, scratch + "/topic", "w", 0)
    topic.stream_ingest_topic(folder_topic.read_topic(spark, scratch + "/topic"), scratch + "/out", scratch + "/ck").awaitTermination()
    records = frames.select(
        F.col("value").cast("binary").alias("value"), F.lit(0).alias("partition"), F.col("capture_id").alias("offset"),
        F.col("received_at").alias("timestamp"),
    )
    totals = topic.ingest_totals(spark, scratch + "/out").first()
    assert totals["records"] == frames.count() and totals["accepted"] == ingest.accepted_events(records).count()
