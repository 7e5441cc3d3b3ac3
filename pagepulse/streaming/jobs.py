"""Runnable streaming jobs over a folder of tables.

Each job streams a table of the folder through its Structured Streaming
query with an available-now trigger, waits for the stream to drain, and
returns the stored result.  Checkpoints and outputs go to a fresh folder
under the session's shared root.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from pagepulse.plans import ingest_job, maintenance
from pagepulse.schema import FLAT_FIELDS
from pagepulse.session import new_work_dir
from pagepulse.sources.tables import read_events, read_user_pages, stream_path
from pagepulse.streaming import topic, transport


def _ingest(spark, folder):
    root = new_work_dir(spark, "stream-ingest")
    records = topic.read_topic_stream(spark, stream_path(spark, folder, "topic_records"))
    topic.stream_ingest_topic(records, root, root + "/_checkpoint").awaitTermination()
    return root


def run_stream_ingest_topic(spark, folder):
    root = _ingest(spark, folder)
    return ingest_job.read_facts(spark, root).select("partition", "offset", *FLAT_FIELDS)


def run_stream_user_pages(spark, folder):
    return ingest_job.read_user_pages(spark, _ingest(spark, folder))


def run_stream_domain_pages(spark, folder):
    return topic.domain_url_pages(spark, _ingest(spark, folder))


def run_merge_streamed_lookups(spark, folder):
    root = _ingest(spark, folder)
    maintenance.merge_lookups(root, read_events(spark, folder), read_user_pages(spark, folder))
    return maintenance.read_lookups(spark, root)


def run_stream_ingest_counts(spark, folder):
    return topic.ingest_totals(spark, _ingest(spark, folder))


def run_stream_feed_capture(spark, folder):
    root = new_work_dir(spark, "stream-capture")
    frames = topic.read_frame_stream(spark, stream_path(spark, folder, "feed_frames"))
    topic.stream_feed_capture(frames, root, root + "/_checkpoint").awaitTermination()
    return topic.captured_frames(spark, root).select("capture_id", "received_at", F.col("value"))


def run_stream_topic_transport(spark, folder):
    root = new_work_dir(spark, "stream-transport")
    frames = topic.read_frame_stream(spark, stream_path(spark, folder, "feed_frames"))
    transport.publish_feed(frames, root + "/topic", root + "/_publisher").awaitTermination()
    transport.consume_topic(spark, root + "/topic", root, root + "/_consumer").awaitTermination()
    return transport.consumed_records(spark, root)
