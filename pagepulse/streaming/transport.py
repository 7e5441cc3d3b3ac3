"""The captured feed through a topic: one stream publishes, another consumes.

Either may stop at any point.  The publisher's checkpoint holds its position in
the feed, and a batch that it publishes again is known to the topic.  The
consumer's checkpoint holds its position in every partition, and a batch that it
reads again replaces what the same batch stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.sources import feed, folder_topic, store
from pagepulse.streaming.topic import query_name, run_stream

CONSUMED_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def publish_feed(frames: DataFrame, topic: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Publish the payloads of a stream of captured frames to the topic in folder ``topic``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder_topic.publish_batch(batch, topic, query_name(batch), batch_id)

    return run_stream(feed.capture_feed_to_topic(frames).writeStream.foreachBatch(publish), checkpoint, trigger_once)


def consume_topic(spark: SparkSession, topic: str, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Store the topic's records under ``root`` as they come."""
    records = folder_topic.read_topic(spark, topic).selectExpr("capture_id", "partition", "offset", "CAST(value AS STRING) AS value")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch({"consumed": batch}, root, batch_id, query_name(batch))

    return run_stream(records.writeStream.foreachBatch(write), checkpoint, trigger_once)


def consumed_records(spark: SparkSession, root: str) -> DataFrame:
    """All records that ``consume_topic`` stored under ``root``."""
    return store.read_batches(spark, root, "consumed", CONSUMED_SCHEMA).drop("writer", "batch_id")
