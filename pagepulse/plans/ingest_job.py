"""The ingest jobs: topic records and feed archives into the fact, rejects and lookup tables.

Tables under the job's root folder, each row with its ``writer`` and ``batch_id``:

* ``events``       accepted rows: partition, offset, timestamp and the nine
                   event columns; the first three give the arrival order;
* ``rejects``      rejected records: partition, offset, timestamp, value, reason;
* ``domain_pages`` ``(domain, url)`` rows of the batch;
* ``page_ids``     ``(page_id, url)`` rows of the batch;
* ``user_pages``   resolved ``(user_id, user_text, url, date)`` rows;
* ``offsets``      the lowest and highest offset of the batch per topic partition.

A batch first drops records that are stored already, whatever their order of
arrival, so rerunning the same input writes nothing.  Only stored batches whose
offsets overlap the new ones are read for that.  All tables show a batch at
once, when it is complete: a batch that failed part-way leaves no trace, and of
two jobs that store the same records at once, the later one looks again.
Lookups are resolved on read (distinct sets, latest name per key), so batches
never need rewriting.  In the same way a rejected record that a later recovery
stored as an event is left out of the rejects.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions.time import parse_zoned_time
from pagepulse.operators import ingest, lookups
from pagepulse.schema import EVENT_SCHEMA, FLAT_FIELDS
from pagepulse.sources import feed, manifest, store

RECOVERY_WRITER = "recovery"

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("lowest", T.LongType()),
        T.StructField("highest", T.LongType()),
    ]
)


def finished_batches(spark: SparkSession, root: str) -> DataFrame:
    """``writer, batch_id`` of every stored batch."""
    return spark.createDataFrame(store.list_batches(spark, root), "writer string, batch_id bigint")


def next_batch_id(spark: SparkSession, root: str, writer: str = store.BATCH_WRITER) -> int:
    return max((number for name, number in store.list_batches(spark, root) if name == writer), default=-1) + 1


def new_records(records: DataFrame, root: str) -> DataFrame:
    """Records whose (partition, offset) no finished batch has stored."""
    spark = records.sparkSession
    spans = records.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    overlapping = (
        store.read_batches(spark, root, "offsets", OFFSETS_SCHEMA)
        .join(spans, "partition")
        .filter((F.col("lowest") <= F.col("high")) & (F.col("highest") >= F.col("low")))
        .select("writer", "batch_id")
        .distinct()
    )
    place = ("partition", "offset", "writer", "batch_id")
    stored = read_facts(spark, root).select(*place).unionByName(read_rejects(spark, root).select(*place))
    seen = stored.join(overlapping, ["writer", "batch_id"], "left_semi")
    return records.join(seen, ["partition", "offset"], "left_anti").select(*records.columns)


def write_ingest_batch(
    classified: DataFrame,
    root: str,
    batch_id: int,
    writer: str = store.BATCH_WRITER,
    after: manifest.Version | None = None,
    **more: DataFrame,
) -> bool:
    """Write one classified batch, and any more tables, to the tables under ``root``."""
    accepted = classified.filter(F.col("reason").isNull())
    facts = accepted.select("partition", "offset", "timestamp", *FLAT_FIELDS)
    rejects = classified.filter(F.col("reason").isNotNull())
    tables = {
        "events": facts,
        "rejects": rejects.select("partition", "offset", "timestamp", F.col("text").alias("value"), "reason"),
        "domain_pages": lookups.domain_pages(accepted),
        "page_ids": lookups.page_ids(accepted),
        "user_pages": latest_by_arrival(facts),
        "offsets": classified.groupBy("partition").agg(F.min("offset").alias("lowest"), F.max("offset").alias("highest")),
    }
    return store.write_batch(tables | more, root, batch_id, writer, after)


def ingest_topic_batch(records: DataFrame, root: str) -> int | None:
    """Ingest the not-yet-ingested records; return the batch id, or None.

    Decoding and validation run once; the classified batch is persisted
    (memory and disk, recomputed from its lineage if an executor is lost) and
    feeds every table write.
    """
    return _write_next_batch(records.sparkSession, lambda: ingest.classify_records(new_records(records, root)), root, store.BATCH_WRITER)


def _write_next_batch(spark: SparkSession, find: Callable[[], DataFrame], root: str, writer: str) -> int | None:
    """Store what ``find`` finds; find it again if another batch was stored meanwhile."""
    while True:
        before = manifest.read_version(spark, root)
        classified = find().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if classified.isEmpty():
                return None
            batch_id = next_batch_id(spark, root, writer)
            if write_ingest_batch(classified, root, batch_id, writer, before):
                return batch_id
        finally:
            classified.unpersist()


def recover_rejected_events(spark: SparkSession, root: str) -> int | None:
    """Store rejected records whose only fault is a fraction or zone offset in their event time.

    They become events of a recovery batch and leave the rejects.  Returns the
    batch id, or None when nothing can be recovered, as in a rerun.
    """

    def recoverable() -> DataFrame:
        untimely = read_rejects(spark, root).filter(F.col("reason") == "bad_event_time")
        again = ingest.classify_records(untimely.select("partition", "offset", "timestamp", "value"), parse_zoned_time)
        return again.filter(F.col("reason").isNull())

    return _write_next_batch(spark, recoverable, root, RECOVERY_WRITER)


def archive_writer(path: str) -> str:
    """The name under which the events of the archive at ``path`` are stored."""
    return "archive-" + hashlib.sha256(path.encode()).hexdigest()[:16]


def import_feed_archive(spark: SparkSession, path: str, root: str) -> None:
    """Load raw feed capture files into the tables; data that is not JSON is dropped.

    Importing the same path again replaces its rows.  Archived events have no
    place in the topic (null partition, offset and timestamp): a name that the
    topic gives to the same page wins, and among archived ones the greatest.
    """
    messages = feed.keep_messages(feed.parse_frames(feed.read_feed_text(spark, path)))
    records = messages.select(
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("data").alias("value"),
    )
    no_json = F.coalesce(F.col("reason").isin("null_value", "empty_value", "malformed_json"), F.lit(False))
    classified = ingest.classify_records(records).filter(~no_json).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_ingest_batch(classified, root, 0, archive_writer(path))
    finally:
        classified.unpersist()


FACT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
    + [f for f in EVENT_SCHEMA.fields if f.name in FLAT_FIELDS]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

USER_PAGE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

DOMAIN_PAGE_SCHEMA = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("url", T.StringType())]
)
PAGE_ID_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType())]
)


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    return store.read_batches(spark, root, "events", FACT_SCHEMA)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejected records, without those that a finished recovery turned into events."""
    recovered = (
        read_facts(spark, root)
        .filter(F.col("writer") == RECOVERY_WRITER)
        .select("partition", "offset")
    )
    return store.read_batches(spark, root, "rejects", REJECT_SCHEMA).join(recovered, ["partition", "offset"], "left_anti")


def read_domain_pages(spark: SparkSession, root: str) -> DataFrame:
    return store.read_batches(spark, root, "domain_pages", DOMAIN_PAGE_SCHEMA).select("domain", "url").distinct()


def read_page_ids(spark: SparkSession, root: str) -> DataFrame:
    return store.read_batches(spark, root, "page_ids", PAGE_ID_SCHEMA).select("page_id", "url").distinct()


def latest_by_arrival(rows: DataFrame) -> DataFrame:
    """One row per (user_id, date, url): the name of its last arrival.

    Arrival order is (timestamp, partition, offset), the order of the topic.
    Applying it again to its own output gives the same rows, so per-batch
    results can be merged by resolving their union.
    """
    last = F.max(F.struct("timestamp", "partition", "offset", "user_text")).alias("last")
    return rows.groupBy("user_id", "date", "url").agg(last).select(
        "user_id",
        F.col("last.user_text").alias("user_text"),
        "url",
        "date",
        F.col("last.timestamp").alias("timestamp"),
        F.col("last.partition").alias("partition"),
        F.col("last.offset").alias("offset"),
    )


def read_user_pages(spark: SparkSession, root: str) -> DataFrame:
    """The resolved user pages: one row per key, the last arrival's name."""
    rows = store.read_batches(spark, root, "user_pages", USER_PAGE_ROW_SCHEMA)
    return latest_by_arrival(rows).select("user_id", "user_text", "url", "date")
