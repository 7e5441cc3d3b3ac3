"""Maintenance of the stored lookup tables.

Lookups are stored in buckets.  A merge writes the buckets anew into which its
rows fall and leaves all other files as they are; readers switch once it has
committed.  Compactions write complete new versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.operators import lookups
from pagepulse.plans import ingest_job
from pagepulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from pagepulse.sources import manifest, store

# A new table's days have one bucket for so many shuffle partitions of the session.
PARTITIONS_OF_A_BUCKET = 16

# Rows of the merged user pages carry what orders them: arrivals of the topic
# come after stored rows, which go by seq.
ARRIVAL_ORDER = ["timestamp", "partition", "offset", "seq", "user_text"]
MERGED_USER_PAGE_SCHEMA = T.StructType(
    ingest_job.USER_PAGE_ROW_SCHEMA.fields + [T.StructField("seq", T.LongType())]
)
FOLDED_SCHEMA = T.StructType([T.StructField("writer", T.StringType()), T.StructField("batch_id", T.LongType())])

# The merged lookup tables: schema, and the batch-partitioned table each folds.
LOOKUPS = {
    "created_domains": (ingest_job.DOMAIN_PAGE_SCHEMA, "domain_pages"),
    "pages_by_userid": (MERGED_USER_PAGE_SCHEMA, "user_pages"),
    "pageids": (ingest_job.PAGE_ID_SCHEMA, "page_ids"),
}


def compact_user_pages(stored: DataFrame, root: str) -> DataFrame:
    """Resolve the batch-partitioned user pages into a new compacted version."""
    path = store.write_new_version(lookups.compact_user_pages(stored), root)
    return stored.sparkSession.read.parquet(path)


def upsert_user_pages(rows: DataFrame, root: str) -> DataFrame:
    """Merge rows (stored user pages or events) into the user pages at ``root``.

    Buckets are parts of days: events are mostly new, so old days keep their files.
    """
    columns = rows.select("user_id", "date", "url", "user_text", "seq")
    _merge_user_pages(columns, root, ["seq", "user_text"])
    found = manifest.read_buckets(rows.sparkSession, root, columns.schema)
    return found.select("user_id", "user_text", "url", "date", "seq")


def _merge_user_pages(rows: DataFrame, root: str, order: list[str]) -> None:
    buckets = -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_OF_A_BUCKET)
    day = F.date_format("date", "yyyyMMdd")
    manifest.merge_buckets(rows, root, ["user_id", "date", "url"], _latest_by(order), day, buckets)


def _once(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.dropDuplicates(keys)


def _latest_by(order: list[str]) -> Callable[[DataFrame, list[str]], DataFrame]:
    """Keep of every key its greatest row by the order columns, nulls first."""
    last = F.max(F.struct(*order)).alias("last")
    return lambda rows, keys: rows.groupBy(*keys).agg(last).select(*keys, "last.*")


def upsert_set(events: DataFrame, columns: list[str], root: str) -> DataFrame:
    """Merge the distinct ``columns`` of events into the set stored at ``root``.

    Applying the same events twice leaves the same set.
    """
    new = events.select(*columns).distinct()
    manifest.merge_buckets(new, root, columns, _once)
    return manifest.read_buckets(events.sparkSession, root, new.schema)


def compact_event_history(events: DataFrame, path: str) -> DataFrame:
    """Write the history to ``path`` by UTC day, with one row per delivery (``seq``).

    Copies of a delivery share date and seq, so one exchange by ranges of both
    serves the removal of copies and the layout: a busy day spreads over many
    tasks, and each task writes few days.
    """
    once = events.repartitionByRange("date", "seq").dropDuplicates(["date", "seq"])
    once.withColumn("day", F.to_date("date")).write.mode("errorifexists").partitionBy("day").parquet(path)
    return events.sparkSession.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def merge_lookups(root: str, events: DataFrame, user_pages: DataFrame) -> None:
    """Fold stored events, stored user pages and all new ingest batches into the lookups under ``root``.

    The folded batches are listed last, so a later merge reads only newer ones,
    and a merge that failed is safely redone.
    """
    spark = events.sparkSession
    folded = store.read_current(spark, f"{root}/lookups/folded", FOLDED_SCHEMA)
    fresh = ingest_job.finished_batches(spark, root).join(folded, ["writer", "batch_id"], "left_anti")
    rows = ["user_id", "date", "url", "user_text", "seq"]
    given = {
        "created_domains": events,
        "pages_by_userid": events.select(*rows).unionByName(user_pages.select(*rows)),
        "pageids": events,
    }
    for name, (schema, batches) in LOOKUPS.items():
        target = f"{root}/lookups/{name}"
        streamed = store.read_batches(spark, root, batches, schema).join(fresh, ["writer", "batch_id"], "left_semi")
        new = spark.createDataFrame([], schema)
        for part in (streamed, given[name]):
            known = [c for c in schema.names if c in part.columns]
            new = new.unionByName(part.select(*known), allowMissingColumns=True)
        if name == "pages_by_userid":
            _merge_user_pages(new, target, ARRIVAL_ORDER)
        else:
            manifest.merge_buckets(new.distinct(), target, schema.names, _once)
    store.write_new_version(folded.unionByName(fresh), f"{root}/lookups/folded")


def read_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The current versions of the merged lookups as one table; ``lookup`` names each row's table."""
    columns = {"domain": "string", "page_id": "bigint", "user_id": "bigint", "date": "timestamp", "url": "string",
               "user_text": "string"}
    parts = []
    for name, (schema, _) in LOOKUPS.items():
        values = [(F.col(c) if c in schema.names else F.lit(None).cast(t)).alias(c) for c, t in columns.items()]
        parts.append(manifest.read_buckets(spark, f"{root}/lookups/{name}", schema).select(F.lit(name).alias("lookup"), *values))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
