"""Session settings and shared working folders.

Every job pins the session time zone to UTC: event times are UTC and the
hour-of-day and report labels must not depend on the machine's zone.

Jobs that write tables or stream state put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), read from the session.  Only a
local session may do without one; it then uses its warehouse folder.  On a
cluster a missing setting is an error, since executors would each write to
their own disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session.

    Payloads may repeat a key, as JSON allows; the last one counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and work tables."""
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder; return it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/pagepulse/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str = "stage") -> DataFrame:
    """``frame`` written as a table in a fresh work folder and read back.

    Later jobs neither repeat its work nor depend on the executors that did it.
    Unlike a checkpoint, the rows are computed once.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


# Settings for large inputs: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
}

SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def configure_for_scale(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Apply the large-input settings and size the shuffle for ``input_bytes``.

    One shuffle partition per 256 MiB of input keeps each task's share of a
    shuffle within executor memory; adaptive execution then merges small
    partitions and splits skewed ones at run time.
    """
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    partitions = max(200, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return ensure_utc(spark)
