"""Stored tables on plain Parquet: snapshot tables, versions and batch partitions.

Plain Parquet has no ``MERGE``, so the engine keeps three layouts whose
rewrites are idempotent:

* snapshot tables, partitioned by window start and written with dynamic
  partition overwrite, so a rewrite replaces exactly the rows with the same
  start and keeps the others;
* versioned tables, where every merge writes a complete new version folder
  and readers take the newest version whose write committed, so a reader never
  sees a half-written table and the input of a merge is never overwritten;
* batch tables, where a batch, named by its writer and number, writes its rows
  of all tables into new folders and then lists them in a log (see
  ``manifest``); a repeated batch replaces its rows, and keys are resolved on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.sources import manifest

SLOT_COLUMN = "slot"
VERSION_PREFIX = "version="
BATCH_WRITER = "batch"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


# ---------------------------------------------------------------- snapshots


def write_snapshots(rows: DataFrame, path: str) -> None:
    """Store snapshot rows, replacing stored rows with the same ``time_start``."""
    slot = F.date_format(F.col("time_start"), "yyyyMMddHH")
    (
        rows.withColumn(SLOT_COLUMN, slot)
        .repartition(SLOT_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SLOT_COLUMN)
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot table under its schema, without the partition column."""
    full = T.StructType(list(schema.fields) + [T.StructField(SLOT_COLUMN, T.StringType())])
    return spark.read.schema(full).parquet(path).drop(SLOT_COLUMN)


# ---------------------------------------------------------------- versions


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write committed, ascending."""
    found = []
    for name in _list_dirs(spark, root):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            if path_exists(spark, f"{root}/{name}/_SUCCESS"):
                found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/{VERSION_PREFIX}{versions[-1]:08d}" if versions else None


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of a versioned table; empty if none."""
    path = current_version_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_new_version(rows: DataFrame, root: str) -> str:
    """Write ``rows`` as the next version of the table at ``root``.

    The previous version stays in place and readers switch only once the new
    folder's write has committed.
    """
    spark = rows.sparkSession
    names = [
        int(n[len(VERSION_PREFIX):])
        for n in _list_dirs(spark, root)
        if n.startswith(VERSION_PREFIX) and n[len(VERSION_PREFIX):].isdigit()
    ]
    path = f"{root}/{VERSION_PREFIX}{(max(names) + 1 if names else 1):08d}"
    rows.write.mode("errorifexists").parquet(path)
    return path


# ---------------------------------------------------------------- batches


def write_batch(
    tables: dict[str, DataFrame],
    root: str,
    batch_id: int,
    writer: str = BATCH_WRITER,
    after: manifest.Version | None = None,
    notes: dict[str, str] | None = None,
) -> bool:
    """Write one batch of a writer to several tables, which all show it at once.

    It replaces what the same batch wrote before.  Writers number their batches
    on their own.  With ``after`` nothing changes and the result is False if
    anybody has committed since that version.  ``notes`` are short texts about the
    batch, kept in the log under names that no table has.
    """
    run, spark = uuid.uuid4().hex, None
    for name, rows in tables.items():
        spark = rows.sparkSession
        marked = rows.withColumns({"writer": F.lit(writer), "batch_id": F.lit(batch_id).cast("bigint")})
        marked.write.parquet(f"{root}/{name}/{run}")
    listed = {name: f"{name}/{run}" for name in tables} | (notes or {})
    return manifest.commit(spark, root, {f"{name}/{writer}/{batch_id}": value for name, value in listed.items()}, after)


def list_batches(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Writer and number of every batch that shows."""
    found = {tuple(piece.split("/")[1:]) for piece in manifest.read_version(spark, root).pieces}
    return sorted((writer, int(batch_id)) for writer, batch_id in found)


def read_batches(
    spark: SparkSession, root: str, name: str, schema: T.StructType, wanted: list[tuple[str, int]] | None = None
) -> DataFrame:
    """All batches of a table, or the ``wanted`` ones, with their ``writer`` and ``batch_id``."""
    full = T.StructType(
        [f for f in schema.fields if f.name not in ("writer", "batch_id")]
        + [T.StructField("writer", T.StringType()), T.StructField("batch_id", T.LongType())]
    )
    pieces = manifest.read_version(spark, root).pieces
    names = [p for p in pieces if p.startswith(f"{name}/")] if wanted is None else [f"{name}/{by}/{i}" for by, i in wanted]
    return manifest.read_folders(spark, root, [pieces[p] for p in names if p in pieces], full)
