"""Read stored tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.schema import TABLE_SCHEMAS
from pagepulse.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` under its declared schema.

    The schema is given to the reader, so nothing is inferred and filters and
    column selections of later steps reach the Parquet scan.
    """
    ensure_utc(spark)
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The flat event history, ``page_creates``."""
    return scan_table(spark, folder, "page_creates")


def read_user_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored user-pages lookup, with its batch partition column."""
    return scan_table(spark, folder, "user_pages")


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """A path the streaming file source accepts for table ``name``.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed through a glob matching that file alone.
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"
