"""Tables made of pieces, and a log that says which pieces count.

A writer puts its files into a new folder of its own and then adds one small
file to the table's log, which names the pieces it wrote.  Readers see a piece
only from then on, and of several writes of one piece only the last.  So a
failed write changes nothing, a repeated one replaces its rows even by none, and
pieces that a commit does not name keep their files.

Log files are numbered.  Each is published by a rename that fails if the number
is taken, so of two writers at once one has to try again.  That needs a file
system with an atomic rename.  Every 16th file repeats all pieces, so reading
the log stays quick.  Folders of failed or replaced writes stay where they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "log"
WHOLE_EVERY = 16
BUCKET_COUNT = "number of buckets"


@dataclass(frozen=True)
class Version:
    """The state of a table: number of its last commit (-1: none) and the folder of every piece."""

    number: int = -1
    pieces: dict[str, str] = field(default_factory=dict)


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def recent(numbers: list[int]) -> list[int]:
    """Of all ascending numbers in a log, those from the last file that repeats all pieces."""
    return numbers[max(0, len(numbers) - 1 - numbers[-1] % WHOLE_EVERY) :] if numbers else []


def read_version(spark: SparkSession, root: str) -> Version:
    """The current state of the table at ``root``."""
    jvm, folder, fs = _files(spark, f"{root}/{LOG}")
    if not fs.exists(folder):
        return Version()
    numbers = sorted(int(s.getPath().getName()) for s in fs.listStatus(folder) if s.getPath().getName().isdigit())
    pieces: dict[str, str] = {}
    for number in recent(numbers):
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}"))
        try:
            pieces |= json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
    return Version(numbers[-1], pieces) if numbers else Version()


def _publish(spark: SparkSession, path: str, text: str) -> bool:
    """Write a file that appears whole or not at all; False if there is one already."""
    jvm, final, fs = _files(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, final, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        fs.delete(draft, False)
        return False


def commit(spark: SparkSession, root: str, pieces: dict[str, str], after: Version | None = None) -> bool:
    """Make ``pieces`` (name to folder below ``root``) part of the table.

    With ``after`` it fails if anybody has committed since that version.
    """
    while True:
        now = read_version(spark, root)
        if after is not None and now.number != after.number:
            return False
        number = now.number + 1
        listed = now.pieces | pieces if number % WHOLE_EVERY == 0 else pieces
        if _publish(spark, f"{root}/{LOG}/{number:012d}", json.dumps(listed)):
            return True


def read_folders(spark: SparkSession, root: str, folders: list[str], schema: T.StructType) -> DataFrame:
    """The rows of some of a table's folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root}/{folder}" for folder in folders))


# ---------------------------------------------------------------- tables in buckets


def _buckets_of(version: Version) -> dict[str, str]:
    return {name: folder for name, folder in version.pieces.items() if name != BUCKET_COUNT}


def _written_buckets(spark: SparkSession, path: str) -> list[str]:
    """The buckets that a write to ``path`` has filled."""
    _, folder, fs = _files(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(name.removeprefix("bucket=") for name in names if name.startswith("bucket="))


def read_buckets(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of a table in buckets; none if nothing was merged yet."""
    return read_folders(spark, root, list(_buckets_of(read_version(spark, root)).values()), schema)


def merge_buckets(
    rows: DataFrame,
    root: str,
    keys: list[str],
    resolve: Callable[[DataFrame, list[str]], DataFrame],
    group: Column | None = None,
    buckets: int | None = None,
) -> None:
    """Merge ``rows`` into the table at ``root``, writing only the buckets into which they fall.

    A bucket is a part of the hash of ``keys``, within ``group`` if given (such
    as the day, so that old days stay as they are); one key never fills a bucket
    alone.  ``resolve`` gets rows and the columns to group by, which include the
    bucket, and returns one row per key.  A new table gets as many ``buckets`` as
    the session has shuffle partitions, if nothing else is given.

    ``rows`` are computed once to write them, and once more before that if the
    table has buckets already, to find those that have to be read.
    """
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        before = read_version(spark, root)
        count = int(before.pieces.get(BUCKET_COUNT, buckets))
        place = F.format_string("%05d", F.pmod(F.xxhash64(*keys), F.lit(count)))
        bucket = place if group is None else F.concat_ws("-", group, place)
        new = rows.withColumn("bucket", bucket)
        known = _buckets_of(before)
        touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect()) if known else []
        old = read_folders(spark, root, [known[b] for b in touched if b in known], rows.schema).withColumn("bucket", bucket)
        run = f"merge-{uuid.uuid4().hex}"
        # One exchange, by bucket, serves the grouping as well as the layout.
        merged = resolve(old.unionByName(new).repartition("bucket"), ["bucket", *keys])
        merged.write.partitionBy("bucket").parquet(f"{root}/{run}")
        written = _written_buckets(spark, f"{root}/{run}")
        pieces = {b: f"{run}/bucket={b}" for b in written} | {BUCKET_COUNT: str(count)}
        if commit(spark, root, pieces, before):
            return
