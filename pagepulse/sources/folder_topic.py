"""A topic in a shared folder: partitions with gapless offsets, read as a stream without a broker.

Every published batch becomes files of one partition each.  The topic's log (see
``manifest``) lists them with their first offset and number of rows.  Offsets
are given out in the same commit that makes the files visible, so publishers may
run side by side, a failed batch takes no offsets, and a repeated one finds
itself in the log and changes nothing.

``FolderTopic`` is the streaming source.  Its offsets are the next record of
each partition; Spark keeps them in the checkpoint of the query that reads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from pagepulse.sources import manifest

PARTITIONS = 3
STORED = "capture_id long, value binary, timestamp timestamp, partition int"
COLUMNS = {
    "value": pa.binary(),
    "partition": pa.int32(),
    "offset": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "capture_id": pa.int64(),
}


def _segments(pieces: dict[str, str]) -> list[tuple[str, int, int, int]]:
    """File, partition, first offset and number of rows of all that was published."""
    return [tuple(segment) for listed in pieces.values() for segment in json.loads(listed)]


def _ends(pieces: dict[str, str]) -> dict[int, int]:
    """The next offset of every partition that holds records."""
    ends: dict[int, int] = {}
    for _, partition, first, rows in _segments(pieces):
        ends[partition] = max(ends.get(partition, 0), first + rows)
    return ends


def publish_batch(payloads: DataFrame, topic: str, writer: str, batch_id: int, partitions: int = PARTITIONS) -> None:
    """Append ``payloads`` (capture_id, received_at, value) to the topic, once for each writer and batch number.

    Records are dealt evenly to the partitions; within a batch their offsets
    rise with capture_id.
    """
    spark, piece = payloads.sparkSession, f"{writer}/{batch_id}"
    if piece in manifest.read_version(spark, topic).pieces:
        return
    run = f"records-{uuid.uuid4().hex}"
    rows = payloads.select("capture_id", F.col("value").cast("binary").alias("value"), F.col("received_at").alias("timestamp"))
    dealt = rows.repartitionByRange("capture_id").withColumn("partition", (F.monotonically_increasing_id() % partitions).cast("int"))
    dealt.sortWithinPartitions("partition", "capture_id").write.partitionBy("partition").parquet(f"{topic}/{run}")
    # One row a file, as many as the write had tasks and partitions.
    files = (
        spark.read.schema(STORED).parquet(f"{topic}/{run}")
        .groupBy("partition", F.col("_metadata.file_name").alias("file"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("partition", "file")
        .collect()
    )
    while True:
        now = manifest.read_version(spark, topic)
        if piece in now.pieces:
            return
        ends, segments = _ends(now.pieces), []
        for partition, file, count in files:
            first = ends.get(partition, 0)
            segments.append((f"{run}/partition={partition}/{file}", partition, first, count))
            ends[partition] = first + count
        if manifest.commit(spark, topic, {piece: json.dumps(segments)}, now):
            return


class FolderTopic(DataSource):
    """The streaming source ``folder_topic``; ``load(path)`` names the topic's folder."""

    @classmethod
    def name(cls) -> str:
        return "folder_topic"

    def schema(self) -> str:
        return "value binary, partition int, offset long, timestamp timestamp, capture_id long"

    def streamReader(self, schema: StructType) -> FolderTopicReader:
        return FolderTopicReader(self.options["path"], schema.names)


class FolderTopicReader(DataSourceStreamReader):
    def __init__(self, path: str, names: list[str]) -> None:
        self.path, self.names = path, names

    def _pieces(self) -> dict[str, str]:
        """The topic's log, read without a session: planning runs in a process of its own."""
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(f"{root}/{manifest.LOG}", allow_not_found=True))
        logs = {int(f.base_name): f.path for f in found if f.base_name.isdigit()}
        pieces: dict[str, str] = {}
        for number in manifest.recent(sorted(logs)):
            with files.open_input_stream(logs[number]) as stream:
                pieces |= json.loads(stream.read())
        return pieces

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {str(partition): end for partition, end in sorted(_ends(self._pieces()).items())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """The part of each file that lies between the offsets."""
        wanted = []
        for file, partition, first, rows in _segments(self._pieces()):
            low = max(first, start.get(str(partition), 0))
            high = min(first + rows, end.get(str(partition), 0))
            if low < high:
                wanted.append(InputPartition((file, partition, first, low, high)))
        return wanted

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file, number, at, low, high = partition.value
        files, root = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(f"{root}/{file}") as source:
            for batch in pq.ParquetFile(source).iter_batches(columns=["capture_id", "value", "timestamp"]):
                first, last = max(at, low), min(at + len(batch), high)
                if first < last:
                    part = batch.slice(first - at, last - first)
                    columns = {name: part.column(name) for name in part.schema.names} | {
                        "partition": pa.repeat(number, len(part)), "offset": pa.array(range(first, last)),
                    }
                    yield pa.RecordBatch.from_arrays([columns[n].cast(COLUMNS[n]) for n in self.names], self.names)
                at += len(batch)

    def commit(self, end: dict) -> None:
        """Nothing to free: other queries may still read the records."""


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """The topic as a stream of value, partition, offset, timestamp and capture_id."""
    spark.dataSource.register(FolderTopic)
    return spark.readStream.format(FolderTopic.name()).load(topic)
