"""Captured server-sent feed frames.

A frame is the text between two blank lines of the feed.  Its lines are
split on LF with a trailing CR removed.  ``event:`` names the frame's type
(``message`` when absent); the texts after each ``data:`` line, one leading
space dropped, joined by LF, make the payload.  Lines starting with ``:`` are
comments, and ``id:`` lines are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagepulse.functions.payload import is_json_value


def _field_values(lines: Column, field: str) -> Column:
    prefix = field + ":"
    picked = F.filter(lines, lambda line: line.startswith(prefix))
    return F.transform(
        picked, lambda line: F.regexp_replace(F.substring(line, len(prefix) + 1, 1 << 30), "^ ", "")
    )


def frame_lines(frame: Column) -> Column:
    """The frame's lines, split on LF, each without a trailing CR."""
    return F.transform(F.split(frame, "\n"), lambda line: F.regexp_replace(line, r"\r\z", ""))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``event`` and ``data`` to a table with a ``frame`` column.

    ``event`` is the last ``event:`` value, ``message`` when there is none;
    ``data`` is null when the frame has no ``data:`` line.
    """
    lines = frame_lines(F.col("frame"))
    events = _field_values(lines, "event")
    datas = _field_values(lines, "data")
    return frames.withColumn(
        "event", F.coalesce(F.try_element_at(events, F.lit(-1)), F.lit("message"))
    ).withColumn("data", F.when(F.size(datas) > 0, F.array_join(datas, "\n")))


def read_feed_frames(frames: DataFrame) -> DataFrame:
    """Each frame as ``capture_id, event, data``."""
    return parse_frames(frames).select("capture_id", "event", "data")


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed capture files as ``source_file, frame``, one row per frame with event or data lines.

    An empty line, also one that holds a single CR, ends a frame.  Large files
    are read in blocks: frames are numbered within each block, and the number of
    frames ended in earlier blocks of the file is added, so a frame may run over
    any number of blocks and no task holds a whole file.
    """
    line = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.when(~line.isin("", "\r"), line).alias("line"),
    )
    ended = F.count_if(F.col("line").isNull())
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("source_file", "block")
        .agg(ended.alias("ended"))
        .select("source_file", "block", F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("before"))
    )
    in_block = Window.partitionBy("source_file", "block").orderBy("place")
    return (
        lines.withColumn("number", ended.over(in_block))
        .filter(F.col("line").startswith("event:") | F.col("line").startswith("data:"))
        .join(blocks, ["source_file", "block"])
        .groupBy("source_file", (F.col("before") + F.col("number")).alias("number"))
        .agg(F.sort_array(F.collect_list(F.struct("block", "place", "line"))).alias("lines"))
        .select("source_file", F.array_join("lines.line", "\n").alias("frame"))
    )


def keep_messages(parsed: DataFrame) -> DataFrame:
    """Frames of type ``message``."""
    return parsed.filter(F.col("event") == "message")


def capture_feed_to_topic(frames: DataFrame) -> DataFrame:
    """Message frames whose data is strict JSON, as payloads to publish.

    Output ``capture_id, received_at, value``, where ``value`` is the data
    text exactly as it will be published.
    """
    return (
        keep_messages(parse_frames(frames))
        .filter(is_json_value(F.col("data")))
        .select("capture_id", "received_at", F.col("data").alias("value"))
    )
