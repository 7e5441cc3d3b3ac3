"""Shards of near equal bytes, by a histogram sort with one exchange.

Documents are ordered by a hash of their text, then of their id, so that equal
texts lie side by side.  Exact byte counts below candidate boundaries place
the shard edges (see ``splitters``); each shard is cut further into ranges, so
that several tasks number the documents of one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.splitters import at_part, find_splitters, hashed_key, part_of
from pagepulse.session import stored

SHARDS = 8
EDGE_TOLERANCE = 0.0005
GROUP_TOLERANCE = 0.02


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its separator; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(
    documents: DataFrame,
    shards: int = SHARDS,
    edge_tolerance: float = EDGE_TOLERANCE,
    group_tolerance: float = GROUP_TOLERANCE,
) -> DataFrame:
    """``documents`` with size, shard (0 to ``shards`` - 1) and slot (gapless from 0).

    Columns of those names in the input are replaced; all others stay.  Null
    and empty texts are equal and count one byte.  Tolerances are parts of a
    shard's bytes.  Equal texts share a shard unless keeping them together
    would move an edge by more than ``group_tolerance``.  Rows equal in text
    and id stay together.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    group, member = hashed_key(text), hashed_key(F.col("doc_id"))
    weight = stored_bytes(F.col("text")).alias("weight")
    keys = stored(documents.select(group.alias("group"), member.alias("member"), weight), "shard-keys")
    ranges = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    parts = shards * ranges
    splitters, _, _ = find_splitters(
        keys, [i / parts for i in range(1, parts)], edge_tolerance / shards, group_tolerance / shards
    )
    below = [0, *(s.rows_below for s in splitters)]
    offsets = [n - below[i // ranges * ranges] for i, n in enumerate(below)]
    part = F.col("__part")
    rank = F.row_number().over(Window.partitionBy("__part").orderBy("__group", "__member"))
    kept = [c for c in documents.columns if c not in ("size", "shard", "slot")]
    return (
        documents.select(*kept, stored_bytes(F.col("text")).alias("size"), group.alias("__group"), member.alias("__member"))
        .withColumn("__part", part_of(F.col("__group"), F.col("__member"), splitters))
        .withColumn("__rank", rank)
        .select(
            *kept,
            "size",
            F.floor(part / ranges).cast("int").alias("shard"),
            (at_part(offsets, part) + F.col("__rank") - 1).alias("slot"),
        )
    )
