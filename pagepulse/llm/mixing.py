"""Mixing of sources to target weights by weighted fair queueing.

Every source's documents are shuffled by a hash and queued up to three times
over.  A queued document finishes at the source's words up to and including
it, divided by the source's target; in order of finish times all sources
advance in step, each at its own weight.  The mix is the queue's front, cut
where the total budget is reached.  The cut is found by exact counts below
candidate finish times, so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.splitters import KEY_MASK, find_splitters, hashed_key
from pagepulse.session import stored

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
WORD = "[^\\x20\\x09-\\x0D]+"
FINISH_SCALE = float(1 << 32)
BUDGET_TOLERANCE = 1e-9
ADDED = ("size", "source_size", "target", "passes", "finish")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source key: source_size and target, the words that the mix should take.

    ``sizes`` has one row per source: key and source_size.  Sources in order of
    their key weigh ``weights``, repeating, and share the words of all sources.
    No target exceeds ``max_passes`` times its source; what is over goes to the
    others by weight.  So each target is the lesser of that limit and one common
    level times the weight; the level follows from sources sorted by the level
    at which they fill up.
    """
    place = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights))
    limit = F.col("source_size") * float(max_passes)
    by_level = Window.orderBy("full_at", "key")
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(full), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    first_open = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "key", "level"))).over(everywhere)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", first_open["level"])
        .select("key", "source_size", F.least(limit, F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def _queue(documents: DataFrame, weights: tuple[int, ...], max_passes: int, seed: int) -> DataFrame:
    """``documents`` with size, source_size, target and the words up to each document."""
    spark = documents.sparkSession
    pieces = 1 << (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    shift = 63 - pieces.bit_length() + 1
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    queued = (
        documents.withColumn("size", word_count(F.col("text")))
        .withColumn("__key", key)
        .withColumn("__turn", hashed_key(F.lit(seed), F.col("doc_id")))
        .withColumn("__piece", F.shiftright("__turn", shift))
    )
    pieces_of = queued.groupBy("__key", "__piece").agg(F.sum("size").alias("piece_size"))
    targets = source_targets(
        pieces_of.groupBy(F.col("__key").alias("key")).agg(F.sum("piece_size").alias("source_size")), weights, max_passes
    )
    earlier = Window.partitionBy("__key").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pieces_of.withColumn("__before", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)))
        .join(targets, F.col("__key") == F.col("key"))
        .select("__key", "__piece", "__before", "source_size", "target")
    )
    within = Window.partitionBy("__key", "__piece").orderBy("__turn", "doc_id", F.xxhash64("text"))
    return (
        queued.withColumn("__within", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(offsets, ["__key", "__piece"])
        .withColumn("__until", F.col("__before") + F.col("__within"))
        .drop("__key", "__piece", "__turn", "__within", "__before")
    )


def _finish(turn: int) -> Column:
    """Finish time of a document's given pass; 1 is where a source meets its target."""
    words = F.col("__until") + F.col("source_size") * turn
    scaled = F.when(F.col("target") > 0, words / F.col("target") * FINISH_SCALE).otherwise(F.lit(float(1 << 62)))
    return F.least(F.ceil(scaled), F.lit(1 << 62)).cast("long")


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 17
) -> DataFrame:
    """``documents`` with size, source_size, target, passes and finish.

    ``passes`` (0 to ``max_passes``) says how often the mix takes the document,
    ``finish`` when it first comes up.  The budget is the number of words of all
    documents.  Sources are ordered by code point with null last.  A null or
    empty text has no words.  Columns with the names of the added ones are
    replaced.  The same rows give the same mix in every run.
    """
    documents = documents.drop(*ADDED)
    passes = F.explode(F.array(*(_finish(i) for i in range(max_passes))))
    queue = _queue(documents.select("doc_id", "source", "text"), weights, max_passes, seed)
    member = hashed_key(F.col("doc_id")).alias("member")
    keys = stored(queue.select(passes.alias("group"), member, F.col("size").alias("weight")), "mix-keys")
    cut, _, _ = find_splitters(keys, [1 / max_passes], BUDGET_TOLERANCE, 1.0)
    end = cut[0].group if cut else KEY_MASK
    taken = sum(((_finish(i) < end).cast("int") for i in range(max_passes)), F.lit(0))
    return (
        _queue(documents, weights, max_passes, seed)
        .withColumn("passes", taken)
        .withColumn("finish", _finish(0) / FINISH_SCALE)
        .drop("__until")
    )


def mixed_corpus(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, in the columns of ``documents``."""
    own = {c: f"__own_{c}" for c in documents.columns if c in ADDED}
    return (
        mix_sources(documents.withColumnsRenamed(own), **options)
        .filter(F.col("passes") > 0)
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("passes"))))
        .select(*(F.col(own.get(c, c)).alias(c) for c in documents.columns))
    )
