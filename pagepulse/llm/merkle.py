"""Merkle manifest of a dataset: one digest that changes with any row, and proofs for single rows.

Every row is a leaf.  The leaves of a tree stand in order, and runs of eight
become their parent until one node remains, the tree's root.  Builders each take
an aligned block of 512 leaves and append its nodes to a log in the order in
which they complete, so children come before their parent.  The place of any
node in that log follows from the sizes of the subtrees before it, so a proof
reads its siblings from the log by position.  The roots of the blocks are the
leaves of the next round of builders; a tree of n leaves needs log512(n) rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.session import stored

FANOUT = 8
HEIGHT = 3
BLOCK = FANOUT**HEIGHT
DIGITS = 64
#: A step for each level: the digests of a run of siblings, joined, and the place of the node on the way.
PATH = "array<struct<run:string,place:int>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def append_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of the subtree of ``height`` levels above ``leaves``, in the order in which they complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        append(sha256("".join(run).encode()).hexdigest(), level + 1)

    def append(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == FANOUT:
            close(level)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def log_position(level: int, index: int, leaves: int, height: int) -> int:
    """Where the log of ``leaves`` leaves holds the ``index``-th node of a level.

    Before a node stand all nodes that end no later than it does, except its
    ancestors, which may end with it but complete after it.
    """
    end = min((index + 1) * FANOUT**level, leaves)
    return sum(-(-end // FANOUT**k) - (k > level) for k in range(height + 1)) - 1


def block_runs(log: Sequence[str], leaves: int, height: int) -> list[list[str]]:
    """Per level below the block's root, the joined digests of each run of siblings."""
    levels = []
    for level in range(height):
        count = -(-leaves // FANOUT**level)
        nodes = [log[log_position(level, i, leaves, height)] for i in range(count)]
        levels.append(["".join(nodes[i : i + FANOUT]) for i in range(0, count, FANOUT)])
    return levels


def _height(leaves: Column) -> Column:
    """Levels that a block adds to a tree of so many leaves."""
    height = F.lit(HEIGHT)
    for level in reversed(range(HEIGHT)):
        height = F.when(leaves <= FANOUT**level, level).otherwise(height)
    return height


@F.arrow_udf(T.ArrayType(T.StringType()))
def _logs(leaves: pa.Array, height: pa.Array) -> pa.Array:
    logs = (append_log(x.as_py(), h.as_py()) for x, h in zip(leaves, height, strict=True))
    return pa.array(logs, pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _runs(logs: pa.Array, leaves: pa.Array, height: pa.Array) -> pa.Array:
    runs = (block_runs(log.as_py(), n.as_py(), h.as_py()) for log, n, h in zip(logs, leaves, height, strict=True))
    return pa.array(runs, pa.list_(pa.list_(pa.string())))


def _path(place: Column, runs: Column) -> Column:
    """The steps of the leaf at a place of a block: at each level its run and its place therein."""

    def step(level: int) -> Column:
        node = F.floor(place / FANOUT**level).cast("int")
        run = F.get(F.get(runs, F.lit(level)), F.floor(node / FANOUT).cast("int"))
        return F.struct(run.alias("run"), (node % FANOUT).alias("place"))

    return F.slice(F.array(*map(step, range(HEIGHT))), F.lit(1), F.size(runs))


def _in_order(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with rank (from 0 within its tree) and leaves (how many the tree has).

    Leaves are stored first, since finding the ranges reads them once more.
    Rows are dealt to ranges and numbered there; a range's count of earlier rows
    is added, so no task holds more than its range, however large one tree is.
    """
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order, "digest"]
    placed = stored(leaves, "merkle-digests").repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    # The range's number is in the upper bits of a row's place.
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("place", 33)
    all_ranges = Window.partitionBy("tree")
    earlier = all_ranges.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (
        placed.groupBy(F.col("tree").alias("tree"), part.alias("part"))
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(
            F.col("tree").alias("of"), "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
            F.sum("n").over(all_ranges).alias("leaves"),
        )
    )
    joined = placed.withColumn("range", part).join(ranges, F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
    return joined.select("tree", "digest", "row", "leaves", (F.col("place") + F.col("shift")).alias("rank"))


@dataclass(frozen=True)
class Forest:
    """The logs of one or more trees: a table of blocks for every round of builders, and the root of each tree."""

    rounds: list[DataFrame]  # tree, block, leaves, height, members (their row and digest), log
    roots: DataFrame  # tree, digest


def build_trees(leaves: DataFrame, order: list[str]) -> Forest:
    """Trees over ``leaves``: tree (null is a tree, too), digest, row (any value to keep with a leaf) and the order columns.

    Leaves that are equal in all order columns stand in the order of their
    digests.  The logs are stored tables.
    """
    nodes, rounds = _in_order(leaves, order), []
    while True:
        blocks = (
            nodes.groupBy("tree", F.expr(f"rank div {BLOCK}").alias("block"), "leaves")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "digest", "row"))).alias("members"))
            .withColumn("height", _height(F.col("leaves")))
            .withColumn("log", _logs(F.col("members.digest"), F.col("height")))
        )
        rounds.append(stored(blocks, "merkle-log"))
        top = rounds[-1].select("tree", F.col("block").alias("rank"), F.element_at("log", -1).alias("digest"), F.ceil(F.col("leaves") / BLOCK).alias("leaves"))
        if not (top.agg(F.max("leaves")).first()[0] or 0) > 1:
            return Forest(rounds, top.select("tree", "digest"))
        nodes = top.withColumn("row", F.lit(None).cast("string"))


def tree_paths(forest: Forest, above: DataFrame) -> DataFrame:
    """tree, subroot (the tree's root), row, digest and path of every leaf.

    ``above`` has tree, subroot and the path that goes on from there.  Paths come
    down block by block, so only blocks are joined, never leaves.
    """
    paths = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(forest.rounds):
        up = paths.select(F.col("tree").alias("of"), F.col("block").alias("part"), "subroot", F.col("path").alias("above"))
        found = blocks.join(up, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
        found = found.withColumn("runs", _runs(F.col("log"), F.size("members"), F.col("height")))
        steps = F.transform("members", lambda m, i: F.struct(m.alias("leaf"), F.concat(_path(i, F.col("runs")), "above").alias("path")))
        each = found.select("tree", "subroot", F.explode(steps).alias("found"))
        paths = each.select("tree", "subroot", F.col("found.leaf.rank").alias("block"), "found.leaf.row", "found.leaf.digest", "found.path")
    return paths.drop("block")


def prove_rows(leaves: DataFrame, order: list[str]) -> DataFrame:
    """row, digest, subroot (of its tree), root (of all trees) and path of every leaf.

    The roots of the trees, by tree with null first, are the leaves of one more
    tree.  An empty table gives an empty result.
    """
    trees = build_trees(leaves, order)
    tops = trees.roots.select(F.lit(0).alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("row"), F.col("tree").alias("name"))
    whole = build_trees(tops, ["name"])
    start = whole.roots.select("tree", F.col("digest").alias("subroot"), F.array().cast(PATH).alias("path"))
    above = tree_paths(whole, start).select(F.col("row.name").alias("tree"), F.col("digest").alias("subroot"), "path")
    root = whole.roots.first()
    return tree_paths(trees, above).select(
        "row", "digest", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "path"
    )


def _with_own(step: Column, digest: Column) -> Column:
    return F.overlay(step["run"], digest, step["place"] * DIGITS + 1, F.lit(DIGITS))


def fold_path(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(_with_own(step, node), 256))


def siblings(path: Column) -> Column:
    """The digests that a path adds, from the leaf's run up, joined."""
    return F.array_join(F.transform(path, lambda step: _with_own(step, F.lit(""))), "")
