"""Near duplicates by SimHash, linked with BK-trees over shards of the fingerprints.

A tree of all fingerprints would grow with the corpus, so fingerprints are
sharded first: two that differ in at most r bits are equal in at least one of
r + 1 blocks of bits, so they meet in the shard of that block's value.  Shards
that are still large are divided again by blocks of their remaining bits.
Each shard builds a BK-tree, whose children are keyed by their Hamming distance
to the parent, and follows only edges within the radius of a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.graph import connected_components
from pagepulse.session import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BITS = 64
LARGE_SHARD = 2000
#: Shards of the third level agree in 37 bits; what is still large then is a dense group that no division parts.
MAX_LEVELS = 3
HASHES_AT_ONCE = 1 << 16


def text_simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of characters other than ASCII white space, A to Z in lower
    case.  A text of fewer words is one shingle; null and blank texts give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(digests), HASHES_AT_ONCE):
        counts += np.unpackbits(digests[i : i + HASHES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(digests)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


class BKTree:
    """Fingerprints by Hamming distance to their parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def link(self, code: int, item: int, radius: int) -> list[int]:
        """Items within the radius of ``code``, which is then added."""
        if self.root is None:
            self.root = (code, item, {})
            return []
        near, waiting = [], [self.root]
        while waiting:
            other, its_item, children = waiting.pop()
            distance = (code ^ other).bit_count()
            if distance <= radius:
                near.append(its_item)
            if children:
                waiting += [c for d, c in children.items() if distance - radius <= d <= distance + radius]
        node = self.root
        while True:
            distance = (code ^ node[0]).bit_count()
            if distance not in node[2]:
                node[2][distance] = (code, item, {})
                return near
            node = node[2][distance]


def shard_links(codes: np.ndarray, items: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all items of a shard which the radius connects, at most one per item added."""
    tree, parent, links = BKTree(), {}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, item in zip(codes.tolist(), items.tolist(), strict=True):
        parent[item] = item
        for other in tree.link(code, item, radius):
            a, b = top(item), top(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((item, other))
    return links


def _blocks(mask: int, parts: int) -> list[int]:
    """``mask`` with one more block set, for each of ``parts`` blocks of its unset bits."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _sharded(codes: DataFrame, radius: int, large: int) -> DataFrame:
    """code and item in every shard (mask, bits) of at least two; large shards are divided up to ``MAX_LEVELS``."""
    spark = codes.sparkSession
    finer = lambda masks: F.broadcast(
        spark.createDataFrame([(_signed(m), _signed(b)) for m in masks for b in _blocks(m, radius + 1)], "mask long, finer long")
    )
    shards, masks = None, [0]
    rows = codes.withColumn("mask", F.lit(0).cast("long"))
    for level in range(1, MAX_LEVELS + 1):
        rows = rows.join(finer(masks), "mask").select("code", "item", F.col("finer").alias("mask"))
        rows = rows.withColumn("bits", F.col("code").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        rows = stored(rows.join(sizes, ["mask", "bits"]), "shards")
        is_large = (F.col("n") > large) & F.lit(level < MAX_LEVELS)
        small = rows.filter(~is_large)
        shards = small if shards is None else shards.unionByName(small)
        rows = rows.filter(is_large)
        # As many as there are masks, whatever the number of rows.
        masks = [r["mask"] % (1 << BITS) for r in rows.select("mask").distinct().collect()]
        if not masks:
            break
    return shards.drop("n")


def near_links(codes: DataFrame, radius: int = MAX_DISTANCE, large: int = LARGE_SHARD) -> DataFrame:
    """Links (a, b) that connect whatever items of ``codes`` (distinct code, item) lie within the radius."""

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            keys = frame[["mask", "bits"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            kept = frame.iloc[starts[-1] :]
            yield found(frame, starts)
        if kept is not None:
            yield found(kept, np.array([0, len(kept)]))

    def found(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        code, item = frame["code"].to_numpy(np.int64).view(np.uint64), frame["item"].to_numpy()
        out = []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            out += shard_links(code[a:b], item[a:b], radius)
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    shards = _sharded(codes, radius, large).repartition("mask", "bits").sortWithinPartitions("mask", "bits", "code")
    return shards.select("mask", "bits", "code", "item").mapInPandas(links, "a long, b long").distinct()


def _components(coded: DataFrame, max_distance: int) -> DataFrame:
    """Per fingerprint in ``coded``: code, group (the least code reachable over links) and component_id.

    Fingerprints are linked by themselves, so rows without a doc_id connect others too.
    """
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("least"))
    linked = connected_components(near_links(codes.select("code", F.col("code").alias("item")), max_distance))
    grouped = stored(
        codes.join(linked, codes["code"] == linked["node"], "left").select(
            "code", "least", F.coalesce("component", "code").alias("group")
        ),
        "groups",
    )
    return grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group").drop("least")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, code (the fingerprint) and component_id, the least doc_id reachable over links.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits.  Null and blank texts have fingerprint 0.  Rows that repeat are
    returned as often as they come; rows without a doc_id link like any other,
    and their component_id is null only if no row of the component has an id.
    """
    coded = stored(documents.select("doc_id", simhash(F.col("text"), shingle).alias("code")), "fingerprints")
    return coded.join(_components(coded, max_distance), "code").select("doc_id", "code", "component_id")


def near_duplicate_report(documents: DataFrame, **options) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document."""
    return near_duplicates(documents, **options).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``documents`` from each component of near duplicates: that with the smallest doc_id.

    Of rows that share this doc_id one stays, and of components without any
    doc_id one row as well.  The documents are stored with a number for each row,
    so that rows which are equal in every column can be told apart.
    """
    numbered = stored(
        documents.select(
            F.struct("*").alias("document"),
            simhash(F.col("text"), shingle).alias("code"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "numbered",
    )
    coded = numbered.select("document.doc_id", "code", "row")
    first = coded.join(_components(coded, max_distance), "code").filter("doc_id <=> component_id")
    kept = first.groupBy("group").agg(F.min("row").alias("row"))
    return numbered.join(kept, "row", "left_semi").select("document.*")
