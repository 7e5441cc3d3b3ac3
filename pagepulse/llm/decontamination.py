"""Benchmark passages inside documents, found by SimHash and confirmed by shingle similarity.

A document is read in windows of as many words as a benchmark item has.  Most
windows hold too few of the benchmark's shingles to reach the similarity that
is asked for; the others are fingerprinted.  Items whose fingerprint lies
within the radius are looked up in a multi-index: the fingerprint is cut into
one block more than the radius, so a near one is equal in some block.  Each
candidate is then compared shingle by shingle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.session import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Fingerprints of items as similar as that differ in 10 bits on average; 20 is over three deviations more.
RADIUS = 20
BITS = 64
ITEMS_AT_ONCE = 20000
WINDOWS_AT_ONCE = 4096
WORDS_AT_ONCE = 1 << 16
WORD = re.compile(r"\w+")


def shingles(words: list[str], width: int = SHINGLE_WORDS) -> list[tuple[str, ...]]:
    """Runs of ``width`` words, repeats included; a shorter text is one shingle."""
    if len(words) < width:
        return [tuple(words)] if words else []
    return list(zip(*(words[i:] for i in range(width)), strict=False))


def hash_bits(parts: list[tuple[str, ...]]) -> np.ndarray:
    """The 64 hash bits of each shingle, one row a shingle."""
    digests = b"".join([xxhash.xxh64_digest(" ".join(s)) for s in parts])
    return np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)


def simhashes(counts: np.ndarray, width: int) -> np.ndarray:
    """64-bit fingerprints of windows of ``width`` shingles, from how many of them set each bit."""
    return np.packbits(counts * 2 > width, axis=1).view(">u8").ravel().astype(np.uint64)


def similarity(a: Counter, b: Counter) -> float:
    """Shared weight over joint weight of two weighted sets of shingles."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class BenchmarkIndex:
    """Items by their number of words, each size with a multi-index of its fingerprints.

    For every block of bits, a table tells which items have a given value there.
    """

    def __init__(self, items: list[tuple[int, str]], min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> None:
        self.min_similarity, self.radius = min_similarity, radius
        self.items: dict[int, list[tuple[int, Counter]]] = defaultdict(list)
        self.known: set[tuple[str, ...]] = set()
        codes: dict[int, list[np.ndarray]] = defaultdict(list)
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if not words:
                continue
            parts = shingles(words)
            self.items[len(words)].append((item_id, Counter(parts)))
            codes[len(words)].append(simhashes(hash_bits(parts).sum(axis=0, keepdims=True), len(parts)))
            self.known.update(parts)
        self.codes = {size: np.concatenate(c) for size, c in codes.items()}
        cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
        self.blocks = {
            size: [(np.uint64(low), (code >> np.uint64(low)) % (1 << high - low) == np.arange(1 << high - low)[:, None]) for low, high in zip(cuts, cuts[1:], strict=False)]
            for size, code in self.codes.items()
        }
        self.longest = max(self.items, default=0)
        self.stride = min((self._stride(size) for size in self.items if size >= SHINGLE_WORDS), default=1)

    def _stride(self, size: int) -> int:
        """Looking at every n-th shingle only, a similar window of this size still shows a known one."""
        width = size - SHINGLE_WORDS + 1
        return max(1, width // (width - self._enough(size) + 1))

    def _enough(self, size: int) -> int:
        """The least number of known shingles in a window that is similar to an item of this size."""
        return math.ceil(self.min_similarity * (size - SHINGLE_WORDS + 1) - 1e-9)

    def _near(self, size: int, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places of windows and items of one size that share a block and differ in no more bits than the radius."""
        for a in range(0, len(codes), WINDOWS_AT_ONCE):
            part = codes[a : a + WINDOWS_AT_ONCE]
            meet = np.zeros((len(part), len(self.codes[size])), bool)
            for low, table in self.blocks[size]:
                meet |= table[(part >> low) % np.uint64(len(table))]
            window, item = np.nonzero(meet)
            near = np.bitwise_count(part[window] ^ self.codes[size][item]) <= self.radius
            yield from zip((window[near] + a).tolist(), item[near].tolist(), strict=True)

    def _pairs(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Size, start and item of every window that is worth comparing."""
        for size in (s for s in self.items if s < SHINGLE_WORDS):
            for start in range(len(words) - size + 1):
                if (window := tuple(words[start : start + size])) in self.known:
                    yield from ((size, start, i) for i, (_, weights) in enumerate(self.items[size]) if window in weights)
        spread = zip(*(words[i :: self.stride] for i in range(SHINGLE_WORDS)), strict=False)
        if len(words) < SHINGLE_WORDS or self.known.isdisjoint(spread):
            return
        parts = shingles(words)
        known = np.r_[0, np.cumsum([s in self.known for s in parts])]
        bits = np.zeros((len(parts) + 1, BITS), np.int32)
        np.cumsum(hash_bits(parts), axis=0, out=bits[1:])
        for size in (s for s in self.items if s >= SHINGLE_WORDS):
            width = min(size - SHINGLE_WORDS + 1, len(parts))
            starts = np.flatnonzero(known[width:] - known[:-width] >= self._enough(size))
            codes = simhashes(bits[starts + width] - bits[starts], width)
            yield from ((size, int(starts[w]), i) for w, i in self._near(size, codes))

    def find(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """Items in a text: item_id, similarity, first word and end word of the most similar window."""
        words = WORD.findall((text or "").lower())
        best: dict[int, tuple[int, float, int, int]] = {}
        for a in range(0, max(1, len(words) - self.longest), WORDS_AT_ONCE):
            piece = words[a : a + WORDS_AT_ONCE + self.longest]
            for size, start, item in self._pairs(piece):
                window = piece[start : start + size]
                item_id, weights = self.items[size][item]
                alike = similarity(Counter(shingles(window)), weights)
                if alike >= self.min_similarity and (item_id not in best or alike > best[item_id][1]):
                    best[item_id] = (item_id, alike, a + start, a + start + len(window))
        return [best[i] for i in sorted(best)]


def benchmark_indexes(benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, at_once: int = ITEMS_AT_ONCE) -> Iterator[tuple[BenchmarkIndex, bool]]:
    """Indexes of about ``at_once`` items each, made one at a time, and whether it is the last.

    A benchmark of any size passes the driver and the tasks in parts of that size.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    parts = -(-items.count() // at_once)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts)))
    for i in range(parts):
        rows = items.filter(part == i).orderBy("item_id", "text").collect()
        yield BenchmarkIndex([tuple(r) for r in rows], min_similarity), i == parts - 1


def passages(text: Column, index: BenchmarkIndex) -> Column:
    """An array of the benchmark items that a text holds."""

    @F.pandas_udf("array<struct<item_id:long,similarity:double,start_word:int,end_word:int>>")
    def found(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item_id", "similarity", "start_word", "end_word")
        for texts in frames:
            yield pd.Series([[dict(zip(names, hit, strict=True)) for hit in index.find(t)] for t in texts], dtype=object)

    return found(text)


def find_passages(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """doc_id, item_id, similarity, start_word and end_word of every benchmark item in a document.

    Words are compared in lower case and without punctuation.  Null and empty
    texts and items match nothing; an item shorter than a shingle must occur
    word for word.  Documents without a passage have no row.  The documents are
    read once for every ``at_once`` items, and what they hold is stored in between.
    """
    none = F.array().cast("array<struct<item_id:long,similarity:double,start_word:int,end_word:int>>")
    found = documents.limit(0).select("doc_id", F.inline(none))
    for index, last in benchmark_indexes(benchmark, min_similarity, at_once):
        hits = documents.select("doc_id", F.explode(passages(F.col("text"), index)).alias("hit")).select("doc_id", "hit.*")
        found = found.unionByName(hits if last else stored(hits, "passages"))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``documents`` without those that hold a benchmark item.

    What is left after every ``at_once`` items is stored before the next ones are looked for.
    """
    for index, last in benchmark_indexes(benchmark, min_similarity, at_once):
        clean = documents.filter(F.size(passages(F.col("text"), index)) == 0)
        documents = clean if last else stored(clean, "clean-documents")
    return documents
