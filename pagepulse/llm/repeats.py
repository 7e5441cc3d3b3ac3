"""Removal of passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Every string belongs to the least hash of the
shorter strings inside it, so equal strings meet wherever they occur, and
neighbouring strings mostly share their least hash and travel as one segment.
Only segments whose hash occurs in several documents are sent; their suffixes
are sorted (see ``suffixes``) and equal ones compared by document.

Texts are kept in blocks of some megabytes, in a table bucketed by block, so
that what is found about a block returns to it without moving the texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.suffixes import sort_suffixes, words_at
from pagepulse.session import new_work_dir, stored

LENGTH = 50
SEED_BYTES = 20
BLOCK_BYTES = 1 << 22
POSITIONS_AT_ONCE = 1 << 20
GROUPS_PER_TASK = 4
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
BLOCK_SCHEMA = "block long, ids binary, sizes binary, text binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= FACTORS[3]
    values ^= values >> np.uint64(29)
    return values


def _least_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes, the least hash of the seeds inside it."""
    words, n = words_at(text), len(text) - SEED_BYTES + 1
    least = words[:n] * FACTORS[0]
    least += words[8 : n + 8] * FACTORS[1]
    least += words[12 : n + 12] * FACTORS[2]
    least = _mixed(least)
    width, wanted = 1, length - SEED_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    return least


def segments(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one least hash: first start, number of strings, hash, and document (as a place in ``sizes``)."""
    ends = np.cumsum(sizes)
    out = []
    longest = length - SEED_BYTES + 1
    for a in range(0, max(0, len(text) - length + 1), POSITIONS_AT_ONCE):
        least = _least_hashes(text[a : a + POSITIONS_AT_ONCE + length - 1], length)
        new = np.r_[True, least[1:] != least[:-1]]
        edges = ends[(ends > a) & (ends < a + len(least))] - a
        new[edges] = True
        # Strings that would run over the end of their document belong to none.
        over = np.maximum(ends[np.searchsorted(ends, a, "right") :] - length + 1 - a, 0)
        new[over[over < len(least)]] = True
        first = np.flatnonzero(new)
        count = np.diff(np.r_[first, len(least)])
        if (count > longest).any():
            pieces = -(-count // longest)
            part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, count = np.repeat(first, pieces) + part * longest, np.minimum(np.repeat(count, pieces) - part * longest, longest)
        document = np.searchsorted(ends, first + a, "right")
        inside = first + a + length <= ends[document]
        out.append((first[inside] + a, count[inside], least[first[inside]], document[inside]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents packed into blocks; a longer document is a block of its own."""

    def packed() -> pd.DataFrame:
        sizes = np.array([len(t) for t in texts], np.int64)
        row = (uuid.uuid4().int >> 65, np.array(ids, np.int64).tobytes(), sizes.tobytes(), b"".join(texts))
        return pd.DataFrame([row], columns=["block", "ids", "sizes", "text"])

    ids, texts, held = [], [], 0
    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            raw = text.encode("utf-8", "replace")
            if ids and held + len(raw) > BLOCK_BYTES:
                yield packed()
                ids, texts, held = [], [], 0
            ids.append(doc_id)
            texts.append(raw)
            held += len(raw)
    if ids:
        yield packed()


def _read(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.sizes, np.int64), np.frombuffer(row.text, np.uint8)


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    return ((int(groups[part[0]]), part) for part in np.split(order, cuts) if len(part))


def removed_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept (the bytes that stay).

    Texts count as UTF-8; null texts are empty.  Strings never cross documents
    and are judged on the texts as given.  Rows with one doc_id do not remove
    each other's bytes.  Rows without a doc_id neither lose bytes nor take any
    from others.  ``length`` is at least 28.
    """
    spark = documents.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = np.uint64(tasks * GROUPS_PER_TASK)
    table = f"text_blocks_{uuid.uuid4().hex}"
    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInPandas(_blocks, BLOCK_SCHEMA).write.bucketBy(tasks, "block").options(
        path=new_work_dir(spark, "blocks"), compression="zstd"
    ).saveAsTable(table)
    blocks = spark.table(table)
    # The files stay; only the name was needed, to tell the reader about the buckets.
    spark.sql(f"DROP TABLE {table}")

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                _, sizes, text = _read(row)
                found = np.unique(segments(text, sizes, length)[2])
                out = [(group, row.block, (found[part] >> np.uint64(32)).astype(np.uint32).tobytes()) for group, part in _by_group((found % groups).astype(np.int64))]
                yield pd.DataFrame(out, columns=["part", "block", "hashes"])

    def shared(frame: pd.DataFrame) -> pd.DataFrame:
        """For each block's hashes, one bit each: whether another block has it as well."""
        each = [np.frombuffer(h, np.uint32) for h in frame["hashes"]]
        _, place, count = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
        bits = np.split(count[place] > 1, np.cumsum([len(h) for h in each])[:-1])
        return pd.DataFrame({"block": frame["block"], "part": frame["part"], "bits": [np.packbits(b).tobytes() for b in bits]})

    seen = blocks.mapInPandas(hashes, "part int, block long, hashes binary")
    bits = seen.groupBy("part").applyInPandas(shared, "block long, part int, bits binary")
    bits = bits.groupBy("block").agg(F.collect_list("part").alias("parts"), F.collect_list("bits").alias("bits"))

    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Segments to compare, by group; group -1 holds what the block itself shows to be repeated."""
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.parts is None:
                    continue
                ids, sizes, text = _read(row)
                start, count, least, document = segments(text, sizes, length)
                found, place = np.unique(least, return_inverse=True)
                elsewhere, answers = np.zeros(len(found), bool), dict(zip(row.parts, row.bits, strict=True))
                for group, part in _by_group((found % groups).astype(np.int64)):
                    elsewhere[part] = np.unpackbits(np.frombuffer(answers[group], np.uint8), count=len(part))
                doc = ids[document]
                low, high = np.full(len(found), np.iinfo(np.int64).max), np.full(len(found), np.iinfo(np.int64).min)
                np.minimum.at(low, place, doc)
                np.maximum.at(high, place, doc)
                wanted = np.flatnonzero((elsewhere | (low < high))[place])
                start, count, least, doc = start[wanted], count[wanted], least[wanted], doc[wanted]
                if not len(start):
                    continue
                # Equal segments of one block: the smallest document's goes on, the others are repeats.
                words = words_at(text)
                code = count.astype(np.uint64)
                for at in (start, start + count - 1):
                    for offset in (*range(0, length - 7, 8), length - 8):
                        code = _mixed(code * FACTORS[0] + words[at + offset])
                _, same = np.unique(code, return_inverse=True)
                first = np.full(same.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(first, same, doc)
                repeat = doc > first[same]
                yield pd.DataFrame([(-1, row.block, start[repeat].tobytes(), count[repeat].tobytes(), b"", b"")], columns=names)
                start, count, least, doc = (x[~repeat] for x in (start, count, least, doc))
                out = []
                for group, part in _by_group((least % groups).astype(np.int64)):
                    taken = count[part] + length - 1
                    at = np.repeat(start[part] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())
                    out.append((group, row.block, start[part].tobytes(), count[part].tobytes(), doc[part].tobytes(), text[at].tobytes()))
                yield pd.DataFrame(out, columns=names)

    names = ["part", "block", "starts", "counts", "docs", "text"]
    sent = stored(
        blocks.join(bits, "block", "left").mapInPandas(
            candidates, "part int, block long, starts binary, counts binary, docs binary, text binary"
        ),
        "segments",
    )

    def repeated(frame: pd.DataFrame) -> pd.DataFrame:
        """Runs of strings that a smaller document holds, by block."""
        count = np.concatenate([np.frombuffer(c, np.int64) for c in frame["counts"]])
        start = np.concatenate([np.frombuffer(s, np.int64) for s in frame["starts"]])
        doc = np.concatenate([np.frombuffer(d, np.int64) for d in frame["docs"]])
        block = np.repeat(np.arange(len(frame)), [len(c) // 8 for c in frame["counts"]])
        text = np.frombuffer(b"".join(frame["text"]), np.uint8)
        taken = count + length - 1
        segment = np.repeat(np.arange(len(count)), count)
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        order, new = sort_suffixes(text, (np.cumsum(taken) - taken)[segment] + inner, length)
        owner = doc[segment[order]]
        first = np.flatnonzero(new)
        least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.r_[first, len(order)]))
        gone = np.zeros(len(order), bool)
        gone[order] = owner > least
        begins = np.flatnonzero(gone & ~(np.r_[False, gone[:-1]] & (inner > 0)))
        ends = np.flatnonzero(gone & ~(np.r_[gone[1:], False] & (np.r_[inner[1:], 0] > 0)))
        where, runs = block[segment[begins]], ends - begins + 1
        place = start[segment[begins]] + inner[begins]
        blocks_of = frame["block"].to_numpy()
        out = [(blocks_of[b], place[part].tobytes(), runs[part].tobytes()) for b, part in _by_group(where)] if len(where) else []
        return pd.DataFrame(out, columns=["block", "starts", "counts"])

    across = sent.filter("part >= 0").groupBy("part").applyInPandas(repeated, "block long, starts binary, counts binary")
    runs = across.unionByName(sent.filter("part < 0").select("block", "starts", "counts")).groupBy("block").agg(
        F.collect_list("starts").alias("starts"), F.collect_list("counts").alias("counts")
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids, sizes, text = _read(row)
                change = np.zeros(len(text) + 1, np.int32)
                if row.starts is not None:
                    start, count = (np.frombuffer(b"".join(x), np.int64) for x in (row.starts, row.counts))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                out, a = [], 0
                for doc_id, size in zip(ids.tolist(), sizes.tolist(), strict=True):
                    own = gone[a : a + size]
                    spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(size > 0 and own[0])
                    out.append((doc_id, size, int(own.sum()), spans, text[a : a + size][~own].tobytes()))
                    a += size
                yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    named = blocks.join(runs, "block", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    whole = F.coalesce("text", F.lit("")).cast("binary")
    return named.unionByName(
        documents.filter("doc_id IS NULL").select(
            F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"),
            F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), whole.alias("kept"),
        )
    )


def repeat_report(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and a digest of what stays."""
    return removed_bytes(documents, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
