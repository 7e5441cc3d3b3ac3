"""Shards are balanced and gapless; mixes reach their targets."""

import re
from collections import Counter, defaultdict

import pytest

from pagepulse.llm.mixing import mix_sources, mixed_corpus
from pagepulse.llm.sharding import shard_documents
from tests.llm.rows import DOCUMENTS, documents, empty_documents, ids, odd_documents, table


def test_shards_are_near_equal_in_bytes_and_slots_are_gapless(spark):
    docs = table(spark, "documents", "sf0.01")
    rows = shard_documents(docs).select("doc_id", "text", "size", "shard", "slot").collect()
    assert len(rows) == docs.count()
    slots, total = defaultdict(list), Counter()
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
        total[r["shard"]] += r["size"]
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(total.values()) / 8
    longest = max(r["size"] for r in rows)
    assert all(abs(t - mean) <= 0.04 * mean + longest for t in total.values())


def test_a_text_that_fills_shards_is_spread(spark):
    docs = documents(spark, ["the same text"] * 4000 + [f"text {i}" for i in range(4000)])
    sizes = shard_documents(docs).groupBy("shard").sum("size").collect()
    assert len(sizes) == 8 and max(s[1] for s in sizes) < 1.05 * min(s[1] for s in sizes)


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Targets by filling sources up and sharing the excess again until none is over."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    rest, open_sources, target = float(sum(sizes.values())), set(names), {}
    while open_sources:
        level = rest / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_sources}
        for s in full:
            target[s] = float(most * sizes[s])
            rest -= target[s]
        open_sources -= full
    return target


def test_every_source_comes_near_its_target(spark):
    docs = table(spark, "documents", "sf0.01")
    rows = mix_sources(docs).select("doc_id", "source", "text", "size", "source_size", "target", "passes").collect()
    assert len(rows) == docs.count()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", r["text"] or ""))
        assert 0 <= r["passes"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["passes"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    targets = plain_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) <= longest[s] + 0.001 * targets[s] for s in sizes)
    again = {r["doc_id"]: r["passes"] for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["passes"] for r in rows}


def test_a_small_source_stops_at_three_times_its_size(spark):
    rows = [(i, "one two three four", "en", "a", 0) for i in range(90)] + [(100, "five six", "en", None, 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    small = mix_sources(docs).filter("doc_id = 100").first()
    assert small["target"] == 6.0 and small["passes"] == 3
    assert mixed_corpus(docs).filter("doc_id = 100").count() == 3


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    placed = shard_documents(odd)
    assert ids(placed) == ids(odd) and placed.filter("key = 'own' AND slot >= 0").count() == odd.count()
    mixed = mix_sources(odd)
    assert ids(mixed) == ids(odd) and mixed.filter("before = 'own' AND passes >= 0").count() == odd.count()
    corpus = mixed_corpus(odd)
    assert corpus.columns == odd.columns and corpus.filter("size <> 'own'").count() == 0
    assert shard_documents(empty_documents(spark)).count() == 0
    assert mix_sources(empty_documents(spark)).count() == 0
    assert mix_sources(documents(spark, [None, "", " "])).filter("passes >= 0").count() == 3
