"""Benchmark passages equal those of comparing every window with every item."""

import re
from collections import Counter

from pagepulse.llm.decontamination import drop_contaminated, find_passages
from tests.llm.rows import PROSE, documents, empty_documents, ids, odd_documents, table


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def plain_passages(docs, items, least=0.8):
    found = set()
    for item_id, item in items:
        wanted = re.findall(r"\w+", (item or "").lower())
        if not wanted:
            continue
        target = shingles(wanted)
        for doc_id, text in docs:
            words = re.findall(r"\w+", (text or "").lower())
            if len(wanted) >= 5 and not target.keys() & shingles(words).keys():
                continue
            for start in range(max(1, len(words) - len(wanted) + 1)):
                window = shingles(words[start : start + len(wanted)])
                shared = (target & window).total()
                if shared >= least * (target | window).total() - 1e-9:
                    found.add((doc_id, item_id))
                    break
    return found


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "item_id long, text string")


def test_passages_equal_all_comparisons(spark):
    docs, items = table(spark, "documents").select("doc_id", "text"), table(spark, "benchmark").select("item_id", "text")
    expected = plain_passages(docs.collect(), items.collect())
    found = {(r["doc_id"], r["item_id"]) for r in find_passages(docs, items).collect()}
    assert found == expected and expected


def test_changed_words_punctuation_and_short_items(spark):
    words = PROSE.split()
    changed = " ".join([*words[:10], "other", *words[11:]])  # five of 31 shingles differ on each side
    lightly = " ".join(["other", *words[1:]])
    texts = ["intro " + lightly + " outro", changed, ", ".join(words).upper(), "say hello world now", "hello new world"]
    items = [PROSE, "hello world", None, "", "!!"]
    found = {(r["doc_id"], r["item_id"]) for r in find_passages(documents(spark, texts), benchmark(spark, items)).collect()}
    assert found == plain_passages(list(enumerate(texts, 1)), list(enumerate(items, 1)))
    assert {(1, 1), (3, 1), (4, 2)} <= found and (5, 2) not in found
    assert ids(drop_contaminated(documents(spark, texts), benchmark(spark, items))) == [
        i for i in range(1, 6) if i not in {d for d, _ in found}
    ]


def test_odd_rows_and_empty_tables(spark):
    odd, items = odd_documents(spark), benchmark(spark, [PROSE, PROSE])
    kept = drop_contaminated(odd, items)
    assert kept.columns == odd.columns and ids(kept) == [3, 4, 5, 6, 7, 8, 9, 9, None]
    assert {(r["doc_id"], r["item_id"]) for r in find_passages(odd, items).collect()} == {(1, 1), (1, 2), (2, 1), (2, 2)}
    nothing = items.limit(0)
    assert drop_contaminated(odd, nothing).count() == odd.count() and find_passages(odd, nothing).count() == 0
    assert find_passages(empty_documents(spark), items).count() == 0


def test_parts_of_a_benchmark_find_the_same(spark):
    docs, items = table(spark, "documents"), table(spark, "benchmark")
    whole, parts = find_passages(docs, items), find_passages(docs, items, at_once=items.count() // 2)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
    assert ids(drop_contaminated(docs, items, at_once=items.count() // 2)) == ids(drop_contaminated(docs, items))
