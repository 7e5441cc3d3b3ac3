"""Near duplicates equal those of an all-pairs search."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from pagepulse.llm.simhash import _components, keep_one_of_each, near_duplicate_report, near_links, text_simhash
from tests.llm.rows import PROSE, documents, empty_documents, ids, odd_documents, table


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(codes, radius=3):
    """The least reachable id of every id in a dictionary of fingerprints."""
    top = {i: i for i in codes}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    items = sorted(codes.items())
    for n, (i, code) in enumerate(items):
        for j, other in items[:n]:
            if (code ^ other).bit_count() <= radius:
                a, b = find(i), find(j)
                top[max(a, b)] = min(a, b)
    return {i: find(i) for i in codes}


def test_report_equals_all_pairs(spark):
    docs = table(spark, "documents")
    codes = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    expected = {i: (f"{codes[i]:016x}", c) for i, c in groups(codes).items()}
    rows = near_duplicate_report(docs).collect()
    assert len(rows) == len(codes)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == expected


def test_links_of_divided_shards_connect_what_all_pairs_connect(spark):
    draw = random.Random(3)
    codes = {draw.getrandbits(20) << 40 for _ in range(300)}
    codes |= {c ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for c in codes}
    codes = {i: c for i, c in enumerate(sorted(codes))}
    signed = [(c - (1 << 64) if c >> 63 else c, i) for i, c in codes.items()]
    found = near_links(spark.createDataFrame(signed, "code long, item long"), large=20).collect()
    top = {i: i for i in codes}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in found:
        assert (codes[a] ^ codes[b]).bit_count() <= 3
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    assert {i: find(i) for i in codes} == groups(codes)


def test_one_document_of_each_group_stays(spark):
    texts = [PROSE, PROSE, "something else entirely about boats and their long sails", PROSE.upper()]
    assert ids(keep_one_of_each(documents(spark, texts))) == [1, 3]


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark)
    kept = keep_one_of_each(odd)
    assert kept.columns == odd.columns
    # 3, 4 and 5 have no word; the repeated row stays once, and the row without an id is like no other.
    assert ids(kept) == [1, 3, 6, 7, 8, 9, None]
    assert near_duplicate_report(odd).count() == odd.count()
    assert near_duplicate_report(empty_documents(spark)).count() == 0
    assert text_simhash(None) == text_simhash(" \n") == 0


def test_rows_without_ids_link_others_and_stay_once(spark):
    codes = {1: 0, None: 0b111, 2: 0b111111}
    rows = spark.createDataFrame([(i, c) for i, c in codes.items()], "doc_id long, code long")
    assert {r["component_id"] for r in _components(rows, 3).collect()} == {1}
    same = spark.createDataFrame([(None, PROSE), (None, PROSE), (4, PROSE + " again"), (4, PROSE)], "doc_id long, text string")
    assert ids(keep_one_of_each(same.limit(2))) == [None]
    kept = keep_one_of_each(same.filter(F.col("text") == PROSE))
    assert ids(kept) == [4]
