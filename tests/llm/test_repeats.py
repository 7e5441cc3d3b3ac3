"""Removed bytes equal those that a dictionary of all strings finds."""

import hashlib
import random

import numpy as np

from pagepulse.llm.repeats import removed_bytes, repeat_report
from pagepulse.llm.suffixes import sort_suffixes
from tests.llm.rows import PROSE, documents, empty_documents, odd_documents, table


def plain_report(rows, length=50):
    first = {}
    raw = {i: (t or "").encode() for i, t in rows}
    for i in sorted(raw):
        for at in range(len(raw[i]) - length + 1):
            first.setdefault(raw[i][at : at + length], i)
    out = {}
    for i, text in raw.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = True
        edges = np.diff(np.r_[0, gone.astype(np.int8), 0])
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out[i] = (len(text), int(gone.sum()), int((edges == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_report_equals_a_dictionary_of_all_strings(spark):
    docs = table(spark, "documents").select("doc_id", "text")
    expected = plain_report([tuple(r) for r in docs.collect()])
    rows = repeat_report(docs).collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert any(e[1] for e in expected.values())


def test_passages_that_touch_overlap_or_cross_documents(spark):
    a, b = PROSE[:60], PROSE[70:130]
    texts = [a + "#" + b, "x" + a + b, a[:49], a[30:] + a[:30], b + "end", "z" * 300, "z" * 120, "é" * 40, "é" * 40]
    docs = documents(spark, texts)
    rows = {r[0]: tuple(r[1:]) for r in repeat_report(docs).collect()}
    assert rows == plain_report(list(enumerate(texts, 1)))


def test_odd_rows_and_empty_table(spark):
    rows = {r["doc_id"]: r for r in removed_bytes(odd_documents(spark)).collect()}
    assert set(rows) == {*range(1, 10), None}
    assert rows[None]["n_removed"] == 0 and rows[None]["kept"] == b"no id here"
    assert rows[1]["n_removed"] == 0 and rows[2]["n_removed"] == rows[2]["n_bytes"] == len(PROSE)
    assert rows[3]["n_bytes"] == rows[4]["n_bytes"] == 0
    assert rows[7]["n_removed"] == 0  # repeats inside one document stay
    assert removed_bytes(empty_documents(spark)).count() == 0


def test_suffixes_are_sorted_by_all_their_bytes():
    draw = random.Random(8)
    # Few letters and long runs, so that many suffixes agree beyond the shallow depth.
    text = b"".join(draw.choice([b"a" * 45, b"ab" * 20, b"abc"]) for _ in range(200)) + b"\0" * 50
    starts = np.arange(len(text) - 50)
    order, new = sort_suffixes(np.frombuffer(text, np.uint8), starts, 50)
    strings = [text[i : i + 50] for i in starts[order].tolist()]
    assert strings == sorted(strings)
    assert new.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]
