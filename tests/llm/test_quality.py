"""Measures against plain counting; verdicts on texts made up for the tests."""

import re
from collections import defaultdict

from pagepulse.llm.quality import clean_documents, quality_report
from tests.llm.rows import PROSE, documents, empty_documents, ids, odd_documents, table

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_measures(text):
    text = text or ""
    words, seen, repeats, windows = WORD.findall(text), set(), 0, defaultdict(list)
    for line in filter(WORD.search, text.split("\n")):
        repeats += line in seen
        seen.add(line)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    again = {j for starts in windows.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), repeats, len(again), failed


def test_measures_equal_plain_counting(spark):
    docs = table(spark, "documents", "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = quality_report(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:7] == plain_measures(texts[r["doc_id"]])


def test_measures_of_odd_texts(spark):
    texts = ["", None, "a b c d e f g h " * 3, "x y z", "\n\n", "same\n same\nsame\r\nsame", "a a a a a a a a a", "1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8"]
    found = {r["doc_id"]: tuple(r)[1:7] for r in quality_report(documents(spark, texts)).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts, 1)}


def test_bad_lines_go_and_mostly_bad_documents_too(spark):
    menu = "Home | News | Sport | Weather | About us"
    story = f"{PROSE.capitalize()}."
    texts = [
        f"{menu}\n{story}\nShare this\nAll rights reserved.\n\nNobody was hurt.",
        f"{menu}\n{menu} | More\n{story[:110]}.",
        story,
        PROSE,
        "« Élan » und Straße (2024): " + story,
    ]
    kept = {r["doc_id"]: r["text"] for r in clean_documents(documents(spark, texts)).collect()}
    assert kept == {1: f"{story}\n\nNobody was hurt.", 3: story, 4: PROSE, 5: texts[4]}


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    assert ids(quality_report(odd)) == ids(odd)
    cleaned = clean_documents(odd)
    assert cleaned.columns == odd.columns and ids(cleaned) == [1, 2]
    assert quality_report(empty_documents(spark)).count() == clean_documents(empty_documents(spark)).count() == 0
