"""Archives, transcripts and fingerprints give back what went in."""

import base64
import hashlib

from pyspark.sql import functions as F

from pagepulse.llm.chat import format_conversations, learned_text, linear_replies, read_turns
from pagepulse.llm.fingerprints import add_sums, fingerprint, likeness, subtract_sums, text_fingerprint
from pagepulse.llm.warc import read_records, write_archives

PAGES = "page_id long, url string, html string"


def test_archived_pages_read_back(spark, scratch):
    # Invented pages, one with a line end inside its address.
    pages = [
        (3, "http://a.example/", "<p>ü</p>"), (1, "http://b.example/\r\nx: y", "<p>ü</p>"), (2, None, None), (4, "u", ""),
        (5, "u", "x" * 300000), (6, "u", "a\r\n\r\nb"), (None, None, "<i>"), (6, "u", "a\r\n\r\nb"),
    ]
    index = write_archives(spark.createDataFrame(pages, PAGES), f"{scratch}/out")
    assert index.count() == len(pages)
    rows = read_records(index, f"{scratch}/out").collect()
    assert len(rows) == len(pages)
    html = {p: (h or "").encode() for p, _, h in pages}
    for r in rows:
        payload = html[r["page_id"]]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["payload"] == (payload if r["record_type"] == "response" else None)
    assert {(r["page_id"], r["refers_to"]) for r in rows if r["record_type"] == "revisit"} == {(3, 1), (4, 2)}


def test_chosen_records_are_read_alone(spark, scratch):
    pages = [(i, f"http://a.example/{i}", f"page {i} " * i) for i in range(200)]
    index = write_archives(spark.createDataFrame(pages, PAGES), f"{scratch}/out")
    rows = read_records(index.filter("url LIKE '%7'"), f"{scratch}/out").collect()
    assert {r["page_id"]: r["payload"].decode() for r in rows} == {i: h for i, _, h in pages if i % 10 == 7}
    empty = write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert read_records(empty, f"{scratch}/none").count() == 0


def test_transcripts_read_back(spark):
    # Made-up turns that hold the template's own marks.
    turns = {
        1: [("user", "\\### Assistant: </turn> ok"), ("assistant", "\\h \\\\t ### </turn>\n"), ("user", "")],
        2: [("a: b", "x: y"), ("assistant", "é\U0001f600"), ("assistant", "</tu</turn>rn> ####")],
        3: [("assistant", "only")],
    }
    rows = [(c, i, role, text) for c, own in turns.items() for i, (role, text) in enumerate(own)]
    rows += [(4, None, None, None), (4, 1, "assistant", "late"), (4, 1, "assistant", "late")]
    turns[4] = [("", ""), ("assistant", "late"), ("assistant", "late")]
    turns[None] = [("user", "whose?"), ("assistant", "nobody's")]
    rows += [(None, i, role, text) for i, (role, text) in enumerate(turns[None])]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(linear_replies(frame)).withColumns(
        {"back": read_turns(F.col("formatted")), "learned": learned_text(F.col("formatted"), F.col("loss_mask"))}
    )
    found = {r["tree"]: r for r in formatted.collect()}
    assert {c: [tuple(t) for t in r["back"]] for c, r in found.items()} == turns
    for c, own in turns.items():
        assert found[c]["learned"] == "".join(text for role, text in own if role == "assistant")


def test_long_conversation(spark):
    turns = 100_000
    frame = spark.range(turns).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text")
    )
    back = format_conversations(linear_replies(frame)).select(read_turns(F.col("formatted"))).first()[0]
    assert [int(t["text"]) for t in back] == list(range(turns))


def test_branches_rank_by_score(spark):
    # tree, node, parent, role, text, score: two replies to the first message, a lost parent, a circle.
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", "good", 0.9),
        (1, 4, 3, "user", "thanks", 0.5), (2, 5, 99, "user", "lost", None), (3, 6, 7, "user", "x", 1.0), (3, 7, 6, "user", "y", 1.0),
    ]
    replies = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    best = format_conversations(replies, branches=2).withColumn("back", read_turns(F.col("formatted"))).collect()
    assert {(r["tree"], r["branch"]): [t["text"] for t in r["back"]] for r in best} == {
        (1, 1): ["q", "good", "thanks"], (1, 2): ["q", "poor"], (2, 1): ["lost"],
    }
    assert format_conversations(replies.limit(0)).count() == 0


def test_long_texts_that_share_half_their_lines_are_alike(spark):
    pairs = [
        (n, kind, "\n".join(f"{n} {seed} {i}" for i in range(n)), "\n".join(f"{n} {seed if i < same else 'new'} {i}" for i in range(n)))
        for n in (2000, 6000) for seed in range(8) for kind, same in (("half", n // 2), ("other", 0))
    ]
    like = likeness(text_fingerprint(F.col("a")), text_fingerprint(F.col("b")))
    rows = spark.createDataFrame(pairs, "n int, kind string, a string, b string").select("n", "kind", like.alias("like")).collect()
    for n in (2000, 6000):
        half = [r["like"] for r in rows if (r["n"], r["kind"]) == (n, "half")]
        assert sum(half) / len(half) > 0.03 and sum(x > 0 for x in half) > len(half) / 2
    assert all(r["like"] == 0 for r in rows if r["kind"] == "other")


def test_fingerprints_ignore_order_and_allow_edits(spark):
    lines = [f"line number {i} of a made-up page" for i in range(60)]
    texts = {
        "a": "\n".join(lines), "moved": "\n\n".join(reversed(lines)), "half": "\n".join(lines[:30] + [f"new {i}" for i in range(30)]),
        "other": "\n".join(f"other {i}" for i in range(60)), "less": "\n".join(lines[1:]), "first": lines[0], "none": None, "blank": " \n ",
        "twice": "\n".join([*lines, lines[0]]),
    }
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").withColumn("sums", text_fingerprint(F.col("text")))
    sums = {r["name"]: r["sums"] for r in rows.collect()}
    assert sums["a"] == sums["moved"] != sums["twice"] and sums["none"] == sums["blank"]
    pairs = spark.createDataFrame([(sums["a"], sums[n], sums["first"], n) for n in texts], "a array<long>, b array<long>, first array<long>, name string")
    found = {
        r["name"]: r
        for r in pairs.select(
            "name", likeness(F.col("a"), F.col("b")).alias("like"), subtract_sums(F.col("a"), F.col("first")).alias("less"),
            add_sums(F.col("a"), F.col("first")).alias("more"), fingerprint(F.col("b")).alias("hex"),
        ).collect()
    }
    assert found["a"]["less"] == sums["less"] and found["a"]["more"] == sums["twice"]
    assert found["moved"]["like"] == 1.0 and 0 < found["half"]["like"] < 1 and found["other"]["like"] == 0
    assert found["a"]["hex"] == found["moved"]["hex"] != found["half"]["hex"]
