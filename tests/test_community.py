"""Community reports and feed outages against plain Python and results worked out by hand."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pagepulse.operators import community
from pagepulse.plans import jobs
from pagepulse.sources.tables import read_events
from pagepulse.sql import reference_sql

from . import brute
from .compare import duck_rows, norm, same_bag, spark_rows
from .conftest import folder

AT = dt.datetime(2026, 3, 10)
EVENTS = "domain string, page_title string, url string, user_id long, user_text string, date timestamp"


def rows(name, table):
    return [{k: norm(v) for k, v in r.items()} for r in pq.read_table(os.path.join(folder(name), f"{table}.parquet")).to_pylist()]


def events(spark, *made_up):
    """Events made up for the test: domain, title, user id, hours after the first day's start."""
    full = [(d, t, f"{d}/{t}", u, f"user {u}", AT + dt.timedelta(hours=h)) for d, t, u, h in made_up]
    return spark.createDataFrame(full, EVENTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outages_equal_plain_python(spark, scale):
    records = rows(scale, "topic_records")
    arrivals = sorted({r["timestamp"] for r in records})
    accepted = [(e[0], r["timestamp"]) for r in records if (e := brute.accept(r["value"]))]
    want = [
        (a, b, sum(a < date < b <= at for date, at in accepted))
        for a, b in zip(arrivals, arrivals[1:], strict=False) if b - a > dt.timedelta(minutes=1)
    ]
    assert want and same_bag(spark_rows(jobs.run_feed_outages(spark, folder(scale))), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_colliding_titles_equal_plain_python(spark, scale):
    first, groups = {}, defaultdict(set)
    for r in rows(scale, "page_creates"):
        if (title := r["page_title"]) is not None:
            first[r["domain"], title] = min(r["date"], first.get((r["domain"], title), r["date"]))
            plain = unicodedata.normalize("NFD", title.replace("_", "").replace(" ", ""))
            groups[r["domain"], unicodedata.normalize("NFD", plain.casefold())].add(title)
    want = [(d, t, min(own), len(own), first[d, t]) for (d, _), own in groups.items() if len(own) > 1 for t in own]
    assert same_bag(spark_rows(jobs.run_title_collisions(spark, folder(scale))), want)


def test_titles_collide_by_case_form_and_separators(spark):
    titles = ["Straße_1", "STRASSE 1", "Café", "Café", "Cafe", "Solo"]
    found = community.title_collisions(events(spark, *(("a", t, 1, i) for i, t in enumerate(titles)), ("b", "solo", 1, 0)))
    assert {(r["page_title"], r["group_title"], r["titles"]) for r in found.collect()} == {
        ("Straße_1", "STRASSE 1", 2), ("STRASSE 1", "STRASSE 1", 2), ("Café", "Café", 2), ("Café", "Café", 2),
    }


def test_weeks_overlap_and_end(spark):
    found = community.weekly_active_creators(events(spark, ("a", "x", 1, 0), ("a", "x", 1, 72), ("a", "y", 0, 72), ("b", "z", 2, 264)))
    days = {(r["domain"], (r["day"] - AT.date()).days): (r["creators"], r["urls"]) for r in found.collect()}
    assert days == {("a", i): (1, 1 if i < 3 else 2) for i in range(10)} | {("b", 11): (1, 1)}


def test_bursts_take_the_widest_and_earliest_span(spark):
    spread = [(f"w{i}", "News", i % 2, 20 + i) for i in range(5)]  # five wikis across midnight
    slow = [(f"w{i}", "Slow", 1, 6 * i) for i in range(5)]  # the fifth comes exactly 24 hours after the first
    again = [(f"w{i}", "News", 7, 100 + i) for i in range(5)]
    found = community.cross_wiki_bursts(events(spark, *spread, *spread, *slow, *again))
    assert spark_rows(found) == [("News", AT + dt.timedelta(hours=20), 5, 2)]


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_suggestions_do_not_depend_on_blocks(spark, block):
    given = read_events(spark, folder("sf0.001"))
    want = duck_rows(folder("sf0.001"), reference_sql()["missing_page_suggestions"])
    assert same_bag(spark_rows(community.missing_page_suggestions(given, block=block)), want)


def test_suggestions_for_wikis_with_everything_and_nothing(spark):
    given = events(spark, ("all", "p", 1, 0), ("all", "q", 1, 0), ("all", "r", 1, 0), ("some", "q", 1, 0), ("none", None, 1, 0))
    found = Counter(tuple(r) for r in community.missing_page_suggestions(given, k=2, block=2).collect())
    assert found == Counter([("some", 1, "p", 1), ("some", 2, "r", 1), ("none", 1, "q", 2), ("none", 2, "p", 1)])


def test_empty_history(spark):
    nothing = events(spark, ("a", "x", 1, 0)).limit(0)
    for report in (community.weekly_active_creators, community.cross_wiki_bursts, community.title_collisions, community.missing_page_suggestions):
        assert report(nothing).count() == 0
