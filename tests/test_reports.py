"""Report snapshots on a small hand-made event table with edge cases."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from pagepulse.operators import lookups, reports
from pagepulse.schema import EVENT_SCHEMA

from .compare import norm

T = dt.datetime

# Invented events: the span boundaries, a redelivery, users without an id,
# midnight, a re-created url, a rename and a late event.
ROWS = [
    (1, T(2022, 6, 10, 19, 59, 59), "en", 1, "Alpha", 7, False, "Ann"),
    (2, T(2022, 6, 10, 20, 0, 0), "en", 2, "Beta", 7, False, "Ann"),
    (3, T(2022, 6, 10, 20, 30, 0), "uk", 2, "Київ", 9, True, "FixBot"),
    (4, T(2022, 6, 10, 20, 30, 0), "uk", 2, "Київ", 9, True, "FixBot"),
    (5, T(2022, 6, 10, 21, 15, 0), "en", 3, "O'Hare", 0, False, "192.0.2.1"),
    (6, T(2022, 6, 10, 23, 59, 59), "en", 4, "Gamma", 0, False, "192.0.2.2"),
    (7, T(2022, 6, 11, 0, 0, 0), "en", 5, "Beta", 7, False, "Ann"),
    (8, T(2022, 6, 11, 1, 59, 59), "en", 6, "Delta", 9, True, "FixBot"),
    (9, T(2022, 6, 11, 2, 0, 0), "de", 7, "Eta", 7, False, "Ann2"),
    (10, T(2022, 6, 11, 3, 0, 1), "de", 8, "Theta", 11, False, "Bo"),
    (11, T(2022, 6, 11, 3, 0, 1), "de", 8, "Theta", 11, False, "Al"),
    (12, T(2022, 6, 10, 3, 10, 0), "en", 9, "Iota", 11, False, "Al"),
]
AS_OF = "2022-06-11 03:30:00"


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (seq, date, dom, pid, title, f"https://{dom}.example.org/wiki/{title}", uid, bot, name, date.hour)
        for seq, date, dom, pid, title, uid, bot, name in ROWS
    ]
    rows = [(r[0], r[1], r[2] + ".example.org") + r[3:] for r in rows]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_a1_six_hours_with_empty_hours(events):
    got = [(r.time_start.hour, dict(r.statistics)) for r in reports.a1(events, AS_OF).collect()]
    assert got == [
        (20, {"en.example.org": 1, "uk.example.org": 2}),
        (21, {"en.example.org": 1}),
        (22, {}),
        (23, {"en.example.org": 1}),
        (0, {"en.example.org": 1}),
        (1, {"en.example.org": 1}),
    ]


def test_a2_newest_window(events):
    rows = reports.a2(events, AS_OF).collect()
    assert len(rows) == 6
    newest = rows[-1]
    assert (newest.time_start, newest.time_end) == (T(2022, 6, 10, 20), T(2022, 6, 11, 2))
    assert [tuple(x) for x in newest.statistics] == [("en.example.org", 1), ("uk.example.org", 2)]


def test_a3_newest_window_and_k(events):
    newest = reports.a3(events, AS_OF).collect()[-1]
    got = [(e["user_text"], e["user_id"], e["count"], list(e["titles"])) for e in newest.statistics]
    assert got == [
        ("FixBot", 9, 3, ["Київ", "Київ", "Delta"]),
        ("Ann", 7, 2, ["Beta", "Beta"]),
        ("192.0.2.1", 0, 1, ["O'Hare"]),
        ("192.0.2.2", 0, 1, ["Gamma"]),
    ]
    top3 = reports.a3(events, AS_OF, k=3).collect()[-1]
    assert [e.user_text for e in top3.statistics] == ["FixBot", "Ann", "192.0.2.1"]


def test_filters_and_lookups(events):
    assert sorted(r.seq for r in reports.retain_recent(events, AS_OF).collect()) == list(range(2, 12))
    kept = reports.retain_recent(events, AS_OF, clock="hour_of_day").collect()
    assert sorted(set(range(1, 13)) - {r.seq for r in kept}) == [5]
    assert sorted(r.seq for r in reports.hour_slice(events, "2022-06-11 03:00:00").collect()) == [10, 11]
    assert sorted(r.seq for r in reports.hour_slice(events, "2022-06-11 03:00:00", clock="hour_of_day").collect()) == [10, 11, 12]
    assert lookups.domain_pages(events).count() == 9
    resolved = lookups.resolve_user_pages(events)
    assert resolved.count() == 10
    assert resolved.filter("url like '%Theta'").first().user_text == "Al"
    assert lookups.page_ids(events).count() == 10
    assert [r.url.split("/")[-1] for r in lookups.user_created_pages(events, 7).collect()] == ["Alpha", "Beta", "Beta", "Eta"]
    assert [r.url.split("/")[-1] for r in lookups.user_created_pages(events, 0).collect()] == ["O'Hare", "Gamma"]
    assert lookups.created_articles(events, "en.example.org").first()["count"] == 6
    assert lookups.created_articles(events, "nowhere").first()["count"] == 0
    b5 = lookups.all_created_pages(events, "2022-06-10 20:00:00", "2022-06-11 02:00:00")
    assert sorted(tuple(r) for r in b5.collect()) == [
        (0, "192.0.2.1", 1), (0, "192.0.2.2", 1), (7, "Ann", 2), (7, "Ann2", 1), (9, "FixBot", 2)
    ]
    total = lookups.all_created_pages_total(events, "2022-06-10 20:00:00", "2022-06-11 02:00:00")
    assert total.first()["count"] == 7


def test_hourly_packs_match_plain_counts(events):
    hours = defaultdict(list)
    for row in ROWS:
        hours[row[1].replace(minute=0, second=0)].append(row)
    bots = {r.time_start: [tuple(x) for x in r.statistics] for r in reports.pack_bot_stats(events).collect()}
    users = {r.time_start: [tuple(x) for x in r.statistics] for r in reports.pack_top_users(events, k=2).collect()}
    assert bots.keys() == users.keys() == hours.keys()
    for hour, rows in hours.items():
        assert bots[hour] == sorted(Counter(f"{r[2]}.example.org" for r in rows if r[6]).items())
        ranked = sorted(Counter(r[7] for r in rows).items(), key=lambda x: (-x[1], x[0]))[:2]
        mine = {name: [r for r in rows if r[7] == name] for name, _ in ranked}
        assert users[hour] == [(name, mine[name][0][5], n, [r[4] for r in mine[name]]) for name, n in ranked]
