"""Stored jobs, approximations and graph clusters against brute-force versions."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagepulse.operators import graph, reports
from pagepulse.plans import jobs, refresh
from pagepulse.schema import A1_SCHEMA
from pagepulse.sources import store
from pagepulse.sources.tables import read_events

from . import brute
from .compare import norm, same_bag, spark_rows
from .conftest import folder


def _events_py(name):
    return pq.read_table(os.path.join(folder(name), "page_creates.parquet")).to_pylist()


def test_components_match_union_find(spark):
    rows = [r for r in _events_py("odd") if r["user_id"] != 0 and r["page_title"] is not None]
    by_title = defaultdict(list)
    for r in rows:
        by_title[r["page_title"]].append((r["user_id"], r["domain"]))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for entries in by_title.values():
        for a, da in entries:
            for b, db in entries:
                if da != db and a != b:
                    ra, rb = find(a), find(b)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    want = sorted((u, min(g), len(g)) for g in groups.values() if len(g) >= 2 for u in g)
    got = sorted(tuple(r) for r in graph.cross_domain_title_components(read_events(spark, folder("odd"))).collect())
    assert got == want


def test_snapshot_jobs_equal_a1(spark, scratch):
    ev = read_events(spark, folder("sf0.01"))
    as_of = "2026-03-09 03:30:00"
    recent = spark_rows(refresh.recent_snapshots(ev, as_of, os.path.join(scratch, "r")))
    assert recent == spark_rows(reports.a1(ev, as_of))
    times = spark.createDataFrame([("2026-03-05 10:20:00",), ("2026-03-05 12:10:00",)], "as_of string").select(
        F.to_timestamp("as_of").alias("as_of")
    )
    merged = spark_rows(refresh.upsert_snapshots(ev, times, os.path.join(scratch, "u")))
    want = spark_rows(reports.a1(ev, "2026-03-05 10:20:00")) + spark_rows(reports.a1(ev, "2026-03-05 12:10:00"))
    assert same_bag(merged, list({w[0]: w for w in want}.values()))


def test_refresh_rerun_leaves_tables_unchanged(spark, scratch):
    ev = read_events(spark, folder("odd"))
    root = os.path.join(scratch, "reports")
    first = spark_rows(refresh.refresh_hourly_reports(ev, "2026-03-09 03:30:00", root))
    again = spark_rows(refresh.refresh_hourly_reports(ev, "2026-03-09 03:30:00", root))
    assert same_bag(first, again) and len(first) == 18
    refresh.refresh_hourly_reports(ev, "2026-03-09 05:30:00", root)
    stored = store.read_snapshots(spark, root + "/a1", A1_SCHEMA)
    assert stored.count() == 8
    assert stored.select("time_start").distinct().count() == 8


def test_export_json_round_trip(spark):
    where = folder("odd")
    ev = read_events(spark, where)
    got = [json.loads(r.json) for r in jobs.run_export_json(spark, where).collect()]
    assert len(got) == ev.count()
    sample = {r.seq: r for r in ev.collect()}
    for obj in got[:200]:
        row = sample[obj["seq"]]
        assert obj["domain"] == row.domain and obj.get("page_title") == row.page_title
        assert obj["date"] == row.date.strftime("%Y-%m-%d %H:%M:%S")


def test_decode_marks_objects(spark):
    out = {(r.partition, r.offset): r for r in jobs.run_decode_topic_records(spark, folder("odd")).collect()}
    raw = pq.read_table(os.path.join(folder("odd"), "topic_records.parquet")).to_pylist()
    for r in raw:
        v = r["value"]
        try:
            obj = json.loads(v) if v is not None else None
        except ValueError:
            obj = None
        assert out[(r["partition"], r["offset"])].parsed == isinstance(obj, dict)


def _ranking_area(scores, labels):
    """Area under the ROC curve; ties count half."""
    pairs = sorted(zip(scores, labels))
    below, area, start = 0, 0.0, 0
    while start < len(pairs):
        end = start
        while end < len(pairs) and pairs[end][0] == pairs[start][0]:
            end += 1
        bots = sum(label for _, label in pairs[start:end])
        area += bots * (below + (end - start - bots) / 2)
        below += end - start - bots
        start = end
    bots = sum(labels)
    return area / (bots * (len(labels) - bots))


def test_bot_scores_rank_held_out_accounts(spark):
    rows, bots = Counter(), defaultdict(bool)
    for r in _events_py("sf0.01"):
        if r["user_id"] != 0:
            rows[r["user_id"]] += 1
            bots[r["user_id"]] |= bool(r["user_is_bot"])
    scores = dict(map(tuple, jobs.run_bot_account_classifier(spark, folder("sf0.01")).collect()))
    assert scores.keys() == rows.keys() and all(0 <= s <= 1 for s in scores.values())
    held_out = [u for u in rows if u % 5 == 0]
    labels = [bots[u] for u in held_out]
    by_rows = _ranking_area([rows[u] for u in held_out], labels)
    assert _ranking_area([scores[u] for u in held_out], labels) >= min(0.85, by_rows - 0.04)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lateness_counts_whole_hours(spark, scale):
    want = Counter()
    for r in pq.read_table(os.path.join(folder(scale), "topic_records.parquet")).to_pylist():
        event = brute.accept(r["value"])
        if event:
            want[r["partition"], (norm(r["timestamp"]) - event[0]) // dt.timedelta(hours=1)] += 1
    got = {(p, h): n for p, h, n in jobs.run_event_lateness_profile(spark, folder(scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfills_rebuild_every_window(spark, scale):
    windows = defaultdict(list)
    for r in _events_py(scale):
        hour = norm(r["date"]).replace(minute=0, second=0, microsecond=0)
        for back in range(6):
            windows[hour - dt.timedelta(hours=back)].append(r)
    bots, users = [], []
    for start, rows in windows.items():
        span = (start, start + dt.timedelta(hours=6))
        bots.append((*span, tuple(sorted(Counter(r["domain"] for r in rows if r["user_is_bot"]).items()))))
        by_name = defaultdict(list)
        for r in sorted(rows, key=lambda r: r["seq"]):
            by_name[r["user_text"]].append(r)
        top = sorted(by_name.items(), key=lambda item: (-len(item[1]), item[0]))[:20]
        users.append((*span, tuple((n, rs[0]["user_id"], len(rs), tuple(r["page_title"] for r in rs)) for n, rs in top)))
    assert same_bag(spark_rows(jobs.run_backfill_bot_snapshots(spark, folder(scale))), bots)
    assert same_bag(spark_rows(jobs.run_backfill_top_user_snapshots(spark, folder(scale))), users)
