"""Late events, recovered rejects, merged lookups and feed archives against plain Python."""

import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagepulse.functions.time import parse_zoned_time
from pagepulse.operators import ingest
from pagepulse.plans import ingest_job, jobs, maintenance, refresh
from pagepulse.schema import A1_SCHEMA, FLAT_FIELDS
from pagepulse.session import ensure_utc
from pagepulse.sources import store
from pagepulse.sources.feed import read_feed_text
from pagepulse.sources.tables import read_events, read_user_pages, scan_table
from pagepulse.streaming import jobs as streams

from . import brute
from .compare import norm, same_bag, spark_rows
from .conftest import folder

HOUR = dt.timedelta(hours=1)
ZONED = re.compile(rb'("dt": ?")(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d{1,9})?(Z|[+-]\d\d:\d\d)"')


def table(name, of):
    return [{k: norm(v) for k, v in r.items()} for r in pq.read_table(os.path.join(folder(name), f"{of}.parquet")).to_pylist()]


def in_utc(value):
    """The payload with the time of its event, fraction or offset and all, written in UTC."""

    def plain(m):
        at = dt.datetime.fromisoformat((m[2] + m[4]).decode().replace("Z", "+00:00")).astimezone(dt.timezone.utc)
        return m[1] + at.strftime("%Y-%m-%dT%H:%M:%SZ").encode() + b'"'

    return None if value is None else ZONED.sub(plain, value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_with_zoned_times_are_recovered_once(spark, scratch, scale):
    records, root = scan_table(spark, folder(scale), "topic_records"), f"{scratch}/ingest"
    want = [
        (r["partition"], r["offset"], *brute.accept(in_utc(r["value"])))
        for r in table(scale, "topic_records")
        if not brute.accept(r["value"]) and brute.accept(in_utc(r["value"]))
    ]
    assert want
    ingest_job.ingest_topic_batch(records, root)
    rejected = ingest_job.read_rejects(spark, root).count()
    assert ingest_job.recover_rejected_events(spark, root) == 0
    assert ingest_job.recover_rejected_events(spark, root) is None
    assert ingest_job.ingest_topic_batch(records, root) is None
    facts = ingest_job.read_facts(spark, root)
    found = facts.filter(F.col("writer") == ingest_job.RECOVERY_WRITER).select("partition", "offset", *FLAT_FIELDS)
    assert same_bag(spark_rows(found), want)
    assert ingest_job.read_rejects(spark, root).count() == rejected - len(want)
    assert facts.count() + rejected - len(want) == records.count()


def test_zoned_times(spark):
    ensure_utc(spark)
    day = "2026-03-10T"
    cases = {
        day + "20:00:00Z": "2026-03-10 20:00:00", day + "20:00:00.999999999Z": "2026-03-10 20:00:00",
        day + "01:30:00+02:00": "2026-03-09 23:30:00", day + "20:00:00.5-04:30": "2026-03-11 00:30:00",
        day + "00:00:00-18:00": "2026-03-10 18:00:00", day + "20:00:00+18:01": None, day + "20:00:00+19:00": None,
        day + "20:00:00z": None, day + "20:00:00Z\n": None, " " + day + "20:00:00Z": None, day + "20:00:00": None,
        day + "20:00:00.Z": None, day + "20:00:00.1234567890Z": None, day + "24:00:00Z": None,
        "2026-02-30T20:00:00+01:00": None, day + "20:00:00+0100": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_zoned_time(F.col("t")).cast("string"))
    assert {r[0]: r[1] for r in rows.collect()} == cases


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_events_restate_their_hours_only(spark, scratch, scale):
    published, final = Counter(), Counter()
    for r in table(scale, "topic_records"):
        event = brute.accept(r["value"])
        if event:
            hour = event[0].replace(minute=0, second=0)
            final[hour, event[1]] += 1
            published[hour, event[1]] += r["timestamp"] < hour + 2 * HOUR
    accepted = ingest.accepted_events(scan_table(spark, folder(scale), "topic_records"))
    refresh.publish_hourly_reports(accepted, scratch + "/reports")
    late = refresh.restate_late_hours(accepted, scratch + "/reports")
    want = [(h, h + HOUR, d, published[h, d], n) for (h, d), n in final.items() if n > published[h, d]]
    assert want and same_bag(spark_rows(late), want)
    snapshots = store.read_snapshots(spark, scratch + "/reports/a1", A1_SCHEMA).collect()
    assert {(r["time_start"], d): n for r in snapshots for d, n in r["statistics"].items()} == dict(final)


def test_merged_lookups_hold_history_and_streams(spark):
    where = folder("sf0.001")
    domains, ids, names = set(), set(), {}
    stored = table("sf0.001", "page_creates") + table("sf0.001", "user_pages")
    for r in sorted(stored, key=lambda r: (r["seq"], r["user_text"])):
        names[r["user_id"], r["date"], r["url"]] = r["user_text"]
        if "domain" in r:
            domains.add((r["domain"], r["url"]))
            ids.add((r["page_id"], r["url"]))
    for r in sorted(table("sf0.001", "topic_records"), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        event = brute.accept(r["value"])
        if event:
            date, domain, page_id, _, url, user_id, _, user_text, _ = event
            names[user_id, date, url] = user_text
            domains.add((domain, url))
            ids.add((page_id, url))
    want = [("created_domains", d, None, None, None, u, None) for d, u in domains]
    want += [("pageids", None, i, None, None, u, None) for i, u in ids]
    want += [("pages_by_userid", None, None, i, at, u, name) for (i, at, u), name in names.items()]
    assert same_bag(spark_rows(streams.run_merge_streamed_lookups(spark, where)), want)


def test_later_batches_join_the_merged_lookups(spark, scratch):
    where = folder("sf0.001")
    records, events, pages = scan_table(spark, where, "topic_records"), read_events(spark, where), read_user_pages(spark, where)
    ingest_job.ingest_topic_batch(records, scratch + "/once")
    maintenance.merge_lookups(scratch + "/once", events, pages)
    for part in (1, 0):
        ingest_job.ingest_topic_batch(records.filter(F.col("offset") % 2 == part), scratch + "/twice")
        maintenance.merge_lookups(scratch + "/twice", events, pages)
    maintenance.merge_lookups(scratch + "/twice", events.limit(0), pages.limit(0))
    once, twice = (spark_rows(maintenance.read_lookups(spark, f"{scratch}/{name}")) for name in ("once", "twice"))
    assert same_bag(once, twice)


def test_frames_run_over_file_blocks(spark, scratch):
    # Captured text made up for the test: line ends of both kinds, an empty frame, comments, a long frame.
    frames = [f"event: message\nid: {i}\ndata: {{\"n\": {i},\ndata: \"x\": \"{'y' * (i % 50)}\"}}" for i in range(400)]
    frames[7] = frames[7].replace("\n", "\r\n")
    frames[9] = "event: message\ndata: " + "z" * 5000
    os.makedirs(scratch + "/captures")
    for number, part in enumerate((frames[:300], frames[300:])):
        with open(f"{scratch}/captures/{number}.txt", "w", newline="") as out:
            out.write(":ok\n\n\n" + "".join(f + ("\r\n\r\n" if "\r" in f else "\n\n") for f in part))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = [r["frame"] for r in read_feed_text(spark, scratch + "/captures").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert Counter(map(brute.parse_frame, found)) == Counter(map(brute.parse_frame, frames))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_archives_are_stored_once(spark, scratch, scale):
    texts = [r["frame"] for r in table(scale, "feed_frames")]
    os.makedirs(scratch + "/captures")
    with open(scratch + "/captures/feed.txt", "w", newline="", encoding="utf-8") as out:
        out.write("".join(f + "\n\n" for f in texts))
    parsed = [brute.parse_frame(part) for text in texts for part in re.split(r"(?:(?<=\n)|^)\r?\n", text)]
    kept = [data for event, data in parsed if event == "message" and data is not None and brute.strict_json(data)]
    events = [e for e in map(brute.accept, kept) if e]
    for _ in range(2):
        ingest_job.import_feed_archive(spark, scratch + "/captures", scratch + "/tables")
    assert events and same_bag(spark_rows(ingest_job.read_facts(spark, scratch + "/tables").select(*FLAT_FIELDS)), events)
    assert ingest_job.read_rejects(spark, scratch + "/tables").count() == len(kept) - len(events)


def test_compacting_the_history_again_changes_nothing(spark, scratch):
    once = jobs.run_compact_event_history(spark, folder("odd"))
    assert same_bag(spark_rows(maintenance.compact_event_history(once, scratch + "/again")), spark_rows(once))
