"""Topic-record ingest against a plain-Python statement of the rules."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from pagepulse.operators import ingest
from pagepulse.plans import jobs
from pagepulse.sources import feed
from pagepulse.sources.tables import scan_table

from .brute import accept, parse_frame, strict_json
from .compare import norm, same_bag, spark_rows
from .conftest import folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_matches_python_rules(spark, scale):
    where = folder(scale)
    rows = pq.read_table(f"{where}/topic_records.parquet").to_pylist()
    want = []
    for r in rows:
        flat = accept(r["value"])
        if flat is not None:
            want.append(tuple(norm(x) for x in (r["partition"], r["offset"]) + flat))
    got = spark_rows(jobs.run_flatten_events(spark, where))
    assert same_bag(got, want)
    rejected = jobs.run_reject_malformed_payloads(spark, where)
    assert rejected.count() + len(got) == len(rows)
    assert rejected.filter("reason IS NULL").count() == 0


def test_reject_reasons_name_the_failed_rule(spark):
    # Payloads made up for the test.
    good = '{"meta":{"dt":"2022-06-10T20:00:00Z","domain":"en","uri":"u"},"page_id":2,"page_title":"B","performer":{"user_text":"Ann","user_is_bot":false}}'
    cases = [
        (None, "null_value"),
        ("", "empty_value"),
        ("{'meta': 1}", "malformed_json"),
        ('{"meta": {"dt"', "malformed_json"),
        ("42", "not_an_object"),
        (good.replace('"page_id":2', '"page_id":"n/a"'), "field_type_mismatch"),
        (good.replace("20:00:00Z", "20:00:00.123Z"), "bad_event_time"),
        (good.replace("20:00:00Z", "20:00:00+02:00"), "bad_event_time"),
        (good.replace('"domain":"en"', '"domain":null'), "missing_domain"),
        (good.replace(',"performer":{"user_text":"Ann","user_is_bot":false}', ""), "missing_performer"),
        (good, None),
        (good.replace('"user_is_bot":false', '"user_is_bot":false,"user_id":null'), None),
    ]
    df = spark.createDataFrame(
        [(None if v is None else v.encode(), 0, i, None) for i, (v, _) in enumerate(cases)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    got = {r.offset: r.reason for r in ingest.classify_records(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}
    flat = ingest.flatten_events(df).collect()
    assert [r.user_id for r in flat] == [0, 0]


def test_each_event_time_is_parsed_once(spark):
    # Payloads made up for the test: a delivery and its copy, an impossible date, no time, no payload.
    payload = '{"meta":{"dt":%s,"domain":"d","uri":"u"},"page_id":1,"page_title":"t","performer":{"user_text":"a","user_is_bot":false}}'
    times = ['"2026-03-10T20:05:00Z"', '"2026-03-10T20:05:00Z"', '"2026-02-30T20:05:00Z"', "null"]
    rows = [(payload % t, 0, min(i, 1), None) for i, t in enumerate(times)] + [(None, None, None, None)]
    found = ingest.classify_records(spark.createDataFrame(rows, "value string, partition int, offset bigint, timestamp timestamp"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp") == 1
    good = (None, dt.datetime(2026, 3, 10, 20, 5), 20)
    want = [good, good, ("bad_event_time", None, None), ("bad_event_time", None, None), ("null_value", None, None)]
    assert [tuple(r) for r in found.select("reason", "date", "hour_of_day").collect()] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_frames_match_python_parser(spark, scale):
    where = folder(scale)
    rows = pq.read_table(f"{where}/feed_frames.parquet").to_pylist()
    want = [(r["capture_id"],) + parse_frame(r["frame"]) for r in rows]
    got = spark_rows(jobs.run_read_feed_frames(spark, where))
    assert same_bag(got, want)
    kept = {c for c, e, d in want if e == "message" and d is not None and strict_json(d)}
    captured = feed.capture_feed_to_topic(scan_table(spark, where, "feed_frames"))
    assert {r.capture_id for r in captured.collect()} == kept


def test_append_events_orders_topic_rows_after_history(spark):
    where = folder("sf0.01")
    out = jobs.run_append_events(spark, where)
    hist = out.filter("source = 'history'")
    topic = out.filter("source = 'topic'")
    assert hist.count() == scan_table(spark, where, "page_creates").count()
    assert topic.count() == jobs.run_flatten_events(spark, where).count()
    assert topic.agg({"seq": "min"}).first()[0] > hist.agg({"seq": "max"}).first()[0]
    assert topic.select("seq").distinct().count() == topic.count()


def test_republished_payloads_flatten_back(spark):
    where = folder("odd")
    events = scan_table(spark, where, "page_creates")
    payloads = jobs.export.event_payloads(events).collect()
    by_seq = {}
    for r in events.collect():
        by_seq.setdefault(r.seq, set()).add(tuple(norm(x) for x in r[1:10]))
    for p in payloads:
        flat = accept(p.value)
        if flat is None:
            assert any(row[3] is None for row in by_seq[p.seq])
        else:
            assert tuple(norm(x) for x in flat) in by_seq[p.seq]
