"""Stored tables keep every record, whatever the order, the writer and the repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagepulse.functions.payload import is_json_value
from pagepulse.operators import ingest, lookups, models
from pagepulse.operators.graph import connected_components
from pagepulse.plans import ingest_job, maintenance, refresh
from pagepulse.session import ensure_utc
from pagepulse.sources.feed import frame_lines
from pagepulse.sources.tables import read_events, scan_table
from pagepulse.streaming import topic

from .compare import same_bag, spark_rows
from .conftest import folder

TOPIC = "value binary, partition int, offset bigint, timestamp timestamp"
# A payload made up for the tests.
GOOD = (
    '{"meta":{"dt":"2026-03-10T20:00:00Z","domain":"en.example","uri":"https://en.example/B"},"page_id":2,'
    '"page_title":"B","performer":{"user_text":"Ann","user_is_bot":false,"user_id":5}}'
)


def topic_rows(spark, payloads, at=dt.datetime(2026, 3, 10, 20, 1)):
    return spark.createDataFrame([(p.encode(), 0, i, at) for i, p in enumerate(payloads)], TOPIC)


def test_only_exact_payloads_are_accepted(spark):
    ensure_utc(spark)
    wrong = [
        GOOD.replace('"page_title":"B"', '"page_title":123'), GOOD.replace('"page_title":"B"', '"page_title":{"a":1}'),
        GOOD.replace('"en.example"', "true", 1), GOOD + " xyz", GOOD + GOOD, GOOD + "] x", GOOD.replace("{", '{"x":NaN,', 1),
        GOOD.replace('"2026-03-10T20:00:00Z"', "20260310"), GOOD.replace('"page_id":2', '"page_id":2.5'),
        GOOD.replace("false", '"false"'), GOOD.replace('"user_id":5', '"user_id":"5"'), f"[{GOOD}]", GOOD + "," + GOOD,
    ]
    right = [GOOD, "\n\t " + GOOD + "\n", GOOD.replace("{", '{"x":1,"x":2,', 1), GOOD.replace('"user_id":5', '"user_id":null')]
    found = ingest.flatten_events(topic_rows(spark, wrong + right)).select("offset").collect()
    assert sorted(r[0] for r in found) == list(range(len(wrong), len(wrong) + len(right)))


def test_decoded_fields_need_their_own_type_only(spark):
    cases = ['{"page_id":"n/a","page_title":"B"}', '{"meta":5,"page_id":7}', '\n{"page_title":4}', "[1]", '{"a":1} x']
    rows = ingest.decode_topic_records(topic_rows(spark, cases)).orderBy("offset").collect()
    assert [(r["parsed"], r["page_id"], r["page_title"]) for r in rows] == [
        (True, None, "B"), (True, 7, None), (True, None, None), (False, None, None), (False, None, None),
    ]


def test_json_values_and_line_ends(spark):
    ensure_utc(spark)
    texts = {'{"a":1,"a":2}': True, '{"a":1} x': False, "null": True, "1,2": False, "": False, "'a'": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_value(F.col("t")).alias("ok"))
    assert {r["t"]: bool(r["ok"]) for r in rows.collect()} == texts
    assert spark.range(1).select(frame_lines(F.lit("a\r\r\nb\r\n"))).first()[0] == ["a\r", "b", ""]


def test_lower_offsets_may_arrive_later(spark, scratch):
    records, root = scan_table(spark, folder("sf0.001"), "topic_records"), f"{scratch}/ingest"
    half = records.agg(F.percentile_approx("offset", 0.5)).first()[0]
    assert ingest_job.ingest_topic_batch(records.filter(F.col("offset") > half), root) == 0
    assert ingest_job.ingest_topic_batch(records, root) == 1
    assert ingest_job.ingest_topic_batch(records, root) is None
    facts = ingest_job.read_facts(spark, root)
    assert facts.count() + ingest_job.read_rejects(spark, root).count() == records.count()


def test_batches_and_streams_keep_each_others_rows(spark, scratch):
    records, root = scan_table(spark, folder("sf0.001"), "topic_records"), f"{scratch}/ingest"
    for part in range(3):
        records.filter(F.col("offset") % 3 == part).write.parquet(f"{scratch}/part{part}")
    ingest_job.ingest_topic_batch(spark.read.parquet(f"{scratch}/part0"), root)
    for part in (1, 2):  # the second stream has a new checkpoint over the same tables
        stream = topic.read_topic_stream(spark, f"{scratch}/part{part}")
        topic.stream_ingest_topic(stream, root, f"{scratch}/checkpoint{part}").awaitTermination()
    want = ingest.flatten_events(records)
    assert same_bag(spark_rows(ingest_job.read_facts(spark, root).select(*want.columns)), spark_rows(want))


def test_many_records_of_one_millisecond_keep_their_order(spark):
    rows = topic_rows(spark, [GOOD] * 10000).repartition(7)
    history = read_events(spark, folder("sf0.001"))
    out = ingest.append_events(history, rows)
    assert out.count() == history.count() + 10000
    top = history.agg(F.max("seq")).first()[0]
    numbered = ingest.arrival_seq(ingest.accepted_events(rows), top + 1).orderBy("seq").select("seq", "offset").collect()
    assert [r["offset"] for r in numbered] == list(range(10000)) and numbered[0]["seq"] > top
    assert len({r["seq"] for r in numbered}) == 10000


def test_long_chains_are_one_component(spark):
    links = spark.range(230).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 231 and {r["component"] for r in found} == {0}


@pytest.mark.parametrize(("columns", "plain"), [(["domain", "url"], lookups.domain_pages), (["page_id", "url"], lookups.page_ids)])
def test_stored_sets_take_events_twice(spark, scratch, columns, plain):
    events = read_events(spark, folder("sf0.001"))
    maintenance.upsert_set(events.filter("seq % 2 = 0"), columns, f"{scratch}/set")
    once = spark_rows(maintenance.upsert_set(events, columns, f"{scratch}/set"))
    assert same_bag(spark_rows(maintenance.upsert_set(events, columns, f"{scratch}/set")), once)
    assert same_bag(once, spark_rows(plain(events)))


def test_every_refresh_returns_six_rows_a_report(spark, scratch):
    events = read_events(spark, folder("sf0.001"))
    for as_of in ("2026-03-09 03:30:00", "2026-03-09 05:30:00"):
        rows = refresh.refresh_hourly_reports(events, as_of, f"{scratch}/reports").groupBy("report").count().collect()
        assert {r["report"]: r["count"] for r in rows} == {"a1": 6, "a2": 6, "a3": 6}


def test_forecast_covers_quiet_domains_and_the_whole_history(spark):
    utc = dt.timezone.utc
    rows = [("quiet.example", dt.datetime(2026, 3, 1, 5, tzinfo=utc))] + [
        ("busy.example", dt.datetime(2026, 3, 1 + d, 7, tzinfo=utc)) for d in range(20)
    ]
    found = models.hourly_volume_forecast(spark.createDataFrame(rows, "domain string, date timestamp"))
    values = {(r[0], r[1]): r[2] for r in found.select("domain", F.unix_seconds("hour_start"), "forecast").collect()}
    start = int(dt.datetime(2026, 3, 21, tzinfo=utc).timestamp())
    assert len(values) == 48
    assert values["quiet.example", start + 5 * 3600] == 1 / 20 and values["busy.example", start + 7 * 3600] == 1.0
