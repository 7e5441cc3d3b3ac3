"""Streams equal batch on closed windows, survive restarts and ignore replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pagepulse.operators import ingest, reports
from pagepulse.plans import ingest_job
from pagepulse.schema import A2_SCHEMA, A3_SCHEMA, TOPIC_SCHEMA
from pagepulse.sources import store
from pagepulse.sources.tables import scan_table
from pagepulse.streaming import refresh, topic

from .compare import same_bag, spark_rows
from .conftest import folder

# A made-up event dated far ahead: it moves the watermark past every real window.
FUTURE = (
    '{"meta":{"dt":"2999-01-01T00:00:00Z","domain":"z.example","uri":"https://z.example/wiki/Z"},'
    '"page_id":0,"page_title":"Z","performer":{"user_text":"z","user_is_bot":false}}'
)


def _source(spark, scratch, name="sf0.01", parts=1):
    records = scan_table(spark, folder(name), "topic_records")
    src = os.path.join(scratch, "src")
    if parts == 1:
        records.write.parquet(src + "/records")
    else:
        for i in range(parts):
            records.filter(F.col("offset") % parts == i).write.parquet(f"{src}/part{i}")
    end = spark.createDataFrame([(bytearray(FUTURE.encode()), 0, -1)], "value binary, partition int, offset bigint")
    end.withColumn("timestamp", F.lit("2999-01-01 00:00:00").cast("timestamp")).write.parquet(src + "/zz_end")
    return records, src


def test_hourly_stream_equals_batch(spark, scratch):
    records, src = _source(spark, scratch)
    root = os.path.join(scratch, "out")
    topic.stream_hourly_domains(topic.read_topic_stream(spark, src + "/*"), root, root + "/ck").awaitTermination()
    got = spark_rows(topic.hourly_rows(spark, root))
    flat = ingest.flatten_events(records)
    want = spark_rows(
        flat.groupBy(F.date_trunc("hour", "date").alias("time_start"), "domain")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("time_start", (F.col("time_start") + F.expr("INTERVAL 1 HOUR")).alias("time_end"), "domain", "count")
    )
    assert same_bag(got, want)


def test_bot_and_top_user_streams_equal_batch(spark, scratch):
    records, src = _source(spark, scratch)
    root = os.path.join(scratch, "out")
    topic.stream_bot_domains(topic.read_topic_stream(spark, src + "/*"), root, root + "/ck2").awaitTermination()
    refresh.stream_refresh_reports(topic.read_topic_stream(spark, src + "/*"), root + "/all", root + "/ck3").awaitTermination()
    events = ingest.arrival_seq(ingest.accepted_events(records))
    bots = reports.sliding_bot_snapshots(events).filter(F.size("statistics") > 0)
    assert same_bag(spark_rows(store.read_snapshots(spark, root + "/a2", A2_SCHEMA)), spark_rows(bots))
    tops = reports.sliding_top_user_snapshots(events)
    assert same_bag(spark_rows(store.read_snapshots(spark, root + "/all/a3", A3_SCHEMA)), spark_rows(tops))
    hours = {r["time_start"]: r["statistics"] for r in reports.pack_domain_map(events).collect()}
    lists = {r["time_end"]: r["statistics"] for r in bots.collect()}
    published = refresh.published_reports(spark, root + "/all").collect()
    assert len(published) == tops.count()
    for r in published:
        assert r["domain_counts"] == hours.get(r["time_end"] - dt.timedelta(hours=1), {})
        assert r["bot_counts"] == lists.get(r["time_end"], [])


def test_late_events_are_recorded_and_reach_no_report(spark, scratch):
    # Events made up for the test: hour and minute, one batch each row of the list.
    batches = [["10:05", "11:30"], ["10:50", "13:20"], ["10:59", "11:59", "13:00"], ["18:00"], ["12:01", "23:00"]]
    at = dt.datetime(2026, 3, 10)
    stored, latest, late, want = [], None, [], {}
    for number, times in enumerate(batches):
        rows, seen = [], latest
        for i, text in enumerate(times):
            hour, minute = map(int, text.split(":"))
            when = at + dt.timedelta(hours=hour, minutes=minute)
            payload = FUTURE.replace("2999-01-01T00:00:00Z", when.strftime("%Y-%m-%dT%H:%M:%SZ")).replace('"Z"', f'"{text}"')
            rows.append((bytearray(payload.encode()), number, i, at))
            if seen and when.replace(minute=0) + dt.timedelta(hours=1) <= seen - dt.timedelta(hours=1):
                late.append(text)
            else:
                stored.append((when, text))
            latest = max(latest or when, when)
        frame = spark.createDataFrame(rows, "value binary, partition int, offset bigint, timestamp timestamp")
        frame.coalesce(1).write.parquet(f"{scratch}/src/{number}")
        os.utime(next(e.path for e in os.scandir(f"{scratch}/src/{number}") if e.name.endswith(".parquet")), (number + 1, number + 1))

    def follow(**options):
        source = topic.read_topic_stream(spark, f"{scratch}/src/*", maxFilesPerTrigger=1)
        return refresh.stream_refresh_reports(source, f"{scratch}/out", f"{scratch}/ck", **options)

    first = follow(trigger_once=False)
    while not first.recentProgress:
        first.awaitTermination(0.2)
    first.stop()
    follow().awaitTermination()
    assert late and sorted(r["page_title"] for r in refresh.late_events(spark, f"{scratch}/out").collect()) == sorted(late)
    for end in range(11, 23):
        end = at + dt.timedelta(hours=end)
        titles = [t for when, t in stored if end - dt.timedelta(hours=6) <= when < end]
        if titles:
            want[end] = sorted(titles)
    found = refresh.published_reports(spark, f"{scratch}/out").collect()
    assert {r["time_end"]: sorted(r["top_users"][0]["titles"]) for r in found} == want


def test_closed_windows_leave_the_state(spark, scratch):
    _, src = _source(spark, scratch, "sf0.001")
    root = os.path.join(scratch, "out")
    stream = topic.read_topic_stream(spark, src + "/*")
    topic.stream_hourly_domains(stream, root, root + "/ck").awaitTermination()
    assert topic.hourly_rows(spark, root).count() > 0
    state = spark.read.format("statestore").load(root + "/ck").select("key.window.start").collect()
    assert [r["start"].year for r in state] == [2999]


def test_ingest_stream_restarts_without_loss_or_repeats(spark, scratch):
    records, src = _source(spark, scratch, parts=3)
    root = os.path.join(scratch, "out")
    stream = topic.read_topic_stream(spark, src + "/*", maxFilesPerTrigger=1)
    q = topic.stream_ingest_topic(stream, root, root + "/ck", trigger_once=False)
    q.processAllAvailable()
    q.stop()
    q = topic.stream_ingest_topic(topic.read_topic_stream(spark, src + "/*", maxFilesPerTrigger=1), root, root + "/ck")
    q.awaitTermination()
    facts = ingest_job.read_facts(spark, root).filter(F.col("domain") != "z.example")
    want = ingest.flatten_events(records)
    cols = want.columns
    assert same_bag(spark_rows(facts.select(*cols)), spark_rows(want))
    totals = topic.ingest_totals(spark, root).first()
    assert totals.records == records.count() + 1
    assert totals.accepted + totals.rejected == totals.records


def test_the_ingest_stream_keeps_payloads_of_rejects_only(spark, scratch, monkeypatch):
    # Records made up for the test: accepted, delivered twice, broken, blank and null.
    values = [FUTURE, FUTURE, '{"meta":', " ", None]
    rows = [(v and bytearray(v.encode()), None if i == 4 else 0, i, None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(scratch + "/src/records")
    root, kept, write = scratch + "/out", [], ingest_job.write_ingest_batch

    def look(batch, *args, **more):
        kept.extend(batch.collect())
        return write(batch, *args, **more)

    monkeypatch.setattr(ingest_job, "write_ingest_batch", look)
    topic.stream_ingest_topic(topic.read_topic_stream(spark, scratch + "/src/*"), root, root + "/ck").awaitTermination()
    assert "value" not in kept[0] and {r["offset"]: r["text"] for r in kept} == {0: None, 1: None, 2: '{"meta":', 3: " ", 4: None}
    rejects = {(r["partition"], r["offset"], r["value"], r["reason"]) for r in ingest_job.read_rejects(spark, root).collect()}
    assert rejects == {(0, 2, '{"meta":', "malformed_json"), (0, 3, " ", "empty_value"), (None, 4, None, "null_value")}
    assert topic.ingest_totals(spark, root).first() == (5, 2, 3)
    assert topic.domain_url_pages(spark, root).collect() == [("z.example", "https://z.example/wiki/Z", 0)]


def test_batch_ingest_rerun_changes_nothing(spark, scratch):
    records = scan_table(spark, folder("odd"), "topic_records")
    root = os.path.join(scratch, "ingest")
    first = ingest_job.ingest_topic_batch(records, root)
    assert first == 0
    assert ingest_job.ingest_topic_batch(records, root) is None
    facts = ingest_job.read_facts(spark, root)
    rejects = ingest_job.read_rejects(spark, root)
    assert facts.count() + rejects.count() == records.count()
    want = ingest.flatten_events(records)
    assert same_bag(spark_rows(facts.select(*want.columns)), spark_rows(want))
    lookups_ = ingest_job.read_user_pages(spark, root)
    assert lookups_.count() == want.select("user_id", "date", "url").distinct().count()
