"""Pieces of tables: what a commit names changes, all else stays, and failures leave no trace."""

import os
import threading
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pagepulse.plans import ingest_job, maintenance
from pagepulse.sources import manifest, store
from pagepulse.sources.tables import read_events, scan_table

from .compare import same_bag, spark_rows
from .conftest import folder


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch):
    rows = spark.range(500).select(F.concat(F.lit("d"), F.col("id") % 7).alias("domain"), F.col("id").cast("string").alias("url"))
    maintenance.upsert_set(rows, ["domain", "url"], f"{scratch}/set")
    before, version = files(f"{scratch}/set"), manifest.read_version(spark, f"{scratch}/set")
    found = maintenance.upsert_set(spark.createDataFrame([("new", "1")], rows.schema), ["domain", "url"], f"{scratch}/set")
    assert found.count() == 501 and before.items() <= files(f"{scratch}/set").items()
    after = manifest.read_version(spark, f"{scratch}/set")
    assert after.number == version.number + 1
    assert len([b for b in after.pieces if after.pieces[b] != version.pieces.get(b)]) == 1


def test_the_first_merge_computes_its_rows_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def url(number):
        computed.add(1)
        return None if number == 0 else str(number // 2)

    rows = spark.range(100).select(F.lit("d").alias("domain"), url("id").alias("url"))
    manifest.merge_buckets(rows, f"{scratch}/set", ["domain", "url"], lambda merged, keys: merged.dropDuplicates(keys))
    assert computed.value == 100
    want = [("d", None)] + [("d", str(n)) for n in range(50)]
    assert same_bag(spark_rows(manifest.read_buckets(spark, f"{scratch}/set", rows.schema)), want)


def test_null_keys_copies_and_empty_input_merge(spark, scratch):
    pages = "user_id bigint, user_text string, url string, date timestamp, seq bigint"
    day = datetime(2026, 3, 10, 20)
    rows = [(1, "a", "u", day, 1), (1, "b", "u", day, 2), (1, "b", "u", day, 2), (None, None, None, None, None), (None, "c", None, None, 3), (2, None, "u", None, 4)]
    want = [(1, "b", "u", day, 2), (None, "c", None, None, 3), (2, None, "u", None, 4)]
    for part in ([], rows, rows[:1], []):
        found = maintenance.upsert_user_pages(spark.createDataFrame(part, pages), f"{scratch}/pages")
        assert same_bag(spark_rows(found), want if part or found.count() else [])
    assert found.count() == 3


def test_new_days_leave_the_user_pages_of_old_days(spark, scratch):
    events = read_events(spark, folder("sf0.001"))
    last = events.agg(F.max(F.to_date("date"))).first()[0]
    maintenance.upsert_user_pages(events.filter(F.to_date("date") < F.lit(last)), f"{scratch}/pages")
    before = manifest.read_version(spark, f"{scratch}/pages").pieces
    twice = maintenance.upsert_user_pages(events.filter(F.to_date("date") == F.lit(last)), f"{scratch}/pages")
    after = manifest.read_version(spark, f"{scratch}/pages").pieces
    assert all(after[b] == before[b] for b in before) and {b[:8] for b in after.keys() - before.keys()} == {last.strftime("%Y%m%d")}
    assert same_bag(spark_rows(twice), spark_rows(maintenance.upsert_user_pages(events, f"{scratch}/once")))


def test_a_failed_merge_leaves_the_old_rows(spark, scratch):
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "domain string, url string")
    maintenance.upsert_set(rows, ["domain", "url"], f"{scratch}/set")

    def broken(merged, keys):
        return merged.dropDuplicates(keys).withColumn("url", F.raise_error(F.lit("broken for the test")).cast("string"))

    with pytest.raises(Exception, match="broken for the test"):
        manifest.merge_buckets(rows, f"{scratch}/set", ["domain", "url"], broken)
    assert same_bag(spark_rows(manifest.read_buckets(spark, f"{scratch}/set", rows.schema)), spark_rows(rows))


def test_commits_are_numbered_without_loss(spark, scratch):
    def add(writer):
        for i in range(6):
            assert manifest.commit(spark, scratch, {f"{writer}-{i}": "x"})

    threads = [threading.Thread(target=add, args=(w,)) for w in "abcd"]
    first = manifest.read_version(spark, scratch)
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    found = manifest.read_version(spark, scratch)
    assert found.number == 23 and len(found.pieces) == 24
    assert not manifest.commit(spark, scratch, {"late": "x"}, after=first)


def test_a_corrected_archive_loses_its_old_rejects(spark, scratch):
    # Two captures made up for the test: the first has a payload without a time.
    good = '{"meta":{"dt":"2026-03-10T20:00:00Z","domain":"a","uri":"u"},"page_id":1,"page_title":"t","performer":{"user_text":"x","user_is_bot":false}}'
    for payload, rejects in ((good.replace('"dt":"2026-03-10T20:00:00Z",', ""), 1), (good, 0)):
        os.makedirs(f"{scratch}/captures", exist_ok=True)
        with open(f"{scratch}/captures/feed.txt", "w") as out:
            out.write(f"event: message\ndata: {payload}\n\n")
        ingest_job.import_feed_archive(spark, f"{scratch}/captures", f"{scratch}/tables")
        assert ingest_job.read_rejects(spark, f"{scratch}/tables").count() == rejects
        assert ingest_job.read_facts(spark, f"{scratch}/tables").count() == 1 - rejects


def test_a_batch_shows_only_when_all_its_tables_are_written(spark, scratch):
    rows = spark.range(3).toDF("n")
    broken = rows.select(F.raise_error(F.lit("broken for the test")).cast("long").alias("n"))
    with pytest.raises(Exception, match="broken for the test"):
        store.write_batch({"first": rows, "second": broken}, scratch, 0)
    assert store.read_batches(spark, scratch, "first", rows.schema).count() == 0 and store.list_batches(spark, scratch) == []
    store.write_batch({"first": rows.limit(1), "second": rows}, scratch, 0)
    assert store.read_batches(spark, scratch, "first", rows.schema).count() == 1


def test_two_jobs_at_once_store_every_record_once(spark, scratch):
    records = scan_table(spark, folder("sf0.001"), "topic_records")
    done = []
    jobs = [threading.Thread(target=lambda: done.append(ingest_job.ingest_topic_batch(records, f"{scratch}/t"))) for _ in range(2)]
    for job in jobs:
        job.start()
    for job in jobs:
        job.join()
    assert sorted(done, key=str) == [0, None]
    stored = ingest_job.read_facts(spark, f"{scratch}/t").count() + ingest_job.read_rejects(spark, f"{scratch}/t").count()
    assert stored == records.count()
