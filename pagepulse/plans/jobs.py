"""Runnable jobs: each reads the tables in ``folder`` and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the Parquet tables
(``page_creates.parquet``, ``topic_records.parquet``, ...).  Jobs with a
parameter use a documented default that callers can override.  Jobs that
store tables write them to a fresh folder under the session's shared root and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import aggregates, analytics, community, graph, ingest, lookups, models, reports
from pagepulse.plans import export, ingest_job, maintenance, refresh
from pagepulse.plans import requests as requests_plan
from pagepulse.schema import FLAT_FIELDS
from pagepulse.session import new_work_dir, stored
from pagepulse.sources import feed, sinks
from pagepulse.sources.tables import read_events, read_user_pages, scan_table


# Default parameters of the parameterised jobs.
DEFAULT_AS_OF = "2026-03-09 03:30:00"
DEFAULT_HOUR = "2026-03-09 02:00:00"
DEFAULT_RANGE = ("2026-03-09 20:00:00", "2026-03-10 10:00:00")
DEFAULT_DOMAIN = "www.datahub.example"
DEFAULT_USER_ID = 90000017
DEFAULT_LOOKUP_USER_ID = 0
DEFAULT_PAGE_ID = 42


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "topic_records")


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "feed_frames")


# ---------------------------------------------------------------- events


def run_conform_events(spark, folder):
    return ingest.conform_events(read_events(spark, folder))


def run_bot_events(spark, folder):
    return aggregates.bot_events(read_events(spark, folder))


def run_count_rows(spark, folder):
    return aggregates.count_rows(read_events(spark, folder))


def run_count_by_domain(spark, folder):
    return aggregates.count_by_domain(read_events(spark, folder))


def run_bot_count_by_domain(spark, folder):
    return aggregates.bot_count_by_domain(read_events(spark, folder))


def run_count_by_user(spark, folder):
    return aggregates.count_by_user(read_events(spark, folder))


def run_top_users(spark, folder):
    return aggregates.top_users(read_events(spark, folder))


def run_top_user_events(spark, folder):
    return aggregates.top_user_events(read_events(spark, folder))


def run_user_page_summary(spark, folder):
    return aggregates.user_page_summary(read_events(spark, folder))


def run_event_hour(spark, folder):
    return reports.event_hour(read_events(spark, folder))


def run_hour_slice(spark, folder, hour=DEFAULT_HOUR):
    return reports.hour_slice(read_events(spark, folder), hour)


def run_retain_recent(spark, folder, as_of=DEFAULT_AS_OF):
    return reports.retain_recent(read_events(spark, folder), as_of)


# ---------------------------------------------------------------- lookups


def run_upsert_domain_pages(spark, folder):
    return maintenance.upsert_set(read_events(spark, folder), ["domain", "url"], new_work_dir(spark, "domain-pages"))


def run_upsert_page_ids(spark, folder):
    return maintenance.upsert_set(read_events(spark, folder), ["page_id", "url"], new_work_dir(spark, "page-ids"))


def run_distinct_page_ids(spark, folder):
    return lookups.distinct_page_ids(read_events(spark, folder))


def run_created_domains(spark, folder):
    return lookups.created_domains(read_events(spark, folder))


def run_user_created_pages(spark, folder, user_id=DEFAULT_USER_ID):
    return lookups.user_created_pages(read_events(spark, folder), user_id)


def run_key_lookup(spark, folder, user_id=DEFAULT_LOOKUP_USER_ID):
    return lookups.key_lookup(read_events(spark, folder), user_id)


def run_created_articles(spark, folder, domain=DEFAULT_DOMAIN):
    return lookups.created_articles(read_events(spark, folder), domain)


def run_pageid(spark, folder, page_id=DEFAULT_PAGE_ID):
    return lookups.pageid(read_events(spark, folder), page_id)


def run_time_range(spark, folder, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]):
    return lookups.time_range(read_events(spark, folder), start, end)


def run_all_created_pages(spark, folder, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]):
    return lookups.all_created_pages(read_events(spark, folder), start, end)


def run_all_created_pages_total(spark, folder, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]):
    return lookups.all_created_pages_total(read_events(spark, folder), start, end)


def run_scan_user_pages(spark, folder):
    return read_user_pages(spark, folder)


# ---------------------------------------------------------------- reports


def run_pack_domain_map(spark, folder):
    return reports.pack_domain_map(read_events(spark, folder))


def run_pack_bot_stats(spark, folder):
    return reports.pack_bot_stats(read_events(spark, folder))


def run_pack_top_users(spark, folder):
    return reports.pack_top_users(read_events(spark, folder))


def run_a1(spark, folder, as_of=DEFAULT_AS_OF):
    return reports.a1(read_events(spark, folder), as_of)


def run_a2(spark, folder, as_of=DEFAULT_AS_OF):
    return reports.a2(read_events(spark, folder), as_of)


def run_a3(spark, folder, as_of=DEFAULT_AS_OF):
    return reports.a3(read_events(spark, folder), as_of)


def run_report_bounds(spark, folder):
    return reports.report_bounds(scan_table(spark, folder, "query_requests"))


# ---------------------------------------------------------------- raw ingest


def run_read_feed_frames(spark, folder):
    return feed.read_feed_frames(_frames(spark, folder))


def run_decode_topic_records(spark, folder):
    return ingest.decode_topic_records(_topic(spark, folder))


def run_reject_malformed_payloads(spark, folder):
    return ingest.reject_malformed_payloads(_topic(spark, folder))


def run_flatten_events(spark, folder):
    return ingest.flatten_events(_topic(spark, folder))


def run_parse_event_time(spark, folder):
    return ingest.parse_record_times(_topic(spark, folder))


def run_append_events(spark, folder):
    return ingest.append_events(read_events(spark, folder), _topic(spark, folder))


def run_compact_user_pages_view(spark, folder):
    return lookups.compact_user_pages(read_user_pages(spark, folder))


# ---------------------------------------------------------------- analytics


def run_domain_daily_trend(spark, folder):
    return analytics.domain_daily_trend(read_events(spark, folder))


def run_bot_share_by_domain(spark, folder):
    return analytics.bot_share_by_domain(read_events(spark, folder))


def run_user_rename_history(spark, folder):
    return analytics.user_rename_history(read_events(spark, folder), read_user_pages(spark, folder))


def run_event_lateness_profile(spark, folder):
    return analytics.event_lateness_profile(ingest.accepted_events(_topic(spark, folder)))


def run_feed_outages(spark, folder):
    records = _topic(spark, folder)
    return analytics.feed_outages(records, ingest.accepted_events(records))


def run_weekly_active_creators(spark, folder):
    return community.weekly_active_creators(read_events(spark, folder))


def run_cross_wiki_bursts(spark, folder):
    return community.cross_wiki_bursts(read_events(spark, folder))


def run_title_collisions(spark, folder):
    return community.title_collisions(read_events(spark, folder))


def run_missing_page_suggestions(spark, folder):
    return community.missing_page_suggestions(read_events(spark, folder))


def run_redelivery_audit(spark, folder):
    return analytics.redelivery_audit(read_events(spark, folder))


def run_recreated_urls(spark, folder):
    return analytics.recreated_urls(read_events(spark, folder))


def run_shared_page_ids(spark, folder):
    return analytics.shared_page_ids(read_events(spark, folder))


def run_user_creation_sessions(spark, folder):
    return analytics.user_creation_sessions(read_events(spark, folder))


def run_creator_retention(spark, folder):
    return analytics.creator_retention(read_events(spark, folder), read_user_pages(spark, folder))


def run_creation_spikes(spark, folder):
    return analytics.creation_spikes(read_events(spark, folder))


def run_approx_distinct_urls_by_domain(spark, folder):
    return analytics.approx_distinct_urls_by_domain(read_events(spark, folder))


def run_approx_distinct_creators_by_hour(spark, folder):
    return analytics.approx_distinct_creators_by_hour(read_events(spark, folder))


def run_approx_top_users(spark, folder):
    return analytics.approx_top_users(read_events(spark, folder))


def run_cross_domain_title_components(spark, folder):
    return graph.cross_domain_title_components(read_events(spark, folder))


def run_bot_account_classifier(spark, folder):
    return models.bot_account_classifier(read_events(spark, folder))


def run_hourly_volume_forecast(spark, folder):
    return models.hourly_volume_forecast(read_events(spark, folder))


# ---------------------------------------------------------------- stored jobs


def run_ingest_topic_batch(spark, folder):
    root = new_work_dir(spark, "ingest")
    ingest_job.ingest_topic_batch(_topic(spark, folder), root)
    facts = ingest_job.read_facts(spark, root)
    return facts.select("partition", "offset", *FLAT_FIELDS)


def run_recover_rejected_events(spark, folder):
    root = new_work_dir(spark, "ingest")
    ingest_job.ingest_topic_batch(_topic(spark, folder), root)
    ingest_job.recover_rejected_events(spark, root)
    recovered = ingest_job.read_facts(spark, root).filter(F.col("writer") == ingest_job.RECOVERY_WRITER)
    return recovered.select("partition", "offset", *FLAT_FIELDS)


def run_compact_event_history(spark, folder):
    return maintenance.compact_event_history(read_events(spark, folder), new_work_dir(spark, "history"))


def run_compact_user_pages(spark, folder):
    root = new_work_dir(spark, "user-pages")
    return maintenance.compact_user_pages(read_user_pages(spark, folder), root)


def run_upsert_user_pages(spark, folder):
    root = new_work_dir(spark, "user-pages")
    columns = ("user_id", "user_text", "url", "date", "seq")
    rows = read_user_pages(spark, folder).select(*columns).unionByName(read_events(spark, folder).select(*columns))
    return maintenance.upsert_user_pages(rows, root)


def run_refresh_hourly_reports(spark, folder, as_of=DEFAULT_AS_OF):
    root = new_work_dir(spark, "reports")
    return refresh.refresh_hourly_reports(read_events(spark, folder), as_of, root)


def run_restate_late_hours(spark, folder):
    root = new_work_dir(spark, "reports")
    accepted = stored(ingest.accepted_events(_topic(spark, folder)), "accepted")
    refresh.publish_hourly_reports(accepted, root)
    return refresh.restate_late_hours(accepted, root)


def run_upsert_snapshots(spark, folder):
    root = new_work_dir(spark, "reports")
    times = scan_table(spark, folder, "query_requests").select(F.col("received_at").alias("as_of"))
    return refresh.upsert_snapshots(read_events(spark, folder), times, root)


def run_recent_snapshots(spark, folder, as_of=DEFAULT_AS_OF):
    root = new_work_dir(spark, "reports")
    return refresh.recent_snapshots(read_events(spark, folder), as_of, root)


def run_backfill_bot_snapshots(spark, folder):
    root = new_work_dir(spark, "reports")
    return refresh.backfill_bot_snapshots(read_events(spark, folder), root)


def run_backfill_top_user_snapshots(spark, folder):
    root = new_work_dir(spark, "reports")
    return refresh.backfill_top_user_snapshots(read_events(spark, folder), root)


def run_answer_requests(spark, folder):
    answers = requests_plan.answer_requests(scan_table(spark, folder, "query_requests"), read_events(spark, folder))
    sinks.write_json(answers, new_work_dir(spark, "answers-json"), **sinks.FAST_GZIP)
    return answers


def run_export_json(spark, folder):
    out = new_work_dir(spark, "export")
    return export.export_json(read_events(spark, folder), out)


def run_republish_history(spark, folder):
    out = new_work_dir(spark, "republish")
    return export.republish_history(read_events(spark, folder), out)


def run_capture_feed_to_topic(spark, folder):
    out = new_work_dir(spark, "capture")
    return export.capture_feed_to_topic(_frames(spark, folder), out)
