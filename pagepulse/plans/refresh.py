"""Report refreshes and snapshot stores.

A refresh computes the ``a1``, ``a2`` and ``a3`` snapshots for one time and
stores each in its snapshot table; a stored snapshot with the same window
start is replaced and the others are kept, so rerunning a refresh leaves the
tables unchanged.  Backfills rebuild every window of the history at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.time import hours_before
from pagepulse.operators import reports
from pagepulse.schema import A1_SCHEMA, A2_SCHEMA, A3_SCHEMA
from pagepulse.session import stored
from pagepulse.sources import store
from pagepulse.sources.sinks import JSON_OPTIONS

REPORT_SCHEMAS = {"a1": A1_SCHEMA, "a2": A2_SCHEMA, "a3": A3_SCHEMA}


def report_rows(events: DataFrame, as_of) -> dict[str, DataFrame]:
    """The three refresh snapshots for ``as_of``, six rows each."""
    return {
        "a1": reports.a1(events, as_of),
        "a2": reports.a2(events, as_of),
        "a3": reports.a3(events, as_of),
    }


def store_refresh(events: DataFrame, as_of, root: str) -> None:
    """Compute and store the three snapshots of one refresh under ``root``."""
    for name, rows in report_rows(events, as_of).items():
        store.write_snapshots(rows, f"{root}/{name}")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return store.read_snapshots(spark, f"{root}/{name}", REPORT_SCHEMAS[name])


def as_json_rows(name: str, rows: DataFrame) -> DataFrame:
    """Snapshot rows with ``statistics`` as JSON text and the report's name."""
    return rows.select(
        F.lit(name).alias("report"),
        "time_start",
        "time_end",
        F.to_json("statistics", JSON_OPTIONS).alias("statistics"),
    )


def refresh_hourly_reports(events: DataFrame, as_of, root: str) -> DataFrame:
    """Store one refresh and return its rows, read back from the tables."""
    store_refresh(events, as_of, root)
    spark = events.sparkSession
    parts = []
    for name in REPORT_SCHEMAS:
        snapshots = read_report(spark, root, name).filter(
            F.col("time_end").between(hours_before(as_of, reports.REFRESH_SPAN), hours_before(as_of, 1))
        )
        parts.append(as_json_rows(name, snapshots))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def upsert_snapshots(events: DataFrame, refresh_times: DataFrame, root: str) -> DataFrame:
    """Merge the ``a1`` rows of many refreshes into one stored table.

    Each window start keeps the row of the refresh with the greatest time.
    The table is partitioned by window start and written with dynamic
    partition overwrite.
    """
    merged = reports.merged_domain_snapshots(events, refresh_times)
    path = f"{root}/a1"
    store.write_snapshots(merged.select("time_start", "time_end", "statistics"), path)
    return store.read_snapshots(events.sparkSession, path, A1_SCHEMA)


def recent_snapshots(events: DataFrame, as_of, root: str) -> DataFrame:
    """Store ``a1`` for every hour of the history, then read back six for ``as_of``."""
    path = f"{root}/a1"
    store.write_snapshots(reports.hourly_domain_store(events), path)
    return reports.recent_snapshots(store.read_snapshots(events.sparkSession, path, A1_SCHEMA), as_of)


def backfill_bot_snapshots(events: DataFrame, root: str) -> DataFrame:
    """Rebuild and store six-hour bot snapshots for every window of the history."""
    path = f"{root}/a2"
    store.write_snapshots(reports.sliding_bot_snapshots(events), path)
    return store.read_snapshots(events.sparkSession, path, A2_SCHEMA)


def backfill_top_user_snapshots(events: DataFrame, root: str) -> DataFrame:
    """Rebuild and store six-hour top-user snapshots for every window."""
    path = f"{root}/a3"
    store.write_snapshots(reports.sliding_top_user_snapshots(events), path)
    return store.read_snapshots(events.sparkSession, path, A3_SCHEMA)


def publish_hourly_reports(accepted: DataFrame, root: str) -> None:
    """Store each hour's domain counts as they stood an hour after it ended."""
    store.write_snapshots(reports.pack_counts(reports.hourly_report_growth(accepted), "published"), f"{root}/a1")


def restate_late_hours(accepted: DataFrame, root: str) -> DataFrame:
    """Replace the stored hourly reports that late events changed; return what each was short.

    Reports of hours without late events are not touched.
    """
    growth = stored(reports.hourly_report_growth(accepted), "growth")
    late = growth.filter(F.col("final") > F.col("published"))
    changed = growth.join(late.select("time_start").distinct(), "time_start", "left_semi")
    store.write_snapshots(reports.pack_counts(changed, "final"), f"{root}/a1")
    return late
