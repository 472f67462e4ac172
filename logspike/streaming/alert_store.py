"""Incrementally maintain tables from an alert stream that may contain duplicates and updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logspike.operators.alert_history import deduplicate_alerts
from logspike.operators.report import REPORT_ROWS, rank_daily_top_companies
from logspike.schemas import ALERTS, BIGINT, DATE, INT, STRING, schema
from logspike.sources.alert_tables import with_alert_date
from logspike.sources.daily import collect_distinct_dates
from logspike.sources.versions import VersionedDailyTable
from logspike.streaming.runner import StreamJob, foreach_batch_job

_DAILY_LEADERS_SCHEMA = schema(
    alert_date=DATE,
    position=INT,
    cik=BIGINT,
    ticker=STRING,
    alerts=BIGINT,
    peak_count=BIGINT,
)


def open_alert_store(spark: SparkSession, path: str) -> VersionedDailyTable:
    """Open the deduplicated alert table, which has one row per window and company."""
    return VersionedDailyTable(
        spark, path, schema(*ALERTS, alert_date=DATE), "alert_date"
    )


def open_daily_leaders(spark: SparkSession, path: str) -> VersionedDailyTable:
    """Open the table of each day's top companies by alert count."""
    return VersionedDailyTable(spark, path, _DAILY_LEADERS_SCHEMA, "alert_date")


def merge_alerts(store: VersionedDailyTable, alerts: DataFrame) -> list[date]:
    """Upsert ``alerts`` into ``store`` and return the affected partition dates.

    The highest-ranked row per key is kept, so the merge is idempotent and order-independent.
    """
    days = collect_distinct_dates(with_alert_date(alerts), "alert_date")
    if days:
        combined_alerts = store.read(days).select(ALERTS.names).unionByName(alerts)
        store.replace_days(with_alert_date(deduplicate_alerts(combined_alerts)))
    return days


def upsert_job(alerts: DataFrame, store: VersionedDailyTable) -> StreamJob:
    """Build a job that upserts each micro-batch of ``alerts`` into ``store``."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        merge_alerts(store, batch)

    return foreach_batch_job(alerts, upsert_batch)


def daily_leaders_job(
    alerts: DataFrame,
    companies: DataFrame,
    store: VersionedDailyTable,
    leaders: VersionedDailyTable,
    rows: int = REPORT_ROWS,
) -> StreamJob:
    """Build a job that upserts each micro-batch and recomputes rankings for the affected days."""

    def refresh_rankings(batch: DataFrame, _: int) -> None:
        if days := merge_alerts(store, batch):
            leaders.replace_days(
                rank_daily_top_companies(store.read(days), companies, rows), clear=days
            )

    return foreach_batch_job(alerts, refresh_rankings)
