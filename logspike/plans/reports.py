"""Queries that build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from logspike.functions import clock
from logspike.jobs.chain import run_pipeline
from logspike.jobs.loading import load_companies
from logspike.operators.alert_history import distinct_alerts
from logspike.operators.companies import clean_companies
from logspike.operators.report import (
    build_chart_series,
    get_top_alerts,
    get_top_alerts_per_window,
)
from logspike.schemas import ALERTS, COMPANIES
from logspike.sources.tables import Tables
from logspike.sources.versions import VersionedTable
from logspike.streaming.alert_store import (
    daily_leaders_job,
    open_alert_store,
    open_daily_leaders,
)
from logspike.streaming.replay import Replay
from logspike.streaming.report import StreamingReport
from logspike.workspace import new_scratch_path


def latest_alert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 largest alerts in the latest time-of-day slot, with ticker and name."""
    tables = Tables(spark, folder)
    return get_top_alerts(tables.alerts, tables.companies, by="clock")


def newest_alert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 largest alerts in the most recent window, with ticker and name."""
    tables = Tables(spark, folder)
    return get_top_alerts(tables.alerts, tables.companies, by="timestamp")


def report_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chart series comparing each report row's live count with its baseline."""
    return build_chart_series(latest_alert_report(spark, folder))


def live_latest_report(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Maintain the report for the latest time-of-day slot from the alert stream."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "report")
    live_report = StreamingReport(spark, store, lambda: tables.companies)
    live_report.job(tables.stream("alert_history")).drain(f"{store}/checkpoint")
    return live_report.report.read()


def live_report_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot a running job's chart after each month of alerts as the ticker list changes.

    The list is empty for the first month, raw for the second, and cleaned from then on.
    """
    tables = Tables(spark, folder)
    store = new_scratch_path(spark, "chart")
    month = trunc(clock.utc_date("stream_start"), "month")
    replay = Replay.of_rows(tables.alerts, month, f"{store}/alerts")
    tickers = VersionedTable(spark, f"{store}/tickers", COMPANIES)
    ticker_updates = [tables.companies, clean_companies(tables.companies)]
    live_report = StreamingReport(spark, store, tickers.read)

    def snapshot_chart(month_start: str | None) -> DataFrame:
        label = lit(month_start).cast("date").alias("month_start")
        return live_report.chart.read().select(label, "*")

    charts = snapshot_chart(None)
    with live_report.job(replay.stream(ALERTS)).stepping(
        f"{store}/checkpoint"
    ) as process_available:
        for [partition_name] in replay.deliveries():
            process_available()
            charts = charts.union(snapshot_chart(partition_name.partition("=")[2]))
            if ticker_updates:
                tickers.publish(ticker_updates.pop(0))
    return charts


def logs_to_report(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Run the pipeline from raw logs to report: build the baseline, raise alerts and rank them."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "chain")
    return run_pipeline(
        tables.archive, tables.stream("log_topic"), tables.companies, store
    )


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 alerts in each historical window, deduplicated by company."""
    tables = Tables(spark, folder)
    return get_top_alerts_per_window(distinct_alerts(tables.alerts), tables.companies)


def live_daily_leaders(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Maintain each day's top 50 companies by alert count from the alert stream."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "leaders")
    alerts = open_alert_store(spark, f"{store}/alerts")
    leaders = open_daily_leaders(spark, f"{store}/leaders")
    job = daily_leaders_job(
        tables.stream("alert_history"), tables.companies, alerts, leaders
    )
    job.drain(f"{store}/checkpoint")
    return leaders.read()


def company_load(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Load the ticker list into a cleaned, deduplicated table."""
    store = store or new_scratch_path(spark, "companies")
    return load_companies(Tables(spark, folder).companies, store).clean
