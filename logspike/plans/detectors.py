"""Evaluate the topic's windows in batch using the standard alert rule and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logspike.jobs.alerts import backfill_alerts
from logspike.operators import detectors, explain
from logspike.operators.alerts import classify_windows
from logspike.operators.baseline import learn_baseline
from logspike.operators.counts import count_company_windows
from logspike.operators.parsing import parse_valid_requests
from logspike.sources.alert_tables import ParquetAlerts
from logspike.sources.tables import Tables
from logspike.workspace import new_scratch_path

SWEEP_WINDOW_SECONDS = (60, 300, 900, 3600)
SWEEP_FACTORS = (2, 4, 8, 16)


def alert_backfill(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Recompute and store the topic's alerts from raw logs, for example after an outage."""
    tables = Tables(spark, folder)
    alerts = ParquetAlerts(
        spark, f"{store or new_scratch_path(spark, 'backfill')}/alerts"
    )
    backfill_alerts(
        tables.topic, learn_baseline(count_company_windows(tables.archive)), alerts
    )
    return alerts.read()


def alert_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all live windows with thresholds, including near misses and those without history."""
    tables = Tables(spark, folder)
    return classify_windows(count_company_windows(tables.topic), tables.baseline)


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest alerts on the archive, evaluating each day against the previous 14 days."""
    return detectors.backtest(count_company_windows(Tables(spark, folder).archive))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts raised by each combination of window length and threshold factor."""
    tables = Tables(spark, folder)
    min_window = min(SWEEP_WINDOW_SECONDS)
    live = count_company_windows(tables.topic, min_window)
    history = count_company_windows(tables.archive, min_window)
    num_rows = tables.topic.count() + tables.archive.count()
    return detectors.sweep_thresholds(
        live, history, SWEEP_WINDOW_SECONDS, SWEEP_FACTORS, rows=num_rows
    )


def weekday_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes using separate baselines for weekdays and weekends."""
    return detectors.day_type_alerts(
        *_get_live_and_historical_counts(Tables(spark, folder))
    )


def zscore_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes by z-score, so busy companies can alert without their traffic quadrupling."""
    return detectors.z_score_alerts(
        *_get_live_and_historical_counts(Tables(spark, folder))
    )


def median_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes against the median count, which is robust to past spikes."""
    return detectors.above_median_alerts(
        *_get_live_and_historical_counts(Tables(spark, folder))
    )


def market_adjusted_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard alerts, distinguishing company-specific spikes from site-wide ones."""
    return detectors.surge_adjusted_alerts(
        *_get_live_and_historical_counts(Tables(spark, folder))
    )


def human_reader_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in distinct readers, ignoring crawlers, failures and repeated requests."""
    tables = Tables(spark, folder)
    live, history = (
        detectors.count_readers(parse_valid_requests(lines, "ip", "code", "crawler"))
        for lines in (tables.topic, tables.archive)
    )
    return detectors.above_slot_mean(live, history).select(
        "stream_start",
        "cik",
        col("stream_count").alias("readers"),
        col("avg_cnt").alias("avg_readers"),
    )


def network_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes per client network, to find organisations whose traffic suddenly increases."""
    tables = Tables(spark, folder)
    live, history = (
        detectors.count_networks(parse_valid_requests(lines, "ip"))
        for lines in (tables.topic, tables.archive)
    )
    alerts = detectors.above_slot_mean(live, history, keys=["network"])
    return alerts.select(
        "stream_start", "network", "stream_count", "companies_read", "avg_cnt"
    )


def cold_start_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes that the standard rule misses because their slot has no baseline."""
    tables = Tables(spark, folder)
    return detectors.fallback_alerts(
        count_company_windows(tables.topic), tables.baseline
    )


def traffic_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sharp drops in a company's regular traffic while the feed is still active."""
    tables = Tables(spark, folder)
    return detectors.drop_alerts(
        parse_valid_requests(tables.topic), count_company_windows(tables.archive)
    )


def alert_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each alert's traffic by client concentration, filing, crawlers and failures."""
    tables = Tables(spark, folder)
    requests = parse_valid_requests(tables.topic, "ip", "accession", "code", "crawler")
    return explain.describe_alerts(requests, tables.baseline)


def fresh_filing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify alerts by whether a new filing explains the spike."""
    tables = Tables(spark, folder)
    live = parse_valid_requests(tables.topic, "accession")
    history = parse_valid_requests(tables.archive, "accession")
    return explain.trace_to_filings(live, history, tables.baseline)


def alert_newcomers(spark: SparkSession, folder: str) -> DataFrame:
    """Count each alert's readers who have no requests for that company in the archive."""
    tables = Tables(spark, folder)
    live = parse_valid_requests(tables.topic, "ip", "crawler")
    history = parse_valid_requests(tables.archive, "ip", "crawler")
    return explain.count_new_readers(live, history, tables.baseline)


def alert_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic and its baseline from 30 minutes before each alert to an hour after."""
    tables = Tables(spark, folder)
    return explain.traffic_near_alerts(
        count_company_windows(tables.topic), tables.baseline
    )


def early_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each client read about a company in the hour before its traffic spiked."""
    tables = Tables(spark, folder)
    requests = parse_valid_requests(tables.topic, "ip", "crawler")
    return explain.readers_before_onsets(requests, tables.baseline)


def _get_live_and_historical_counts(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return count_company_windows(tables.topic), count_company_windows(tables.archive)
