"""Monitor feed delivery and correct for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from logspike.jobs.alerts import correct_late_alerts
from logspike.operators.feed import find_gaps, measure_partition_load
from logspike.operators.lateness import (
    find_partition_stalls,
    sweep_delays,
    with_lateness,
)
from logspike.operators.parsing import parse_timestamped_requests, parse_valid_requests
from logspike.sources.tables import Tables
from logspike.workspace import new_scratch_path

SWEEP_DELAY_SECONDS = (0, 30, 120, 600, 3600, 21600)


def watermark_delay_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the requests and windows that the live job would drop at each watermark delay."""
    requests = parse_valid_requests(Tables(spark, folder).topic, keep=["arrived_at"])
    return sweep_delays(requests, SWEEP_DELAY_SECONDS)


def late_alert_correction(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return live alerts, adding or correcting those missed or undercounted due to late data."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "correction")
    corrected = correct_late_alerts(tables.topic, tables.baseline, store)
    return corrected.alerts.read().drop("alert_date")


def topic_partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the hourly load, key skew and delivery lag of each topic partition."""
    return measure_partition_load(Tables(spark, folder).topic)


def partition_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals in which a topic partition lagged, causing the live job to undercount."""
    requests = parse_valid_requests(
        Tables(spark, folder).topic, keep=["partition_id", "arrived_at"]
    )
    return find_partition_stalls(with_lateness(requests))


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of over five minutes with no requests in either the archive or the topic."""
    tables = Tables(spark, folder)
    return find_gaps(
        parse_timestamped_requests(tables.archive).union(
            parse_timestamped_requests(tables.topic)
        )
    )
