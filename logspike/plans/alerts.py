"""Maintain and analyse the alert table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from logspike.graphs.components import connected_components
from logspike.jobs.alerts import export_alerts
from logspike.operators import alert_history
from logspike.operators.cooldown import apply_cooldown
from logspike.schemas import ALERTS
from logspike.sources.tables import Tables
from logspike.streaming.alert_store import open_alert_store, upsert_job
from logspike.streaming.replay import Replay
from logspike.workspace import new_scratch_path


def alert_export(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Export alerts with tickers and names, partitioned by date; separate unlisted companies."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "export")
    return export_alerts(tables.alerts, tables.companies, store).listed


def alert_store_upsert(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Upsert alerts in batches into a table with one row per window and company."""
    store = new_scratch_path(spark, "alert-store")
    batch_id = pmod(xxhash64(*ALERTS.names), lit(batches))
    replay = Replay.of_rows(Tables(spark, folder).alerts, batch_id, f"{store}/batches")
    table = open_alert_store(spark, f"{store}/alerts")
    job = upsert_job(replay.stream(ALERTS), table)
    for _ in replay.deliveries():
        job.drain(f"{store}/checkpoint")
    return table.read().select(ALERTS.names)


def alert_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate, revised and inconsistent rows in the alert table by day."""
    return alert_history.audit_alerts(Tables(spark, folder).alerts)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each company's runs of consecutive alerts, with their length and peak."""
    return alert_history.find_episodes(_read_distinct_alerts(spark, folder))


def alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle alert notifications to at most one per company in any 30 minutes."""
    return apply_cooldown(_read_distinct_alerts(spark, folder))


def unlisted_alert_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies missing from the ticker list, whose alerts are excluded from the report."""
    companies = Tables(spark, folder).companies
    return alert_history.summarize_unlisted_companies(
        _read_distinct_alerts(spark, folder), companies
    )


def alert_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alert volume by month and company, with subtotals."""
    return alert_history.roll_up_alerts(_read_distinct_alerts(spark, folder))


def co_alert_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies that repeatedly alert in the same windows."""
    return alert_history.find_co_alerting_pairs(_read_distinct_alerts(spark, folder))


def co_alert_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies into the connected components of the co-alert graph."""
    alerts = _read_distinct_alerts(spark, folder)
    companies = alerts.select("cik").distinct().toDF("node")
    edges = (
        alert_history.find_co_alerting_pairs(alerts)
        .select("cik_a", "cik_b")
        .toDF("src", "dst")
    )
    groups = connected_components(companies, edges).select("node", "component", "size")
    return groups.toDF("cik", "group_cik", "group_size")


def _read_distinct_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alert_history.distinct_alerts(Tables(spark, folder).alerts)
