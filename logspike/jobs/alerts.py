"""Batch maintenance of alert tables: backfill, late-data correction and export."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from logspike.operators.alerts import as_alerts, filter_spiking_windows
from logspike.operators.companies import with_companies, filter_unmatched_companies
from logspike.operators.counts import count_company_windows
from logspike.operators.lateness import (
    as_original_alerts,
    reconcile_alerts,
    with_lateness,
)
from logspike.operators.parsing import parse_valid_requests
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.schemas import ALERT_KEY
from logspike.sources.alert_tables import AlertTable, with_alert_date
from logspike.sources.daily import collect_distinct_dates, replace_days
from logspike.sources.versions import VersionedDailyTable, VersionedTable
from logspike.workspace import materialize


class CorrectionResult(NamedTuple):
    """Persisted outputs of a late-data correction."""

    alerts: VersionedDailyTable
    late_requests: DataFrame


class ExportResult(NamedTuple):
    """Persisted outputs of an alert export."""

    listed: DataFrame
    unlisted: DataFrame


def backfill_alerts(
    lines: DataFrame,
    baseline: DataFrame,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
) -> None:
    """Backfill alerts for all windows in ``lines``. Existing alerts are left unchanged."""
    spiking_windows = filter_spiking_windows(
        count_company_windows(lines, rule.window_seconds), baseline, rule
    )
    table.append_new(as_alerts(spiking_windows, rule))


def correct_late_alerts(
    records: DataFrame,
    baseline: DataFrame,
    output_dir: str,
    rule: AlertRule = STANDARD_RULE,
) -> CorrectionResult:
    """Insert the on-time alerts, then upsert corrections from late-arriving requests.

    Late requests are written to a side output. Writes to the alert table are idempotent.
    """
    parsed_requests = parse_valid_requests(
        records, keep=["record_id", "partition_id", "arrived_at"]
    )
    requests = with_lateness(parsed_requests, rule)
    reconciled_alerts = materialize(
        with_alert_date(reconcile_alerts(requests, baseline, rule))
    )

    table = VersionedDailyTable(
        records.sparkSession,
        f"{output_dir}/alerts",
        reconciled_alerts.schema,
        "alert_date",
    )
    table.upsert(as_original_alerts(reconciled_alerts), ALERT_KEY, update=False)
    table.upsert(reconciled_alerts, ALERT_KEY)

    late_requests = requests.filter("late").drop("late")
    side_output = VersionedTable(
        records.sparkSession, f"{output_dir}/late_requests", late_requests.schema
    )
    side_output.publish(late_requests)
    return CorrectionResult(table, side_output.read())


def export_alerts(
    alerts: DataFrame, companies: DataFrame, output_dir: str
) -> ExportResult:
    """Export alerts enriched with ticker and company name as plain Parquet, partitioned by date.

    Alerts with no matching company go to a side output. A rerun overwrites the partitions for all
    dates in ``alerts`` in both outputs, so adding or removing a company leaves no stale rows.
    """
    partition_dates = collect_distinct_dates(with_alert_date(alerts), "alert_date")

    def overwrite_partitions(df: DataFrame, table_name: str) -> DataFrame:
        output_df = with_alert_date(df).select("alert_date", *df.columns)
        return replace_days(
            output_df, "alert_date", f"{output_dir}/{table_name}", clear=partition_dates
        )

    return ExportResult(
        listed=overwrite_partitions(with_companies(alerts, companies), "listed"),
        unlisted=overwrite_partitions(
            filter_unmatched_companies(alerts, companies), "unlisted"
        ),
    )
