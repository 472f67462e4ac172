"""End-to-end pipeline: build a baseline from the archive, stream alerts and report on them."""

from pyspark.sql import DataFrame

from logspike.operators.baseline import learn_baseline
from logspike.operators.counts import count_all_windows
from logspike.operators.report import REPORT_ROWS, get_top_alerts
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.schemas import BASELINE
from logspike.sources.alert_tables import ParquetAlerts
from logspike.sources.baselines import range_partition_by_slot
from logspike.sources.versions import VersionedTable
from logspike.streaming.spikes import spike_alert_job


def run_pipeline(
    lines: DataFrame,
    records: DataFrame,
    companies: DataFrame,
    output_dir: str,
    rule: AlertRule = STANDARD_RULE,
    report_rows: int = REPORT_ROWS,
) -> DataFrame:
    """Run all three stages, storing intermediate results in ``output_dir``, and return the report.

    A rerun reuses the published baseline, resumes the ``records`` stream from its checkpoint and
    writes no duplicate alerts.
    """
    spark = lines.sparkSession
    baseline = VersionedTable(spark, f"{output_dir}/baseline", BASELINE)
    if not baseline.version:
        counts = count_all_windows(lines, rule.window_seconds)
        baseline.publish(
            range_partition_by_slot(learn_baseline(counts, rule.window_seconds))
        )

    alerts = ParquetAlerts(spark, f"{output_dir}/alerts")
    spike_alert_job(records, baseline.read(), alerts, rule).drain(
        f"{output_dir}/checkpoint"
    )
    return get_top_alerts(alerts.read(), companies, rows=report_rows)
