"""Score streaming windows for anomalies using a stored model of normal traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logspike.models.anomalies import NormalWindows, window_metrics
from logspike.operators.parsing import parse_valid_requests
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.sources.alert_tables import AlertTable
from logspike.streaming.runner import StreamJob, foreach_cached_batch_job
from logspike.streaming.windows import event_window, with_watermark


def anomaly_job(
    records: DataFrame,
    model: NormalWindows,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
) -> StreamJob:
    """Build a job that writes an anomaly score per window and company when the window closes."""
    window_features = (
        with_watermark(parse_valid_requests(records, *NormalWindows.FIELDS), rule)
        .groupBy(event_window(rule.window_seconds), "cik")
        .agg(*window_metrics())
        .withColumn("stream_start", col("window.start"))
        .drop("window")
    )

    def write_scores(closed_windows: DataFrame, _: int) -> None:
        table.append_new(model.score(closed_windows))

    return foreach_cached_batch_job(window_features, write_scores)
