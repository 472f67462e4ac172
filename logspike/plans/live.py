"""Run the streaming jobs on the topic table and return their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from logspike.functions import clock
from logspike.jobs.baselines import build_baseline
from logspike.jobs.replaying import REPLAYED_ALERTS, replay_files
from logspike.operators.counts import with_window_end
from logspike.operators.parsing import parse_timestamped_requests, parse_valid_requests
from logspike.schemas import ALERTS, STRING, TOPIC_RECORDS, schema
from logspike.sources.alert_tables import LabelledAlerts, ParquetAlerts
from logspike.sources.files import read_with_schema_of
from logspike.sources.requests import EVENT_DATE, read_requests
from logspike.sources.tables import Tables
from logspike.sources.topics import FolderTopic
from logspike.streaming import windows
from logspike.streaming.adaptive import ADAPTIVE_ALERTS_SCHEMA, adaptive_alert_job
from logspike.streaming.early import EARLY_ALERTS_SCHEMA, early_alert_job
from logspike.streaming.evidence import evidence_job, open_evidence
from logspike.streaming.future_lines import (
    select_future_dated_requests,
    drop_future_dated_records,
)
from logspike.streaming.health import HealthLog
from logspike.streaming.ingest import ingest_job
from logspike.streaming.notifications import NOTIFICATIONS_SCHEMA, Notifier
from logspike.streaming.replay import Replay
from logspike.streaming.runner import StreamJob, parquet_sink_job
from logspike.streaming.spikes import (
    distinct_alert_job,
    sliding_alert_job,
    spike_alert_job,
)
from logspike.workspace import new_scratch_path


def live_spike_alerts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write an alert for each closed window whose request count exceeds four times the baseline."""
    return _run_alert_job(
        spike_alert_job,
        Tables(spark, folder),
        store or new_scratch_path(spark, "spikes"),
    )


def live_alerts_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts from a job stopped eight minutes before the feed ends and restarted twice."""
    tables = Tables(spark, folder)
    store = new_scratch_path(spark, "restart")
    replay = _replay_with_restart(tables.topic, 8 * clock.MINUTE, f"{store}/topic")
    alerts = ParquetAlerts(spark, f"{store}/alerts")
    job = spike_alert_job(replay.stream(TOPIC_RECORDS), tables.baseline, alerts)
    for batch_name in ("before", "after", "nothing"):
        replay.deliver(batch_name)
        job.drain(f"{store}/checkpoint")
    return alerts.read()


def live_alerts_baseline_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts from a job restarted with a rebuilt baseline a day before the feed ends."""
    tables = Tables(spark, folder)
    store = new_scratch_path(spark, "swap")
    replay = _replay_with_restart(tables.topic, clock.DAY, f"{store}/topic")
    alerts = ParquetAlerts(spark, f"{store}/alerts", schema(*ALERTS, baseline=STRING))

    def run_batch(batch_name: str, baseline: DataFrame, label: str) -> None:
        replay.deliver(batch_name)
        sink = LabelledAlerts(alerts, "baseline", label)
        spike_alert_job(replay.stream(TOPIC_RECORDS), baseline, sink).drain(
            f"{store}/checkpoint"
        )

    run_batch("before", tables.baseline, "stored")
    run_batch("after", build_baseline(tables.archive, f"{store}/baseline"), "rebuilt")
    return alerts.read()


def archive_replay(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Replay the archive file by file through a streaming alert job and return its alerts."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "replay")
    alerts = ParquetAlerts(spark, f"{store}/alerts", REPLAYED_ALERTS)
    topic = FolderTopic(f"{store}/topic")
    replay_files(tables.archive, topic, tables.baseline, alerts, f"{store}/checkpoint")
    return alerts.read()


def live_future_lines(
    spark: SparkSession, folder: str, max_lead_seconds: int = 30
) -> DataFrame:
    """Return quarantined future-dated requests and the alerts raised from the remaining records."""
    tables = Tables(spark, folder)
    store = new_scratch_path(spark, "guard")
    replay = _replay_by_day(tables.read("unsynced_topic"), f"{store}/topic")
    records = replay.stream(TOPIC_RECORDS)
    alerts = ParquetAlerts(spark, f"{store}/alerts")
    future_df = select_future_dated_requests(records, max_lead_seconds)
    quarantine_job = parquet_sink_job(future_df, f"{store}/quarantine")
    valid_df = drop_future_dated_records(records, max_lead_seconds)
    alert_job = spike_alert_job(valid_df, tables.baseline, alerts)
    with (
        quarantine_job.stepping(
            f"{store}/checkpoints/quarantine"
        ) as process_quarantine,
        alert_job.stepping(f"{store}/checkpoints/watch") as process_alerts,
    ):
        for _ in replay.deliveries():
            process_quarantine()
            process_alerts()
    quarantined_df = read_with_schema_of(future_df, f"{store}/quarantine").withColumn(
        "kind", lit("future")
    )
    alerts_df = alerts.read().withColumn("kind", lit("alert"))
    return quarantined_df.unionByName(alerts_df, allowMissingColumns=True).select(
        "kind",
        "record_id",
        "arrived_at",
        "event_time",
        "stream_start",
        "cik",
        "stream_count",
    )


def live_request_ingest(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Ingest each request in the feed exactly once into a typed table partitioned by date."""
    store = store or new_scratch_path(spark, "ingest")
    job = ingest_job(Tables(spark, folder).stream("log_topic"), f"{store}/requests")
    job.drain(f"{store}/checkpoint")
    return read_requests(spark, f"{store}/requests", "record_id").drop(EVENT_DATE)


def live_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per window in a feed replayed in daily batches, dropping late data."""
    store = new_scratch_path(spark, "window-counts")
    replay = _replay_by_day(Tables(spark, folder).topic, f"{store}/topic")
    requests = parse_timestamped_requests(replay.stream(TOPIC_RECORDS), "cik")
    counts = with_window_end(windows.count_closed_windows(requests))
    job = parquet_sink_job(counts, f"{store}/counts")
    job.drain(f"{store}/checkpoint", replay.deliveries())
    return read_with_schema_of(counts, f"{store}/counts")


def live_job_health(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Report throughput, backlog, late requests and alert latency as the job consumes the feed."""
    tables = Tables(spark, folder)
    store = new_scratch_path(spark, "health")
    replay = _replay_by_day(tables.topic, f"{store}/topic")
    health = HealthLog(spark, f"{store}/health", FolderTopic(tables.path("log_topic")))
    alerts = ParquetAlerts(spark, f"{store}/alerts")
    job = health.alert_job(replay.stream(TOPIC_RECORDS), tables.baseline, alerts)
    for _ in replay.deliveries(at_most=runs):
        health.record(job.drain(f"{store}/checkpoint"))
    return health.read()


def live_early_alerts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Alert on the request that crosses the threshold, without waiting for its window to close."""
    store = store or new_scratch_path(spark, "early")
    return _run_alert_job(
        early_alert_job, Tables(spark, folder), store, EARLY_ALERTS_SCHEMA
    )


def live_sliding_alerts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Slide a five-minute window every minute to detect spikes that span two tumbling windows."""
    alerts = _run_alert_job(
        sliding_alert_job,
        Tables(spark, folder),
        store or new_scratch_path(spark, "sliding"),
    )
    return alerts.select("stream_start", "stream_end", "cik", "stream_count", "avg_cnt")


def live_dedup_alerts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Alert on deduplicated log lines so that producer retries cannot cause a false spike."""
    store = store or new_scratch_path(spark, "distinct")
    alerts = _run_alert_job(distinct_alert_job, Tables(spark, folder), store)
    return alerts.select("stream_start", "cik", "stream_count", "avg_cnt")


def live_adaptive_alerts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Alert against an adaptive per-company baseline that is updated from the stream."""
    records = Tables(spark, folder).stream("log_topic")
    store = store or new_scratch_path(spark, "adaptive")
    alerts = ParquetAlerts(spark, f"{store}/alerts", ADAPTIVE_ALERTS_SCHEMA)
    adaptive_alert_job(records, f"{store}/levels", alerts).drain(f"{store}/checkpoint")
    return alerts.read()


def live_notifications(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Send notifications for live alerts, throttled to one per company in any 30 minutes."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "notifications")
    notifications = ParquetAlerts(spark, f"{store}/notifications", NOTIFICATIONS_SCHEMA)
    job = spike_alert_job(
        tables.stream("log_topic"), tables.baseline, Notifier(notifications)
    )
    job.drain(f"{store}/checkpoint")
    return notifications.read()


def live_company_bursts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Sessionize each company's requests into bursts with their actual start and end times."""
    requests = parse_valid_requests(
        Tables(spark, folder).stream("log_topic"), "crawler"
    )
    return _write_stream_and_read(
        windows.sessionize_bursts(requests), store or new_scratch_path(spark, "bursts")
    )


def live_alert_evidence(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Store the requests that triggered each live alert for later inspection."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "evidence")
    evidence = open_evidence(spark, f"{store}/evidence")
    evidence_job(tables.stream("log_topic"), tables.baseline, evidence).drain(
        f"{store}/checkpoint"
    )
    return evidence.read()


def live_approx_audience(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct clients per company for each closed hourly window."""
    requests = parse_valid_requests(Tables(spark, folder).stream("log_topic"), "ip")
    return _write_stream_and_read(
        windows.estimate_hourly_audiences(requests),
        store or new_scratch_path(spark, "audience"),
    )


def _run_alert_job(
    job_factory: Callable[..., StreamJob],
    tables: Tables,
    store: str,
    alert_schema: StructType = ALERTS,
) -> DataFrame:
    alerts = ParquetAlerts(tables.spark, f"{store}/alerts", alert_schema)
    job_factory(tables.stream("log_topic"), tables.baseline, alerts).drain(
        f"{store}/checkpoint"
    )
    return alerts.read()


def _write_stream_and_read(stream: DataFrame, store: str) -> DataFrame:
    parquet_sink_job(stream, f"{store}/table").drain(f"{store}/checkpoint")
    return read_with_schema_of(stream, f"{store}/table")


def _replay_by_day(records: DataFrame, folder: str) -> Replay:
    return Replay.of_rows(records, clock.utc_date("arrived_at"), folder)


def _replay_with_restart(
    records: DataFrame, seconds_before_end: int, folder: str
) -> Replay:
    """Build "before" and "after" batches, split at the last arrival minus ``seconds_before_end``."""
    cutoff = clock.add_seconds(
        records.agg(F.max("arrived_at")).scalar(), -seconds_before_end
    )
    batch_name = when(col("arrived_at") < cutoff, "before").otherwise("after")
    return Replay.of_rows(records, batch_name, folder)
