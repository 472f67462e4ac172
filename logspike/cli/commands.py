"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logspike.jobs.alerts import backfill_alerts
from logspike.jobs.baselines import build_baseline
from logspike.jobs.chain import run_pipeline
from logspike.jobs.publishing import publish_in_steps
from logspike.jobs.replaying import REPLAYED_ALERTS, replay_files
from logspike.operators.report import (
    LATEST_COLUMN_BY_MODE,
    REPORT_ROWS,
    build_chart_series,
    get_top_alerts,
)
from logspike.plans import named_queries
from logspike.schemas import ALERTS, COMPANIES
from logspike.sources.alert_tables import DatabaseAlerts, ParquetAlerts
from logspike.sources.baselines import read_baseline
from logspike.sources.database import Database
from logspike.sources.logs import read_log_files
from logspike.sources.topics import FolderTopic, open_topic
from logspike.sources.versions import CommitLog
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
from logspike.streaming.report import StreamingReport
from logspike.streaming.runner import StreamJob, parquet_sink_job
from logspike.streaming.running_baseline import (
    open_running_baseline,
    running_baseline_job,
)
from logspike.streaming.spikes import (
    distinct_alert_job,
    sliding_alert_job,
    spike_alert_job,
)


def baseline(spark: SparkSession, args: Namespace) -> None:
    """Build a baseline from log files. An existing baseline is never overwritten."""
    build_baseline(
        read_log_files(spark, args.logs), args.baseline, args.rule.window_seconds
    )


def update_baseline(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the running baseline from new log files and print its current paths."""
    table = open_running_baseline(spark, f"{args.store}/baseline")
    job = running_baseline_job(args.logs, table, args.rule.window_seconds)
    job.drain(f"{args.store}/checkpoint")
    print(*table.folders())


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish log lines to a topic, keyed by client IP address."""
    lines = read_log_files(spark, args.logs)
    topic = open_topic(args.topic)
    if args.in_steps:
        publish_in_steps(lines, topic, args.rule)
    else:
        topic.publish(lines)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Monitor a topic and write an alert for each window with a spike."""
    if args.health:
        health_log = HealthLog(spark, args.health, open_topic(args.topic), args.rule)
        health_log.follow(
            _start_stream(
                health_log.alert_job(*_open_stream_resources(spark, args)), args
            )
        )
    else:
        _run_stream(
            spike_alert_job(*_open_stream_resources(spark, args), args.rule), args
        )


def watch_sliding(spark: SparkSession, args: Namespace) -> None:
    """Monitor with sliding windows to detect spikes that span two tumbling windows."""
    _run_stream(
        sliding_alert_job(
            *_open_stream_resources(spark, args), args.rule, args.slide_seconds
        ),
        args,
    )


def watch_distinct(spark: SparkSession, args: Namespace) -> None:
    """Monitor deduplicated log lines so that producer retries cannot trigger false alerts."""
    _run_stream(
        distinct_alert_job(*_open_stream_resources(spark, args), args.rule), args
    )


def watch_early(spark: SparkSession, args: Namespace) -> None:
    """Alert as soon as a count crosses its threshold, before the window closes."""
    _run_stream(
        early_alert_job(
            *_open_stream_resources(spark, args, EARLY_ALERTS_SCHEMA),
            args.rule,
            args.forget_after,
        ),
        args,
    )


def watch_adaptive(spark: SparkSession, args: Namespace) -> None:
    """Alert against a continuously updated per-company level instead of a precomputed baseline."""
    table = _open_alert_table(spark, args, ADAPTIVE_ALERTS_SCHEMA)
    _run_stream(
        adaptive_alert_job(_read_records(spark, args), args.levels, table, args.rule),
        args,
    )


def notify(spark: SparkSession, args: Namespace) -> None:
    """Monitor a topic and write alerts, suppressing those within a company's cooldown period."""
    notifier = Notifier(
        ParquetAlerts(spark, args.table, NOTIFICATIONS_SCHEMA), args.pause_seconds
    )
    baseline_df = read_baseline(spark, args.baseline)
    _run_stream(
        spike_alert_job(_read_records(spark, args), baseline_df, notifier, args.rule),
        args,
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest requests from a topic into a typed table partitioned by date."""
    _run_stream(ingest_job(_read_records(spark, args), args.table), args)


def evidence(spark: SparkSession, args: Namespace) -> None:
    """Write the requests that triggered each alert to a table."""
    baseline_df = read_baseline(spark, args.baseline)
    table = open_evidence(spark, args.table)
    _run_stream(
        evidence_job(_read_records(spark, args), baseline_df, table, args.rule), args
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the future-dated records that other jobs drop with the same --max-lead-seconds."""
    future_dated_df = select_future_dated_requests(
        open_topic(args.topic).stream(spark), args.max_lead_seconds
    )
    _run_stream(parquet_sink_job(future_dated_df, args.table), args)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay log files one at a time through a file-backed topic and write each file's alerts."""
    lines = read_log_files(spark, args.logs)
    baseline_df = read_baseline(spark, args.baseline)
    table = _open_alert_table(spark, args, REPLAYED_ALERTS)
    replay_files(
        lines, FolderTopic(args.topic), baseline_df, table, args.checkpoint, args.rule
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill alerts from log files in batch. Existing alerts are left unchanged."""
    lines = read_log_files(spark, args.logs)
    baseline_df = read_baseline(spark, args.baseline)
    backfill_alerts(lines, baseline_df, _open_alert_table(spark, args), args.rule)


def report(spark: SparkSession, args: Namespace) -> None:
    """Report the top alerts in the latest time slot, with ticker and company name."""
    alerts = _open_alert_table(spark, args).read_latest(
        LATEST_COLUMN_BY_MODE[args.latest]
    )
    _output_report(
        get_top_alerts(alerts, _companies(spark, args), args.latest, args.rows), args
    )


def follow_report(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored report and chart as alerts arrive and the ticker list changes."""
    load_companies = partial(_companies, spark, args)
    streaming_report = StreamingReport(
        spark, args.store, load_companies, args.latest, args.rows
    )
    job = streaming_report.job(ParquetAlerts(spark, args.alerts).stream())
    checkpoint = f"{args.store}/checkpoint"
    refresh_seconds = args.refresh_seconds
    streaming_query = (
        job.drain(checkpoint)
        if args.drain
        else job.start(checkpoint, f"{refresh_seconds} seconds")
    )
    streaming_report.follow(streaming_query, refresh_seconds)
    _output_report(streaming_report.report.read(), args)


def chain(spark: SparkSession, args: Namespace) -> None:
    """Build the baseline, generate alerts from the topic's backlog, and report them."""
    lines = read_log_files(spark, args.logs)
    records = _read_records(spark, args)
    companies = _companies(spark, args)
    _output_report(
        run_pipeline(lines, records, companies, args.store, args.rule, args.rows), args
    )


def folders(spark: SparkSession, args: Namespace) -> None:
    """Print the Parquet directories of a versioned table for use by external tools."""
    commit_log = CommitLog(spark, args.table)
    for path in commit_log.superseded() if args.superseded else commit_log.folders():
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    store_kwargs = {"store": args.store} if "store" in args else {}
    _write_or_show(
        named_queries()[args.name](spark, args.tables, **store_kwargs),
        args.output,
        REPORT_ROWS,
    )


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    records = open_topic(args.topic).stream(spark)
    if args.max_lead_seconds is None:
        return records
    return drop_future_dated_records(records, args.max_lead_seconds)


def _open_alert_table(
    spark: SparkSession, args: Namespace, schema: StructType = ALERTS
) -> DatabaseAlerts | ParquetAlerts:
    if args.database:
        return DatabaseAlerts(
            spark, Database.from_environment(args.database), args.alerts, schema
        )
    return ParquetAlerts(spark, args.alerts, schema)


def _open_stream_resources(
    spark: SparkSession, args: Namespace, schema: StructType = ALERTS
) -> tuple:
    """Return the input stream, baseline and alert table for a streaming alert job."""
    baseline_df = read_baseline(spark, args.baseline)
    return (
        _read_records(spark, args),
        baseline_df,
        _open_alert_table(spark, args, schema),
    )


def _companies(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.database:
        return Database.from_environment(args.database).read(
            spark, args.companies, COMPANIES
        )
    return spark.read.schema(COMPANIES).parquet(args.companies)


def _start_stream(job: StreamJob, args: Namespace) -> StreamingQuery:
    return (
        job.drain(args.checkpoint)
        if args.drain
        else job.start(args.checkpoint, args.trigger)
    )


def _run_stream(job: StreamJob, args: Namespace) -> None:
    _start_stream(job, args).awaitTermination()


def _output_report(top_alerts: DataFrame, args: Namespace) -> None:
    if args.chart:
        _write_or_show(
            build_chart_series(top_alerts).orderBy("position", "series"),
            args.output,
            2 * args.rows,
        )
    else:
        _write_or_show(top_alerts.orderBy("position"), args.output, args.rows)


def _write_or_show(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=False)
