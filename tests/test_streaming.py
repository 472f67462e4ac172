"""Tests for streaming jobs across micro-batches, restarts and failures."""

from functools import partial

import pytest

from logspike import schemas
from logspike.jobs.publishing import publish_in_steps
from logspike.jobs.replaying import REPLAYED_ALERTS, replay_files
from logspike.operators.parsing import parse_valid_requests
from logspike.session import CLUSTER_DEFAULTS
from logspike.sources.alert_tables import ParquetAlerts
from logspike.sources.files import read_with_schema_of, stream_table
from logspike.sources.requests import read_requests
from logspike.streaming import alert_store, windows
from logspike.streaming.adaptive import ADAPTIVE_ALERTS_SCHEMA, adaptive_alert_job
from logspike.streaming.early import EARLY_ALERTS_SCHEMA, early_alert_job
from logspike.streaming.evidence import evidence_job, open_evidence
from logspike.streaming.health import HealthLog
from logspike.streaming.ingest import ingest_job
from logspike.streaming.notifications import NOTIFICATIONS_SCHEMA, Notifier
from logspike.streaming.report import StreamingReport
from logspike.streaming.runner import parquet_sink_job
from logspike.streaming.running_baseline import (
    open_running_baseline,
    running_baseline_job,
)
from logspike.streaming.spikes import spike_alert_job
from tests import story
from tests.builders import (
    HEADER,
    WINDOW,
    alert_row,
    to_archive_rows,
    utc_datetime,
    make_df,
    line,
    make_lines_df,
    delete_last_commit,
    baseline_row,
)
from tests.compare import (
    assert_rows,
    fetch_sql_rows,
    parametrize_queries,
    collect_sorted_rows,
)

FEED_TOTALS_SQL = """-- uses: topic_requests
SELECT (SELECT count(*) FROM log_topic), count(*) FROM topic_requests
"""


@pytest.fixture
def baseline(spark):
    return make_df(
        spark,
        [baseline_row("10:00:00", 101, 1.0), baseline_row("10:05:00", 101, 1.0)],
        schemas.BASELINE,
    )


@pytest.fixture
def drain(tmp_path):
    """Provide a function that runs a job on the test checkpoint and returns its state row count."""

    def run_job(job, replay_last_batch: bool = False) -> int:
        query = job.drain(f"{tmp_path}/checkpoint")
        if replay_last_batch:
            delete_last_commit(tmp_path / "checkpoint")
            job.drain(f"{tmp_path}/checkpoint")
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run_job


@pytest.fixture
def landed(tmp_path):
    """Provide a factory that returns a Parquet sink job for a stream and a reader for its output."""
    path = f"{tmp_path}/table"
    return lambda stream_df: (
        parquet_sink_job(stream_df, path),
        lambda: read_with_schema_of(stream_df, path),
    )


@pytest.fixture
def alert_feed(spark, tmp_path):
    """Return a streaming DataFrame of alerts and a function that appends a batch to its source."""
    source_dir = tmp_path / "arriving"
    source_dir.mkdir()

    def send_alerts(*rows):
        make_df(spark, rows, schemas.ALERTS).write.parquet(
            str(source_dir), mode="append"
        )

    return stream_table(spark, schemas.ALERTS, str(source_dir)), send_alerts


def test_window_accepts_late_requests_until_watermark_closes_it(feed, drain, landed):
    job, read_sink = landed(
        windows.count_closed_windows(parse_valid_requests(feed.records))
    )
    feed.send(line("10:00:10"), line("10:04:59"), line("10:05:29"))
    assert drain(job) == 2 and read_sink().isEmpty()

    feed.send(line("10:00:01"), line("10:05:30"))
    assert drain(job) == 1
    feed.send(line("10:02:00"))
    assert drain(job) == 1
    assert_rows(read_sink(), [(utc_datetime("10:00:00"), 101, 3)])


@pytest.mark.parametrize("defaults", [{}, CLUSTER_DEFAULTS], ids=["local", "cluster"])
def test_window_state_survives_restart_and_batch_replay_is_idempotent(
    spark, configure, feed, baseline, drain, tmp_path, defaults
):
    for key, value in defaults.items():
        configure(key, value)
    table = ParquetAlerts(spark, f"{tmp_path}/alerts")
    feed.send(*[line("10:00:00")] * 3)
    drain(spike_alert_job(feed.records, baseline, table))
    feed.send(*[line("10:04:00")] * 2, line("10:05:30", 7))
    drain(spike_alert_job(feed.records, baseline, table), replay_last_batch=True)
    assert_rows(table.read(), [alert_row("10:00:00", 101, 5)])


def test_batch_is_retried_on_restart_after_sink_failure(
    spark, feed, baseline, drain, tmp_path
):
    class FailingSink:
        def append_new(self, alerts_df):
            raise OSError("the table is unreachable")

    feed.send(*[line("10:00:00")] * 5, line("10:05:30", 7))
    with pytest.raises(Exception, match="unreachable"):
        drain(spike_alert_job(feed.records, baseline, FailingSink()))
    table = ParquetAlerts(spark, f"{tmp_path}/alerts")
    drain(spike_alert_job(feed.records, baseline, table))
    assert_rows(table.read(), [alert_row("10:00:00", 101, 5)])


def test_running_job_emits_alerts_as_records_arrive(spark, feed, baseline, tmp_path):
    table = ParquetAlerts(spark, f"{tmp_path}/alerts")
    query = spike_alert_job(feed.records, baseline, table).start(
        f"{tmp_path}/checkpoint"
    )
    try:
        for event_time, close_time in (
            ("10:00:00", "10:05:30"),
            ("10:06:00", "10:10:30"),
        ):
            feed.send(*[line(event_time)] * 5, line(close_time, 7))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        table.read(), [alert_row("10:00:00", 101, 5), alert_row("10:05:00", 101, 5)]
    )


def test_running_job_processes_all_incrementally_published_lines(spark, feed, tmp_path):
    table = ParquetAlerts(spark, f"{tmp_path}/alerts")
    baseline_df = make_df(spark, story.BASELINE_ROWS, schemas.BASELINE)
    query = spike_alert_job(feed.records, baseline_df, table).start(
        f"{tmp_path}/checkpoint", "0 seconds"
    )
    try:
        publish_in_steps(make_lines_df(spark, story.LIVE_LINES), feed.topic)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(table.read(), story.ALERT_ROWS)


def test_deduplicates_lines_across_batches_and_evicts_state(feed, drain, landed):
    requests_df = parse_valid_requests(feed.records, keep=["value"])
    job, read_sink = landed(windows.count_distinct_in_closed_windows(requests_df))
    feed.send(line("10:00:00"), line("10:00:00"), line("10:04:00"))
    drain(job)
    feed.send(line("10:00:00"), line("10:00:01"), line("10:05:30"))
    assert drain(job) == 1
    assert_rows(read_sink(), [(utc_datetime("10:00:00"), 101, 3)])


def test_burst_session_spans_batches_and_closes_after_gap_and_watermark_delay(
    feed, drain, landed
):
    requests_df = parse_valid_requests(feed.records, "crawler")
    job, read_sink = landed(windows.sessionize_bursts(requests_df, min_requests=2))
    feed.send(line("10:00:00", crawler="1.0"))
    drain(job)
    feed.send(line("10:01:00"), line("10:02:29", 7))
    assert drain(job) == 2 and read_sink().isEmpty()
    feed.send(line("10:02:30", 7))
    assert drain(job) == 1
    assert_rows(
        read_sink(), [(101, utc_datetime("10:00:00"), utc_datetime("10:01:00"), 2, 1)]
    )


def test_evidence_is_written_once_and_other_requests_are_evicted(
    spark, feed, baseline, drain, tmp_path
):
    evidence_table = open_evidence(spark, f"{tmp_path}/evidence")
    job = evidence_job(feed.records, baseline, evidence_table)
    read_sink = evidence_table.read
    feed.send(*[line("10:00:00")] * 3, *[line("10:00:00", 7)] * 20)
    assert drain(job) >= 23
    feed.send(*[line("10:04:00")] * 2, line("10:05:30"))
    assert drain(job, replay_last_batch=True) == 2
    assert_rows(
        read_sink().select("record_id", "stream_count"),
        [(n, 5) for n in (0, 1, 2, 23, 24)],
    )
    feed.send(*[line("10:06:00")] * 4, line("10:10:30", 7))
    drain(job)
    assert_rows(read_sink().select("record_id"), zip([0, 1, 2, *range(23, 30)]))


def test_evidence_job_pushes_down_closed_slot_filter_to_baseline(
    spark, configure, feed, baseline, tmp_path
):
    class PlanCapturingSink(list):
        def append_new(self, df):
            self.append(df._jdf.queryExecution().executedPlan().toString())

    configure("spark.sql.maxMetadataStringLength", 1000)
    baseline.write.parquet(f"{tmp_path}/usual")
    feed.send(*[line("10:00:00")] * 5, line("10:05:30"))
    job = evidence_job(
        feed.records,
        read_with_schema_of(baseline, f"{tmp_path}/usual"),
        plans := PlanCapturingSink(),
    )
    query = job.drain(f"{tmp_path}/checkpoint")
    assert "avg_cnt" not in query._jsq.explainInternal(False)
    [plan] = plans
    assert (
        "GreaterThanOrEqual(start_time,10:00:00), LessThanOrEqual(start_time,10:00:00)"
        in plan
    )


def test_early_alerts_keep_state_indefinitely_only_for_windows_with_baseline(
    spark, feed, baseline, drain, tmp_path
):
    table = ParquetAlerts(spark, f"{tmp_path}/alerts", EARLY_ALERTS_SCHEMA)
    job = early_alert_job(feed.records, baseline, table)
    unmatched_lines = [
        line("10:00:00", 7),
        line("10:10:00"),
        line("15:20:00"),
        line("2024-02-09 09:00"),
    ]
    feed.send(*[line("10:00:00")] * 4, *unmatched_lines * 9)
    assert drain(job) == 1
    feed.send(line("10:04:59"), arrived_at="2024-02-10 00:00:00")
    assert drain(job) == 1
    assert collect_sorted_rows(table.read(), "stream_start", "record_id") == [
        (utc_datetime("10:00:00"), 40)
    ]


def test_early_alert_is_emitted_only_in_batch_that_crosses_threshold(
    spark, feed, baseline, drain, tmp_path
):
    table = ParquetAlerts(spark, f"{tmp_path}/alerts", EARLY_ALERTS_SCHEMA)
    job = early_alert_job(feed.records, baseline, table)
    expected = [(utc_datetime("10:00:00"), 101, 4.0, 5, 5, utc_datetime("12:01:00"))]
    feed.send(
        *[line("10:00:00")] * 3, line("2024-02-01 00:00:00"), arrived_at="12:00:00"
    )
    drain(job)
    assert table.read().isEmpty()
    feed.send(*[line("10:01:00")] * 4, arrived_at="12:01:00")
    drain(job, replay_last_batch=True)
    assert_rows(table.read(), expected)
    feed.send(*[line("10:02:00")] * 9, arrived_at="12:02:00")
    drain(job)
    assert_rows(table.read(), expected)


def test_early_alerts_evict_window_state_after_configured_timeout(
    spark, feed, baseline, drain, tmp_path
):
    table = ParquetAlerts(spark, f"{tmp_path}/alerts", EARLY_ALERTS_SCHEMA)
    feed.send(*[line("10:00:00")] * 5, line("2024-01-05 10:00:00"))
    assert (
        drain(early_alert_job(feed.records, baseline, table, forget_after="1 hour"))
        == 1
    )
    assert collect_sorted_rows(table.read(), "record_id") == [(4,)]


def test_adaptive_levels_persist_across_restarts_and_update_once_per_window(
    spark, feed, drain, tmp_path
):
    table = ParquetAlerts(spark, f"{tmp_path}/alerts", ADAPTIVE_ALERTS_SCHEMA)
    batches = [
        ("10:00:00", 2, "10:05:30"),
        ("10:06:00", 10, "10:10:30"),
        ("11:00", 17, "12:00"),
    ]
    for event_time, request_count, close_time in batches:
        feed.send(*[line(event_time)] * request_count, line(close_time, 7))
        job = adaptive_alert_job(feed.records, f"{tmp_path}/levels", table)
        drain(job, replay_last_batch=request_count == 10)
    assert_rows(
        table.read(),
        [
            (utc_datetime("10:05:00"), 101, 10, 2.0),
            (utc_datetime("11:00:00"), 101, 17, 4.0),
        ],
    )


def test_notification_cooldown_persists_across_batches_and_midnight(spark, tmp_path):
    notifier = Notifier(ParquetAlerts(spark, f"{tmp_path}/sent", NOTIFICATIONS_SCHEMA))
    before_midnight = [
        alert_row("2024-01-03 23:50:00", 1),
        alert_row("2024-01-03 23:55:00", 1),
    ]
    after_midnight = [
        alert_row("00:15:00", 1),
        alert_row("00:15:00", 2),
        alert_row("00:20:00", 1),
    ]
    for batch in (before_midnight, [], after_midnight, after_midnight):
        notifier.append_new(make_df(spark, batch, schemas.ALERTS))
    expected = [("2024-01-03 23:50:00", 1), ("00:15:00", 2), ("00:20:00", 1)]
    assert_rows(
        notifier.sent.read(), [(utc_datetime(time), cik, 5) for time, cik in expected]
    )


def test_ingest_writes_each_record_once_with_or_without_event_time(
    spark, feed, drain, tmp_path
):
    job = ingest_job(feed.records, f"{tmp_path}/requests")
    feed.send(line("10:00:00"), HEADER, "broken")
    drain(job, replay_last_batch=True)
    feed.send(line("2020-01-01 10:00:00"))
    drain(job)
    requests_df = read_requests(spark, f"{tmp_path}/requests", "record_id")
    dates = [
        (record_id, str(day))
        for record_id, day in collect_sorted_rows(
            requests_df, "record_id", "event_date"
        )
    ]
    assert dates == [(0, "2024-01-04"), (2, "None"), (3, "2020-01-01")]


def test_health_log_counts_late_requests_and_alerts_across_restarts(
    spark, feed, baseline, tmp_path
):
    table = ParquetAlerts(spark, f"{tmp_path}/alerts")
    batches = [
        [*[line("10:00:00")] * 5, HEADER, line("10:05:30", 7)],
        [line("10:01:00")] * 3,
    ]
    for batch in batches:
        feed.send(*batch, arrived_at="10:05:40")
        health_log = HealthLog(spark, f"{tmp_path}/health", feed.topic)
        job = health_log.alert_job(feed.records, baseline, table)
        health_log.record(job.drain(f"{tmp_path}/checkpoint"))

    metric_columns = [
        "total_records",
        "backlog_records",
        "requests",
        "late_requests",
        "alerts",
    ]
    assert collect_sorted_rows(health_log.read(), "batch_id", *metric_columns) == [
        (0, 7, 0, 6, 0, 0),
        (1, 7, 0, 0, 0, 1),
        (2, 10, 0, 3, 3, 0),
    ]
    [(delay_seconds,)] = collect_sorted_rows(
        health_log.read().where("alerts > 0"), "max_alert_delay_seconds"
    )
    assert 10 < delay_seconds < 300


def test_health_log_counts_are_exact_with_many_windows(spark, feed, baseline, tmp_path):
    lines = [line(utc_datetime("00:00:00") + n * WINDOW, 7) for n in range(110_000)]
    health_log = HealthLog(spark, f"{tmp_path}/health", feed.topic)
    job = health_log.alert_job(
        feed.records, baseline, ParquetAlerts(spark, f"{tmp_path}/alerts")
    )
    for batch in (lines[-1:], lines):
        feed.send(*batch)
        health_log.record(job.drain(f"{tmp_path}/checkpoint"))
    assert max(collect_sorted_rows(health_log.read(), "requests", "late_requests")) == (
        110_000,
        109_998,
    )


def test_health_log_retains_batches_beyond_recent_progress_limit(
    spark, configure, feed, baseline, tmp_path
):
    configure("spark.sql.streaming.numRecentProgressUpdates", 3)
    for _ in range(6):
        feed.send(line("10:00:00"))
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS).option(
        "maxFilesPerTrigger", 1
    )
    health_log = HealthLog(spark, f"{tmp_path}/health", feed.topic)
    table = ParquetAlerts(spark, f"{tmp_path}/alerts")
    job = health_log.alert_job(reader.parquet(feed.topic.path), baseline, table)
    health_log.record(job.drain(f"{tmp_path}/checkpoint"))
    metrics = collect_sorted_rows(health_log.read(), "total_records", "backlog_records")
    assert metrics == [(records_read, 6 - records_read) for records_read in range(1, 7)]


def test_failed_replay_resumes_without_double_counting_files(
    spark, feed, baseline, tmp_path
):
    class FailingSink:
        def append_new(self, alerts_df):
            raise OSError("the table is unreachable")

    lines_by_file = {
        "B": [line("10:00:00")] * 3,
        "a": [line("10:05:30", 7), *[line("10:01:00")] * 2, *[line("10:05:00")] * 4],
        "é": [line("10:02:00"), line("10:06:00"), line("11:00:00")],
    }
    rows = [
        row
        for file_name, lines in lines_by_file.items()
        for row in to_archive_rows(lines, file_name)
    ]
    replay = partial(
        replay_files, make_df(spark, rows, schemas.LOG_LINES), feed.topic, baseline
    )
    with pytest.raises(Exception, match="unreachable"):
        replay(FailingSink(), f"{tmp_path}/checkpoint")
    table = ParquetAlerts(spark, f"{tmp_path}/alerts", REPLAYED_ALERTS)
    for _ in range(2):
        replay(table, f"{tmp_path}/checkpoint")
    assert_rows(
        table.read(),
        [(*alert_row("10:00:00", 101), "a"), (*alert_row("10:05:00", 101), "é")],
    )
    assert feed.topic.read(spark).select("record_id").distinct().count() == len(rows)


@parametrize_queries("live_job_health")
def test_health_metrics_reconcile_with_source_counts(result, folder):
    health_pdf = result.to_pandas().sort_values("batch_id")
    [(record_count, request_count)] = fetch_sql_rows(folder, FEED_TOTALS_SQL)
    assert (health_pdf.records.sum(), health_pdf.requests.sum()) == (
        record_count,
        request_count,
    )
    assert list(health_pdf.backlog_records) == list(
        record_count - health_pdf.records.cumsum()
    )
    assert health_pdf.alerts.sum() > 0


def test_running_baseline_counts_each_file_and_day_once(spark, drain, tmp_path):
    table = open_running_baseline(spark, f"{tmp_path}/baseline")
    job = running_baseline_job(f"{tmp_path}/*.csv", table)
    (tmp_path / "a.csv").write_text(line("2024-01-01 10:00:00"))
    drain(job, replay_last_batch=True)
    (tmp_path / "a.csv").write_text(line("2024-01-01 10:00:00"))
    (tmp_path / "b.csv").write_text(
        "\n".join(line(f"2024-01-0{day} 10:01:00") for day in (1, 2))
    )
    drain(job)
    assert collect_sorted_rows(table.read(), "requests", "active_days", "avg_cnt") == [
        (3, 2, 1.5)
    ]


def test_alert_store_upsert_keeps_max_count_per_key(spark, alert_feed, drain, tmp_path):
    alerts_df, send_alerts = alert_feed
    store = alert_store.open_alert_store(spark, f"{tmp_path}/store")
    send_alerts(alert_row("10:00:00", 1, 5), alert_row("10:00:00", 2, 9))
    drain(alert_store.upsert_job(alerts_df, store))
    send_alerts(alert_row("10:00:00", 1, 7), alert_row("10:00:00", 2, 6))
    drain(alert_store.upsert_job(alerts_df, store), replay_last_batch=True)
    assert collect_sorted_rows(store.read(), "cik", "stream_count") == [(1, 7), (2, 9)]


def test_late_alerts_update_daily_leaders(spark, alert_feed, drain, tmp_path):
    alerts_df, send_alerts = alert_feed
    companies_df = make_df(spark, [(1, "A", None), (2, "B", None)], schemas.COMPANIES)
    store = alert_store.open_alert_store(spark, f"{tmp_path}/store")
    leaders_table = alert_store.open_daily_leaders(spark, f"{tmp_path}/leaders")
    job = alert_store.daily_leaders_job(
        alerts_df, companies_df, store, leaders_table, rows=1
    )
    send_alerts(
        alert_row("10:00:00", 1),
        alert_row("10:00:00", 2),
        alert_row("2024-01-05 10:00:00", 1),
    )
    drain(job)
    assert collect_sorted_rows(leaders_table.read(), "ticker", "alerts") == [
        ("A", 1),
        ("A", 1),
    ]
    send_alerts(alert_row("10:00:00", 1), alert_row("10:05:00", 2))
    drain(job, replay_last_batch=True)
    assert collect_sorted_rows(leaders_table.read(), "ticker", "alerts") == [
        ("A", 1),
        ("B", 2),
    ]


def test_streaming_report_advances_window_for_unlisted_company(
    spark, alert_feed, drain, tmp_path
):
    alerts_df, send_alerts = alert_feed
    companies_df = make_df(spark, [(1, "A", None), (2, "B", None)], schemas.COMPANIES)
    streaming_report = StreamingReport(
        spark, str(tmp_path), lambda: companies_df, by="timestamp"
    )
    job = streaming_report.job(alerts_df)
    for new_alert, expected in [
        (alert_row("10:00:00", 1, 5), [(1, "A")]),
        (alert_row("10:00:00", 2, 6), [(1, "B"), (2, "A")]),
        (alert_row("10:05:00", 3, 7), []),
        (alert_row("10:00:00", 1, 8), []),
    ]:
        send_alerts(new_alert)
        drain(job, replay_last_batch=len(expected) == 2)
        assert (
            collect_sorted_rows(streaming_report.report.read(), "position", "ticker")
            == expected
        )


def test_streaming_report_persists_chart_and_picks_up_ticker_changes(
    spark, alert_feed, tmp_path
):
    (alerts_df, send_alerts), company_rows = alert_feed, [(1, "A", None)]
    streaming_report = StreamingReport(
        spark, str(tmp_path), lambda: make_df(spark, company_rows, schemas.COMPANIES)
    )

    def collect_chart_rows() -> list[tuple]:
        return collect_sorted_rows(
            streaming_report.chart.read().where("series = 'stream_count'"),
            "ticker",
            "value",
        )

    with streaming_report.job(alerts_df).stepping(
        f"{tmp_path}/checkpoint"
    ) as process_available:
        send_alerts(alert_row("10:00:00", 1, 5), alert_row("10:00:00", 2, 6))
        process_available()
        assert collect_chart_rows() == [("A", 5)]
        company_rows.append((2, "B", None))
        send_alerts(alert_row("09:00:00", 1, 7))
        process_available()
        assert collect_chart_rows() == [("A", 5), ("B", 6)]
        del company_rows[0]
        previous_version = streaming_report.chart.version
        streaming_report.refresh()
        streaming_report.refresh()
        assert (
            collect_chart_rows() == [("B", 6)]
            and streaming_report.chart.version == previous_version + 1
        )
