"""Tests for the side outputs and rerun behaviour of batch jobs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from logspike import schemas
from logspike.jobs import baselines
from logspike.jobs.alerts import correct_late_alerts, export_alerts
from logspike.jobs.loading import load_archive, load_companies
from logspike.jobs.publishing import publish_in_steps
from logspike.plans.baselines import baseline_roll_forward
from logspike.plans.traffic import company_daily_traffic
from logspike.sources.versions import VersionedTable, CommitLog
from tests.builders import (
    HEADER,
    alert_row,
    to_archive_rows,
    utc_datetime,
    make_df,
    line,
    make_lines_df,
    baseline_row,
    write_tables,
)
from tests.compare import assert_rows, collect_sorted_rows


def test_load_archive_keeps_valid_lines_and_quarantines_invalid_with_reason(
    spark, tmp_path
):
    # These malformed lines are synthetic.
    invalid_lines = {
        "  ": "blank",
        "a,b,c,d": "short",
        line("10:00:00", "n/a", time="25:00:00"): "bad_time",
        line("10:00:00", "9" * 10, accession="x"): "repair_failed",
        line("10:00:00", "n/a"): "bad_cik",
    }
    lines_df = make_lines_df(
        spark, [HEADER, line("10:00:00", 7, code="err"), *invalid_lines]
    )
    loaded = load_archive(lines_df, f"{tmp_path}/lines")
    assert collect_sorted_rows(loaded.clean, "cik", "code") == [(7, None)]
    assert (
        dict(collect_sorted_rows(loaded.quarantine, "value", "reason")) == invalid_lines
    )


def test_load_companies_is_idempotent(spark, tmp_path):
    raw_rows = [
        (1, " aa ", "B"),
        (1, "AA", "A"),
        (2, "", "No ticker"),
        (None, "ZZ", "No key"),
    ]
    for _ in range(2):
        loaded = load_companies(
            make_df(spark, raw_rows, schemas.COMPANIES), str(tmp_path)
        )
    assert_rows(loaded.clean, [(1, "AA", "A", 2, False)])
    assert collect_sorted_rows(loaded.quarantine, "reason") == [
        ("no_cik",),
        ("no_ticker",),
    ]
    assert {
        CommitLog(spark, str(table_path)).version for table_path in tmp_path.iterdir()
    } == {1}


def test_export_overwrites_only_input_dates_in_both_outputs(spark, tmp_path):
    earlier = alert_row("2024-01-01 10:00:00", 1)
    later = alert_row("2024-01-02 10:00:00", 2)

    def run_export(alerts, ciks):
        companies_df = make_df(
            spark, [(cik, "T", "Name") for cik in ciks], schemas.COMPANIES
        )
        return export_alerts(
            make_df(spark, alerts, schemas.ALERTS), companies_df, str(tmp_path)
        )

    assert collect_sorted_rows(run_export([earlier, later], [1]).unlisted, "cik") == [
        (2,)
    ]
    rerun = run_export([later], [1, 2])
    assert collect_sorted_rows(rerun.listed, "alert_date", "cik") == [
        (date(2024, 1, n), n) for n in (1, 2)
    ]
    assert rerun.unlisted.isEmpty()


def test_export_leaves_no_stale_rows_for_plain_parquet_readers(spark, tmp_path):
    alerts_df = make_df(
        spark,
        [alert_row(f"2024-01-0{n} 10:00:00", n) for n in (1, 2, 3)],
        schemas.ALERTS,
    )
    for listed_ciks in ({1}, {1}, {1, 2}, {3}):
        companies_df = make_df(
            spark, [(cik, "T", "Name") for cik in listed_ciks], schemas.COMPANIES
        )
        export_alerts(alerts_df, companies_df, str(tmp_path))
        for name, ciks in (
            ("listed", listed_ciks),
            ("unlisted", {1, 2, 3} - listed_ciks),
        ):
            assert_rows(
                spark.read.parquet(f"{tmp_path}/{name}").select("cik"), zip(ciks)
            )
            assert sorted(pq.read_table(tmp_path / name)["cik"].to_pylist()) == sorted(
                ciks
            )


def test_late_requests_upsert_alerts_idempotently(spark, tmp_path):
    on_time_ciks = [1] * 5 + [2] * 5 + [3] * 4
    messages = [(line("10:00:00", cik), "10:00:01") for cik in on_time_ciks]
    messages += [(line("10:05:30", 9), "10:05:31")]
    messages += [(line("10:00:00", cik), "10:06:00") for cik in (2, 3)]
    rows = [
        (n, None, text.encode(), 0, utc_datetime(sent_at))
        for n, (text, sent_at) in enumerate(messages)
    ]
    records_df = make_df(spark, rows, schemas.TOPIC_RECORDS)
    baseline_df = make_df(
        spark,
        [baseline_row("10:00:00", cik, 1.0) for cik in (1, 2, 3)],
        schemas.BASELINE,
    )

    for _ in range(2):
        corrected = correct_late_alerts(records_df, baseline_df, str(tmp_path))
        assert corrected.alerts.version == 2
    assert collect_sorted_rows(corrected.late_requests, "cik") == [(2,), (3,)]
    assert collect_sorted_rows(
        corrected.alerts.read(), "cik", "stream_count", "action"
    ) == [
        (1, 5, "confirmed"),
        (2, 6, "corrected"),
        (3, 5, "inserted"),
    ]


def test_merged_baseline_with_duplicate_key_is_not_published(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), baselines.MERGED_BASELINE)
    valid_df = make_df(spark, [baseline_row("10:00:00", None, 1.0)], schemas.BASELINE)
    baselines.publish_merged_baseline(table, valid_df, valid_df)
    with pytest.raises(ValueError, match="repeats a key"):
        baselines.publish_merged_baseline(table, valid_df.union(valid_df), valid_df)
    assert collect_sorted_rows(table.read(), "cik", "action") == [(None, "updated")]


def test_rolling_forward_adds_each_period_once_and_expires_old_days(spark, tmp_path):
    history = baselines.open_history(spark, f"{tmp_path}/history")
    baseline_table = VersionedTable(
        spark, f"{tmp_path}/baseline", baselines.ROLLING_BASELINE
    )
    for days in [[1, 2, 3], [3, 3, 4], [3, 3, 4]]:
        lines_df = make_lines_df(
            spark, [line(f"2024-01-0{day} 10:00:00") for day in days]
        )
        baselines.add_traffic(history, lines_df)
    baselines.update_rolling_baseline(history, baseline_table, days=2)
    assert [day.day for day in history.days()] == [2, 3, 4]
    assert collect_sorted_rows(baseline_table.read(), "active_days", "avg_cnt") == [
        (2, 2.0)
    ]


def test_rolling_baseline_ingests_each_new_topic_once(spark, tmp_path):
    archive = to_archive_rows(line(f"2024-01-0{day} 10:00:00") for day in (1, 2))
    topic_days = [["01-03"], ["01-04", "01-05"], ["01-04", "01-05"], ["01-31", "02-01"]]
    for run, (days, active_days) in enumerate(zip(topic_days, [2, 4, 4, 3])):
        times = [utc_datetime(f"2024-{day} 10:00:00") for day in days]
        topic = [
            (n, None, line(time).encode(), 0, time) for n, time in enumerate(times)
        ]
        input_dir = write_tables(
            tmp_path / f"run{run}", log_archive=archive, log_topic=topic
        )
        baseline_df = baseline_roll_forward(spark, input_dir, store=f"{tmp_path}/store")
        assert collect_sorted_rows(baseline_df, "active_days", "avg_cnt") == [
            (active_days, 1.0)
        ]


def test_daily_traffic_rerun_overwrites_only_input_dates(spark, tmp_path):
    for run, days in enumerate([[1, 2], [2, 2, 3]]):
        archive = to_archive_rows(line(f"2024-01-0{day} 10:00:00") for day in days)
        input_dir = write_tables(tmp_path / f"run{run}", log_archive=archive)
        daily_df = company_daily_traffic(spark, input_dir, store=f"{tmp_path}/store")
    assert [
        requests
        for _, requests in collect_sorted_rows(daily_df, "log_date", "requests")
    ] == [1, 2, 1]
    assert spark.read.parquet(f"{tmp_path}/store/traffic").count() == 3


def test_publish_in_steps_starts_new_batch_when_line_closes_window(spark):
    expected_batches = [
        [HEADER],
        [line("10:01:00"), line("10:05:29"), "junk", line("10:00:00")],
        [line("10:05:30"), line("09:00:00"), HEADER, line("10:10:29")],
        [line("12:00:00")],
    ]
    published_batches = []

    class RecordingTopic:
        def publish(self, lines):
            published_batches.append(
                [
                    value
                    for _, value in sorted(
                        collect_sorted_rows(lines, "line_id", "value")
                    )
                ]
            )

    publish_in_steps(
        make_lines_df(spark, [text for batch in expected_batches for text in batch]),
        RecordingTopic(),
    )
    assert published_batches == expected_batches
