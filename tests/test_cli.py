"""End-to-end CLI tests, from log files to reports, on a small hand-verifiable dataset."""

import shlex
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from logspike import schemas
from logspike.cli import main
from logspike.cli.arguments import parse_arguments
from logspike.sources.alert_tables import DatabaseAlerts, ParquetAlerts
from logspike.sources.baselines import write_baseline
from tests import story
from tests.builders import (
    FakeTopic,
    to_archive_rows,
    make_df,
    line,
    delete_last_commit,
    write_tables,
)
from tests.compare import assert_rows, collect_sorted_rows

STREAM_ARGS = "--topic {0}/topic --checkpoint {0}/checkpoint --drain"
WATCH_COMMAND = "watch --baseline {0}/usual " + STREAM_ARGS


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``{0}`` to a directory holding the test logs and tables."""
    write_log(tmp_path / "history-1.csv", story.HISTORY_LINES[:3])
    write_log(tmp_path / "history-2.csv", story.HISTORY_LINES[3:])
    write_log(tmp_path / "live.csv", story.LIVE_LINES)
    write_tables(
        tmp_path,
        companies=story.COMPANY_ROWS,
        log_archive=to_archive_rows(story.HISTORY_LINES),
    )
    write_baseline(
        make_df(spark, story.BASELINE_ROWS, schemas.BASELINE), f"{tmp_path}/usual"
    )
    return lambda *args: main(shlex.split(" ".join(args).format(tmp_path)))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name: spark.read.parquet(f"{tmp_path}/{table_name}")


def write_log(path: Path, lines: list[str]) -> None:
    path.write_text("".join(f"{text}\n" for text in lines))


def test_baseline_is_built_and_never_overwritten(run, stored):
    run("baseline --logs {0}/history-*.csv --baseline {0}/learned")
    with pytest.raises(AnalysisException, match="already exists"):
        run("baseline --logs {0}/live.csv --baseline {0}/learned")
    assert_rows(stored("learned"), story.BASELINE_ROWS)


def test_baseline_accepts_custom_window_duration(run, stored):
    run("baseline --logs {0}/history-1.csv --baseline {0}/daily --window-seconds 86400")
    assert_rows(stored("daily"), [("00:00:00", "00:00:00", 101, 1.0)])


def test_rejects_window_duration_that_does_not_divide_a_day(capsys):
    with pytest.raises(SystemExit):
        parse_arguments("baseline --logs a --baseline b --window-seconds 420".split())
    assert "divide a day" in capsys.readouterr().err


@pytest.mark.parametrize("words", ["", "watch", "query", "query approx_heavy_hitters"])
def test_help_prints_usage(capsys, words):
    with pytest.raises(SystemExit, match="0"):
        parse_arguments([*words.split(), "--help"])
    assert "usage: logspike" in capsys.readouterr().out


def test_update_baseline_prints_readable_parquet_path(spark, run, tmp_path, capsys):
    run("update-baseline --logs {0}/history-*.csv --store {0}/running")
    first_path = capsys.readouterr().out.strip()
    assert_rows(
        spark.read.schema(schemas.BASELINE).parquet(first_path), story.BASELINE_ROWS
    )

    write_log(tmp_path / "history-3.csv", [line("12:00:00")])
    run("update-baseline --logs {0}/history-*.csv --store {0}/running")
    run("folders --table {0}/running/baseline")
    run("folders --table {0}/running/baseline --superseded")
    second_path, active_path, superseded_path = capsys.readouterr().out.split()
    assert (active_path, superseded_path) == (second_path, first_path)


def test_published_logs_produce_alerts_and_reports(spark, run, stored, tmp_path):
    run("publish --logs {0}/live.csv --topic {0}/topic")
    run(WATCH_COMMAND, "--alerts {0}/alerts --health {0}/health")
    assert_rows(ParquetAlerts(spark, f"{tmp_path}/alerts").read(), story.ALERT_ROWS)
    assert collect_sorted_rows(stored("health"), "records", "alerts") == [
        (0, 4),
        (len(story.LIVE_LINES), 0),
    ]

    input_args = "--alerts {0}/alerts --companies {0}/companies.parquet"
    for latest_mode, expected in story.EXPECTED_REPORT_BY_MODE.items():
        run(
            "report", input_args, "--latest", latest_mode, "--output {0}/" + latest_mode
        )
        assert_rows(stored(latest_mode), expected)
    run("report", input_args, "--rows 1 --chart --output {0}/chart")
    assert_rows(
        stored("chart"), [(1, "AAA", "stream_count", 9.0), (1, "AAA", "avg_cnt", 2.0)]
    )
    run(
        "follow-report", input_args, "--store {0}/followed --drain --output {0}/current"
    )
    assert_rows(stored("current"), story.EXPECTED_REPORT_BY_MODE["clock"])


def test_supports_database_backed_alerts_and_companies(
    spark, run, stored, database, tmp_path
):
    companies_df = make_df(spark, story.COMPANY_ROWS, schemas.COMPANIES)
    database.insert_missing(companies_df, "companies", ["cik"])
    database_args = f"--database {database.url} --alerts alerts"
    run("publish --logs {0}/live.csv --topic {0}/topic")
    run(WATCH_COMMAND, database_args)
    delete_last_commit(tmp_path / "checkpoint")
    run(WATCH_COMMAND, database_args)
    assert_rows(DatabaseAlerts(spark, database, "alerts").read(), story.ALERT_ROWS)

    for latest_mode, expected in story.EXPECTED_REPORT_BY_MODE.items():
        run(
            "report",
            database_args,
            "--companies companies --latest",
            latest_mode,
            "--output {0}/" + latest_mode,
        )
        assert_rows(stored(latest_mode), expected)


def test_watch_accepts_custom_factor_and_watermark_delay(run, stored):
    run("publish --logs {0}/live.csv --topic {0}/topic --in-steps")
    run(WATCH_COMMAND, "--alerts {0}/alerts --factor 4.5 --delay-seconds 31")
    assert collect_sorted_rows(stored("alerts"), "cik", "big_cnt") == [
        (102, 4.5),
        (104, 4.5),
    ]


@pytest.mark.parametrize(
    "command, column, expected",
    [
        (
            "watch-sliding --baseline {0}/usual --slide-seconds 100 --alerts",
            "cik",
            [102] * 3,
        ),
        ("watch-distinct --baseline {0}/usual --alerts", "stream_count", [5]),
        ("watch-early --baseline {0}/usual --alerts", "record_id", [5]),
        ("watch-adaptive --levels {0}/levels --alerts", "level", [1.0]),
        ("notify --baseline {0}/usual --table", "stream_count", [6]),
        ("evidence --baseline {0}/usual --table", "record_id", range(1, 7)),
        ("ingest --table", "record_id", range(8)),
    ],
)
def test_streaming_commands_write_expected_rows(
    spark, run, stored, tmp_path, command, column, expected
):
    spike_lines = [line(f"10:02:0{second}", 102) for second in (0, 1, 2, 3, 4, 4)]
    FakeTopic(spark, tmp_path / "topic").send(
        line("09:00:00", 102), *spike_lines, line("11:00:00")
    )
    run(command, "{0}/result", STREAM_ARGS)
    assert_rows(stored("result").select(column), zip(expected))


def test_max_lead_prevents_future_event_from_advancing_watermark(
    spark, run, stored, tmp_path
):
    topic = FakeTopic(spark, tmp_path / "topic")
    for lines in (
        [line("2099-01-01 00:00:00")],
        [*[line("10:00:00", 102)] * 5, line("11:00:00")],
    ):
        topic.send(*lines)
        run(WATCH_COMMAND, "--alerts {0}/alerts --max-lead-seconds 300")
    assert collect_sorted_rows(stored("alerts"), "cik", "stream_count") == [(102, 5)]

    quarantine_command = (
        "quarantine --topic {0}/topic --table {0}/held --checkpoint {0}/holding --drain"
    )
    run(quarantine_command, "--max-lead-seconds 300")
    delete_last_commit(tmp_path / "holding")
    run(quarantine_command, "--max-lead-seconds 300")
    assert collect_sorted_rows(stored("held"), "value") == [
        (line("2099-01-01 00:00:00").encode(),)
    ]


def test_watch_early_state_expiry_is_opt_in():
    args = "watch-early --baseline a --alerts b --topic c --checkpoint d".split()
    assert parse_arguments(args).forget_after is None
    assert parse_arguments([*args, "--forget-after", "3 days"]).forget_after == "3 days"


def test_replay_produces_alerts_from_log_files_via_topic(run, stored):
    path_args = "--topic {0}/topic --alerts {0}/alerts --checkpoint {0}/checkpoint"
    run("replay --logs {0}/*.csv --baseline {0}/usual", path_args)
    assert_rows(stored("alerts").select(schemas.ALERTS.names), story.ALERT_ROWS)
    assert all(
        file_name.endswith("live.csv")
        for (file_name,) in collect_sorted_rows(stored("alerts"), "file_name")
    )


def test_backfill_is_idempotent(spark, run, tmp_path):
    for _ in range(2):
        run("backfill --logs {0}/live.csv --baseline {0}/usual --alerts {0}/alerts")
        assert_rows(ParquetAlerts(spark, f"{tmp_path}/alerts").read(), story.ALERT_ROWS)


def test_chain_resumes_after_interruption(spark, run, stored, tmp_path):
    chain_command = "chain --logs {0}/history-*.csv --topic {0}/topic --companies {0}/companies.parquet"
    run("publish --logs {0}/live.csv --topic {0}/topic")
    run(chain_command, "--store {0}/chain")
    delete_last_commit(tmp_path / "chain" / "checkpoint")
    run(chain_command, "--store {0}/chain --output {0}/report")
    assert_rows(stored("report"), story.EXPECTED_REPORT_BY_MODE["clock"])
    assert_rows(
        ParquetAlerts(spark, f"{tmp_path}/chain/alerts").read(), story.ALERT_ROWS
    )


def test_query_runs_by_name_and_persists_tables_to_store(run, stored):
    run("query baseline_build --tables {0} --store {0}/store --output {0}/result")
    assert_rows(stored("result"), story.BASELINE_ROWS)
    assert_rows(stored("store/baseline"), story.BASELINE_ROWS)
