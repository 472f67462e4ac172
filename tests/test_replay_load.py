"""Tests that a replay's per-file scan and broadcast sizes do not grow with the archive."""

import pytest
from pyspark.sql.functions import col

from logspike.jobs import replaying
from logspike.jobs.replaying import REPLAYED_ALERTS, replay_files
from logspike.operators.counts import count_company_windows
from logspike.rule import STANDARD_RULE
from logspike.schemas import BASELINE, LOG_LINES
from logspike.sources.alert_tables import ParquetAlerts
from logspike.sources.topics import FolderTopic
from logspike.streaming import spikes
from tests.builders import (
    HEADER,
    alert_row,
    to_archive_rows,
    make_df,
    line,
    make_lines_df,
    baseline_row,
)
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that replays lines against a baseline and reads the stored alerts."""

    def run_replay(lines_df, baseline_df):
        alerts_table = ParquetAlerts(spark, f"{tmp_path}/alerts", REPLAYED_ALERTS)
        replay_files(
            lines_df,
            FolderTopic(f"{tmp_path}/topic"),
            baseline_df,
            alerts_table,
            f"{tmp_path}/job",
        )
        return alerts_table.read()

    return run_replay


def with_scan_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_replay_scans_baseline_once_and_archive_only_for_sorting(spark, replay):
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    lines_by_day = {
        day: [line(f"{day} 10:00:00")] * 5 + [line(f"{day} 11:00:00")] for day in days
    }
    rows = [row for day in days for row in to_archive_rows(lines_by_day[day], day)]
    lines_df, lines_read = with_scan_counter(make_df(spark, rows, LOG_LINES))
    baseline_df, baseline_rows_read = with_scan_counter(
        make_df(spark, [baseline_row("10:00:00", 101, 1.0)], BASELINE)
    )
    assert_rows(
        replay(lines_df, baseline_df),
        [(*alert_row(f"{day} 10:00:00", 101), day) for day in days],
    )
    assert (baseline_rows_read.value, lines_read.value) == (1, 2 * len(rows))
    assert not baseline_df.select(BASELINE.names).storageLevel.useDisk


def test_replay_publishes_malformed_and_duplicate_lines_in_order_across_runs(
    spark, replay, tmp_path
):
    # The malformed lines are synthetic. Each line is duplicated with the same ID.
    initial_rows = (
        to_archive_rows([HEADER, None, "", "junk", *[line("10:00:00")] * 3], "z" * 300)
        * 2
    )
    initial_rows += [(None, "", line("10:01:00"))]
    new_rows = to_archive_rows([line("10:02:00"), line("10:06:00")], "é/=%")
    baseline_df = make_df(
        spark,
        [baseline_row("10:00:00", 101, 1.0), baseline_row("10:00:00", None, 0.1)],
        BASELINE,
    )
    assert replay(make_df(spark, [], LOG_LINES), baseline_df).isEmpty()
    assert replay(make_df(spark, initial_rows, LOG_LINES), baseline_df).isEmpty()
    alerts_df = replay(make_df(spark, new_rows + initial_rows, LOG_LINES), baseline_df)
    assert_rows(alerts_df, [(*alert_row("10:00:00", 101, 8), "é/=%")])
    records_df = FolderTopic(f"{tmp_path}/topic").read(spark)
    assert (
        records_df.select("record_id").distinct().count()
        == records_df.count()
        == len(initial_rows + new_rows)
    )
    published = (
        records_df.filter(col("key").cast("string") == "10.0.0.aaa")
        .orderBy("record_id")
        .collect()
    )
    assert [record.line_id for record in published] == [None, 4, 4, 5, 5, 6, 6, 0, 1]


def test_replay_uses_more_state_partitions_for_larger_file(
    spark, replay, configure, monkeypatch, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", cores + 5)
    monkeypatch.setattr(replaying, "_LINES_PER_TASK", 100)
    lines = [line("10:00:00", cik) for cik in range(100 * (cores + 2))]
    rows = to_archive_rows(lines[:100], "a") + to_archive_rows(lines, "b")
    replay(make_df(spark, rows, LOG_LINES), make_df(spark, [], BASELINE))
    assert len(list(tmp_path.glob("job/state/0/[0-9]*"))) == cores + 2


def test_replay_sizes_state_partitions_for_single_file(spark, configure, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", cores + 5)
    lines_df = make_lines_df(spark, [line("10:00:00")] * 5 + [line("10:06:00")])
    baseline_df = make_df(spark, [baseline_row("10:00:00", 101, 1.0)], BASELINE)
    alerts_table = ParquetAlerts(spark, f"{tmp_path}/alerts", REPLAYED_ALERTS)
    replay_files(
        lines_df,
        FolderTopic(f"{tmp_path}/topic"),
        baseline_df,
        alerts_table,
        f"{tmp_path}/job",
    )
    assert collect_sorted_rows(alerts_table.read(), "cik", "stream_count") == [(101, 5)]
    assert len(list(tmp_path.glob("job/state/0/[0-9]*"))) == cores
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)


def test_large_batch_broadcasts_only_bitmap_and_detects_all_spikes(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(spikes, "_BROADCAST_ROWS", 4)
    lines_df = make_lines_df(spark, [line("10:00:00", cik) for cik in range(200)] * 5)
    baseline_rows = [
        baseline_row("10:00:00", cik, 1.0 + cik % 2) for cik in range(10, 900)
    ]
    detector = spikes.SpikeDetector(
        make_df(spark, baseline_rows, BASELINE), STANDARD_RULE
    )
    spikes_df = detector.spiking(count_company_windows(lines_df)).select("cik", "cnt")
    assert_rows(spikes_df, [(cik, 5) for cik in range(10, 200, 2)])
    spikes_df.explain()
    joins = [
        node
        for node in capsys.readouterr().out.splitlines()
        if "BroadcastHashJoin" in node
    ]
    assert joins and all("LeftSemi" in node and "bits" in node for node in joins)
