"""Tests for co-alerting company pairs when many companies alert in each window."""

import re
from datetime import timedelta
from random import Random

import pytest

from logspike.operators.alert_history import find_co_alerting_pairs, distinct_alerts
from logspike.plans import sql
from logspike.sources.tables import Tables
from tests.builders import alert_row, utc_datetime, write_tables
from tests.compare import assert_matches_sql


def test_dense_window_pair_counts_are_exact_and_computed_within_tasks(
    spark, tmp_path, capsys
):
    rng = Random(2)
    window_starts = [
        utc_datetime("00:00:00") + timedelta(hours=4 * n) for n in range(50)
    ]
    alerts = [
        alert_row(start, cik)
        for cik in range(800)
        for start in rng.sample(window_starts, 5)
    ]
    tables_dir = write_tables(tmp_path, alert_history=alerts + alerts[:99])
    pairs_df = find_co_alerting_pairs(distinct_alerts(Tables(spark, tables_dir).alerts))
    pairs_df.explain()
    assert "FlatMapGroupsInArrow" in capsys.readouterr().out
    assert_matches_sql(
        pairs_df.toArrow(), tables_dir, sql.load_statement("co_alert_pairs")
    )


@pytest.mark.parametrize("site_wide", [0, 2])
def test_shuffle_size_scales_with_alert_count_not_pair_count(
    spark, tmp_path, capsys, site_wide
):
    ciks = range(1200)
    days = [utc_datetime("00:00:00") + timedelta(days=n) for n in range(4)]
    alerts = [
        alert_row(day + timedelta(hours=1 + cik % 20), cik)
        for cik in ciks
        for day in days
    ]
    alerts += [alert_row(day, cik) for cik in ciks for day in days[:site_wide]]
    tables_dir = write_tables(tmp_path, alert_history=alerts)
    pairs_df = find_co_alerting_pairs(distinct_alerts(Tables(spark, tables_dir).alerts))
    assert_matches_sql(
        pairs_df.toArrow(), tables_dir, sql.load_statement("co_alert_pairs")
    )
    pairs_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert len(alerts) <= sum(map(float, shuffle_row_counts)) <= 10 * len(alerts)
