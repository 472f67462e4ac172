"""Tests comparing EWMA levels with a sequential, window-by-window reference implementation."""

from datetime import timedelta
from random import Random

import pytest

from logspike.rule import STANDARD_RULE, TOLERANCE
from logspike.streaming.adaptive import (
    ADAPTIVE_ALERTS_SCHEMA,
    LEVELS_SCHEMA,
    update_ewma_levels,
)
from tests.builders import WINDOW, utc_datetime, make_df
from tests.compare import assert_rows

COUNTS_SCHEMA = "window_start timestamp, cik long, cnt long"


def reference_ewma_levels(
    counts: list[tuple], initial_levels: dict[int, float], smoothing: float
) -> tuple:
    levels, alerts = dict(initial_levels), []
    for window_start, cik, count in sorted(counts):
        level = levels.setdefault(cik, float(count))
        if count - STANDARD_RULE.factor * level > TOLERANCE:
            alerts.append((window_start, cik, count, level))
        levels[cik] = (1 - smoothing) * level + smoothing * count
    return levels.items(), alerts


@pytest.mark.parametrize("smoothing", [0.0, 0.01, 0.25, 1.0])
def test_ewma_over_multi_month_backlog_matches_sequential_reference(spark, smoothing):
    rng = Random(1)
    total_windows = timedelta(days=90) // WINDOW
    active_windows_by_cik = {1: total_windows, 2: 400, 3: 30, 4: 1}
    counts = [
        (
            utc_datetime("00:00:00") + window_index * WINDOW,
            cik,
            rng.choice([1, 1, 1, 1, 1, 2, 4, 9, 300]),
        )
        for cik, num_windows in active_windows_by_cik.items()
        for window_index in rng.sample(range(total_windows), num_windows)
    ]
    initial_levels = {2: 0.5, 5: 7.0}
    levels_df, alerts_df = update_ewma_levels(
        make_df(spark, counts, COUNTS_SCHEMA),
        make_df(spark, initial_levels.items(), LEVELS_SCHEMA),
        STANDARD_RULE,
        smoothing,
    )
    expected_levels, expected_alerts = reference_ewma_levels(
        counts, initial_levels, smoothing
    )
    assert expected_alerts
    assert_rows(levels_df, expected_levels)
    assert_rows(alerts_df.select(ADAPTIVE_ALERTS_SCHEMA.names), expected_alerts)
