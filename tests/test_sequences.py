"""Tests comparing order-dependent operators with sequential Python references on skewed input."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest

from logspike.operators.clients import count_transitions, find_sessions
from logspike.operators.cooldown import apply_cooldown
from tests.builders import WINDOW, utc_datetime, make_df
from tests.compare import assert_rows

SESSION_GAP = timedelta(minutes=30)
REQUESTS_SCHEMA = "ip string, event_time timestamp, line_id long, cik long, crawler int"


@pytest.fixture(scope="module")
def requests() -> list[tuple]:
    """Return requests with gaps near SESSION_GAP; one client sends a third of them in a second."""
    rng = Random(5)
    gaps = [timedelta(seconds=seconds) for seconds in (0, 0, 1, 900, 1799, 1800, 1801)]
    times = [
        (ip, time)
        for ip in "ab"
        for time in accumulate(
            rng.choices(gaps, k=200), initial=utc_datetime("23:59:59")
        )
    ]
    times += [("a", utc_datetime("23:59:59"))] * 200
    line_ids = rng.sample(range(-20_000, 20_000), len(times))
    return sorted((ip, time, line_ids.pop(), rng.randrange(3), 0) for ip, time in times)


def test_transitions_span_block_and_period_boundaries(spark, requests):
    transition_counts = Counter(
        (src, dst)
        for (ip, time, _, src, _), (next_ip, next_time, _, dst, _) in pairwise(requests)
        if ip == next_ip and next_time - time <= SESSION_GAP and src != dst
    )
    result_df = count_transitions(make_df(spark, requests, REQUESTS_SCHEMA))
    assert_rows(
        result_df, [(*pair, weight) for pair, weight in transition_counts.items()]
    )


def test_sessions_span_period_and_day_boundaries(spark, requests):
    boundaries = (
        a[0] != b[0] or b[1] - a[1] > SESSION_GAP for a, b in pairwise(requests)
    )
    expected = []
    for _, session in groupby(
        zip(accumulate(boundaries, initial=0), requests), lambda pair: pair[0]
    ):
        ips, times, _, ciks, _ = zip(*(request for _, request in session))
        expected.append((ips[0], times[0], times[-1], len(times), len(set(ciks))))
    assert_rows(find_sessions(make_df(spark, requests, REQUESTS_SCHEMA)), expected)


@pytest.mark.parametrize("pause_minutes", [35, 2000])
def test_continuous_alerts_notify_once_per_cooldown(spark, pause_minutes):
    times = [utc_datetime("00:00:00") + n * WINDOW for n in range(1200) if n % 97]
    expected = []
    for count, time in enumerate(times):
        if expected and time - expected[-1][1] < timedelta(minutes=pause_minutes):
            expected[-1][3] += 1
        else:
            expected.append([1, time, count, 0])
    rows = [(1, time, count) for count, time in enumerate(times)]
    alerts_df = make_df(
        spark, rows, "cik long, stream_start timestamp, stream_count long"
    )
    assert_rows(apply_cooldown(alerts_df, 60 * pause_minutes), expected)
