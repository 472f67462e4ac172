"""Tests that approximate aggregates match exact results within their error bounds."""

import math

import pytest

from logspike.operators.sketches import estimate_distinct, find_heavy_hitters
from tests.compare import fetch_sql_rows, parametrize_queries, collect_sorted_rows

WEEKLY_REACH_SQL = """-- uses: archive_requests
WITH visits AS (SELECT * FROM archive_requests WHERE ip <> '')
SELECT log_date, cik, count(*), (
    SELECT count(DISTINCT ip) FROM visits w
    WHERE w.cik = v.cik AND w.log_date BETWEEN v.log_date - 6 AND v.log_date
)
FROM visits v GROUP BY log_date, cik
"""
HOURLY_AUDIENCE_SQL = """-- uses: topic_requests
WITH visits AS (
    SELECT *, date_trunc('hour', event_time) AS opens FROM topic_requests WHERE ip <> ''
)
SELECT opens, cik, count(*), count(DISTINCT ip) FROM visits
WHERE opens + INTERVAL 3630 SECOND <= (SELECT max(event_time) FROM visits)
GROUP BY opens, cik
"""
SORTED_COUNTS_SQL = """-- uses: archive_counts
SELECT cik, list(cnt ORDER BY cnt) FROM archive_counts GROUP BY cik
"""
ITEM_COUNTS_SQL = """-- uses: archive_requests
SELECT dimension, item, count(*)
FROM (SELECT ip, cik::VARCHAR AS cik, accession FROM archive_requests)
UNPIVOT (item FOR dimension IN (ip, cik, accession))
WHERE item <> ''
GROUP BY ALL
"""


@parametrize_queries("approx_weekly_reach", "live_approx_audience")
def test_distinct_clients_are_within_tolerance_and_request_counts_are_exact(
    result, folder, name
):
    statement = (
        WEEKLY_REACH_SQL if name == "approx_weekly_reach" else HOURLY_AUDIENCE_SQL
    )
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(folder, statement)}
    estimates = collect_sorted_rows(result)
    assert exact_counts and sorted(row[:3] for row in estimates) == sorted(exact_counts)
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_high_cardinality_estimate_is_within_five_percent(spark):
    [(estimate,)] = collect_sorted_rows(
        spark.range(300_000).agg(estimate_distinct("id"))
    )
    assert estimate == pytest.approx(300_000, rel=0.05)


@parametrize_queries("approx_count_quantiles")
def test_quantiles_are_observed_counts_within_rank_error(result, folder):
    counts_by_cik = dict(fetch_sql_rows(folder, SORTED_COUNTS_SQL))
    estimates = collect_sorted_rows(result)
    assert len(estimates) == len(counts_by_cik)
    for cik, num_windows, *quantiles, max_count in estimates:
        assert (num_windows, max_count) == (
            len(counts_by_cik[cik]),
            counts_by_cik[cik][-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * num_windows), 1)
            assert (
                value
                in counts_by_cik[cik][
                    min_rank - 1 : math.ceil((probability + 0.005) * num_windows)
                ]
            )


@parametrize_queries("approx_heavy_hitters")
def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(
    result, folder
):
    exact_counts = {row[:2]: row[2] for row in fetch_sql_rows(folder, ITEM_COUNTS_SQL)}
    total = sum(
        count for (dimension, _), count in exact_counts.items() if dimension == "cik"
    )
    heavy_hitters = {row[:2]: row[2:] for row in collect_sorted_rows(result)}
    assert {
        item for item, count in exact_counts.items() if count >= 0.002 * total
    } <= heavy_hitters.keys()
    for item, (estimated_count, total_requests) in heavy_hitters.items():
        assert total_requests == total
        assert (
            abs(estimated_count - exact_counts[item])
            <= 0.001 * total
            <= exact_counts[item]
        )


def test_finds_borderline_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    requests_df = spark.range(200_000, numPartitions=2).selectExpr(
        "if(id % 500 = 0, -1, id) AS cik"
    )
    [(_, item, count, total)] = collect_sorted_rows(
        find_heavy_hitters(requests_df, ["cik"])
    )
    assert (item, total) == ("-1", 200_000)
    assert count == pytest.approx(400, abs=100)
