"""Aggregate requests into time series.

Counting mitigates skew from hot keys: it uses map-side aggregation and reduces even the busiest
company to one row per window. Downstream per-company work is bounded by the number of windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from logspike.functions import clock
from logspike.operators.parsing import parse_timestamped_requests, parse_valid_requests
from logspike.rule import WINDOW_SECONDS, validate_window


def count_windows(
    requests: DataFrame, window_seconds: int = WINDOW_SECONDS, key: str = "cik"
) -> DataFrame:
    """Count requests as ``cnt`` by ``window_start`` and ``key``. Requires ``event_time``."""
    validate_window(window_seconds)
    start = clock.window_start("event_time", window_seconds).alias("window_start")
    return requests.groupBy(start, key).agg(count("*").alias("cnt"))


def count_company_windows(
    lines: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Parse raw log lines and count valid requests per window and company."""
    return count_windows(parse_valid_requests(lines), window_seconds)


def count_all_windows(
    lines: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count raw log lines per window and company, grouping unparseable CIKs under null."""
    return count_windows(parse_timestamped_requests(lines, "cik"), window_seconds)


def with_window_end(
    counts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add ``window_end`` to window counts."""
    end = clock.add_seconds("window_start", window_seconds).alias("window_end")
    return counts.select("window_start", end, "cik", "cnt")


def count_daily_requests(requests: DataFrame) -> DataFrame:
    """Count ``requests`` by ``log_date`` and ``cik``."""
    day = clock.utc_date("event_time").alias("log_date")
    return requests.groupBy(day, "cik").agg(count("*").alias("requests"))
