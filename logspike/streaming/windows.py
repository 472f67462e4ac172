"""Event-time window aggregations on a stream of requests.

A window closes once any request's event time is ``delay_seconds`` past its end. It is then emitted once
and its state is evicted. Late requests are dropped if their window has closed and counted otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window

from logspike.functions.clock import HOUR
from logspike.functions.fields import is_crawler
from logspike.operators.sketches import estimate_distinct
from logspike.rule import STANDARD_RULE, AlertRule


def with_watermark(requests: DataFrame, rule: AlertRule) -> DataFrame:
    """Add a watermark on ``event_time`` using the rule's delay."""
    return requests.withWatermark("event_time", f"{rule.delay_seconds} seconds")


def event_window(window_seconds: int, slide_seconds: int | None = None) -> Column:
    """Return the event-time ``window`` struct. With sliding windows, a request falls into several."""
    return F.window(
        "event_time",
        f"{window_seconds} seconds",
        f"{slide_seconds or window_seconds} seconds",
    )


def count_closed_windows(
    requests: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Emit ``window_start``, ``cik`` and ``cnt`` for each window as it closes."""
    window = event_window(rule.window_seconds, slide_seconds)
    return _count_by_window(with_watermark(requests, rule).select(window, "cik"))


def count_distinct_in_closed_windows(
    requests: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Like :func:`count_closed_windows`, but deduplicate requests by raw ``value``.

    Deduplication state is keyed by window rather than event time, so it is evicted exactly when
    the window closes and a late line for an open window still counts. Unlike ``dropDuplicates``,
    an aggregation combines duplicates map-side, before the shuffle.
    """
    window = event_window(rule.window_seconds)
    return _count_by_window(
        with_watermark(requests, rule).groupBy(window, "cik", "value").count()
    )


def _count_by_window(windowed_df: DataFrame) -> DataFrame:
    counts = windowed_df.groupBy("window", "cik").agg(count("*").alias("cnt"))
    return counts.select(col("window.start").alias("window_start"), "cik", "cnt")


def sessionize_bursts(
    requests: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    gap_seconds: int = 60,
    min_requests: int = 10,
) -> DataFrame:
    """Sessionize requests per company, splitting on gaps over ``gap_seconds``, and emit closed bursts.

    Requests in the same second are aggregated before the shuffle, and an open session uses one
    state row regardless of its duration.
    """
    bursts = (
        with_watermark(requests, rule)
        .groupBy("cik", session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("requests"),
            count_if(is_crawler()).alias("crawler_requests"),
        )
    )
    return bursts.filter(col("requests") >= min_requests).drop("session_window")


def estimate_hourly_audiences(
    requests: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Count requests and estimate distinct clients per company and hour, with one sketch each as state."""
    return (
        with_watermark(requests.filter(col("ip") != ""), rule)
        .groupBy(event_window(HOUR), "cik")
        .agg(count("*").alias("requests"), estimate_distinct("ip").alias("clients"))
        .select(col("window.start").alias("hour_start"), "cik", "requests", "clients")
    )
