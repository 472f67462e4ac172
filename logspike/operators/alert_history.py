"""Analyses of the alert table.

Most take *distinct alerts*: one row per window and company, so even the noisiest company has at
most 288 a day.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    struct,
    trunc,
)

from logspike.functions import clock
from logspike.operators.companies import filter_unmatched_companies
from logspike.operators.ordered import with_session_start
from logspike.operators.similarity import find_similar_sets
from logspike.rule import WINDOW_SECONDS
from logspike.schemas import ALERT_KEY, ALERTS


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Return the maximum ``stream_count`` for each ``stream_start`` and ``cik``."""
    return alerts.groupBy(ALERT_KEY).agg(F.max("stream_count").alias("stream_count"))


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the row with the highest count per key, breaking ties by the other columns ascending."""
    tiebreakers = [
        "avg_cnt",
        "big_cnt",
        "stream_end",
        "stream_cik",
        "start_time",
        "end_time",
    ]
    order = struct(
        bitwise_not("stream_count").alias("descending"), *tiebreakers, "stream_count"
    )
    deduplicated = alerts.groupBy(ALERT_KEY).agg(F.min(order).alias("best"))
    return deduplicated.select(*ALERT_KEY, "best.*").select(ALERTS.names)


def audit_alerts(alerts: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count distinct alerts, exact duplicates and conflicting revisions per day.

    ``unsound_rows`` counts rows with an inconsistent key or window, or a count at or below the
    threshold.
    """
    start = clock.window_start("stream_start", window_seconds)
    start_time, end_time = clock.slot_bounds(clock.second_of_day(start), window_seconds)
    is_invalid = (
        (col("stream_cik") != col("cik"))
        | (col("stream_count") <= col("big_cnt"))
        | (col("stream_start") != start)
        | (col("stream_end") != clock.add_seconds(start, window_seconds))
        | (col("start_time") != start_time)
        | (col("end_time") != end_time)
    )
    distinct_rows = alerts.groupBy(ALERTS.names).agg(count("*").alias("copies"))
    key_count = count_distinct(*ALERT_KEY)
    return distinct_rows.groupBy(
        clock.utc_date("stream_start").alias("alert_date")
    ).agg(
        F.sum("copies").alias("stored_rows"),
        key_count.alias("alerts"),
        (F.sum("copies") - count("*")).alias("repeats"),
        (count("*") - key_count).alias("revisions"),
        F.sum(col("copies") * is_invalid.cast("int")).alias("unsound_rows"),
    )


def find_episodes(alerts: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Merge each company's consecutive distinct alerts, first within days and then across days."""
    peak = struct(bitwise_not("stream_count"), "stream_start", "stream_count")
    intervals = alerts.select(
        "cik",
        clock.utc_date("stream_start").alias("day"),
        col("stream_start").alias("first_time"),
        col("stream_start").alias("last_time"),
        lit(1).alias("alerts"),
        col("stream_count").alias("requests"),
        peak.alias("peak"),
    )
    for keys in (["cik", "day"], ["cik"]):
        intervals = (
            with_session_start(intervals, keys, window_seconds)
            .groupBy(*keys, "session_start")
            .agg(
                F.max("last_time").alias("last_time"),
                F.sum("alerts").alias("alerts"),
                F.sum("requests").alias("requests"),
                F.min("peak").alias("peak"),
            )
            .withColumnRenamed("session_start", "first_time")
        )
    return intervals.select(
        "cik",
        col("first_time").alias("episode_start"),
        clock.add_seconds("last_time", window_seconds).alias("episode_end"),
        "alerts",
        "requests",
        col("peak.stream_count").alias("peak_count"),
        col("peak.stream_start").alias("peak_start"),
    )


def summarize_unlisted_companies(alerts: DataFrame, companies: DataFrame) -> DataFrame:
    """Summarize distinct alerts for each company missing from the ticker list."""
    summary = alerts.groupBy("cik").agg(
        count("*").alias("alerts"),
        F.max("stream_count").alias("peak_count"),
        F.min("stream_start").alias("first_start"),
        F.max("stream_start").alias("last_start"),
    )
    return filter_unmatched_companies(summary, companies)


def roll_up_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate distinct alerts by month and company, by each alone, and overall."""
    daily = alerts.groupBy(clock.utc_date("stream_start").alias("day"), "cik").agg(
        count("*").alias("alerts"),
        F.sum("stream_count").alias("requests"),
        F.max("stream_count").alias("peak_count"),
    )
    levels = lit(["month_company", "month", "company", "all"])
    totals = (
        daily.withColumn("month_start", trunc("day", "month"))
        .cube("month_start", "cik")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("alerts").alias("alerts"),
            count_distinct("day").alias("alert_days"),
            F.sum("requests").alias("requests"),
            F.max("peak_count").alias("peak_count"),
        )
    )
    return totals.select(
        "level", "month_start", "cik", "alerts", "alert_days", "requests", "peak_count"
    )


def find_co_alerting_pairs(
    alerts: DataFrame, min_overlap: Fraction = Fraction(1, 20), min_days: int = 3
) -> DataFrame:
    """Find all company pairs whose distinct alerts co-occur on at least ``min_days`` days.

    ``overlap``, the Jaccard similarity of their alert windows, must be at least ``min_overlap``.
    """
    members = alerts.select(
        col("cik").alias("owner"),
        col("stream_start").alias("item"),
        clock.utc_date("stream_start").alias("group"),
    )
    return find_similar_sets(members, min_overlap, min_groups=min_days).select(
        col("owner_a").alias("cik_a"),
        col("owner_b").alias("cik_b"),
        col("shared_items").alias("shared_windows"),
        col("shared_groups").alias("shared_days"),
        col("size_a").alias("alerts_a"),
        col("size_b").alias("alerts_b"),
        col("similarity").alias("overlap"),
    )
