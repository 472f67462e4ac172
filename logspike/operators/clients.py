"""Analyses of client activity: sessions, request rates and transitions between companies.

One crawler can send a third of all requests. To avoid skew, nothing here sorts or collects all of
a client's requests in a single task.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lag,
    last,
    sequence,
    unix_seconds,
    when,
)

from logspike.functions import clock, fields
from logspike.graphs.edges import to_undirected
from logspike.operators.counts import count_windows
from logspike.operators.ordered import block_index, top_n_per_group, with_session_start
from logspike.operators.similarity import find_similar_sets
from logspike.rule import WINDOW_SECONDS
from logspike.workspace import materialize

VISIT_GAP_SECONDS = 30 * clock.MINUTE


def find_sessions(
    requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each client's requests, splitting on inactivity longer than ``gap_seconds``.

    Requests within a period no longer than the gap always share a session. They are therefore
    pre-aggregated per period, and only each client's periods are sorted.
    """
    period = clock.window_start("event_time", gap_seconds).alias("period")
    activity = materialize(
        requests.filter(col("ip") != "")
        .groupBy("ip", period, "cik")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("requests"),
        )
    )
    periods = activity.groupBy("ip", "period").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    sessions = with_session_start(periods, ["ip"], gap_seconds).drop(
        "first_time", "last_time"
    )
    return (
        activity.join(sessions, ["ip", "period"])
        .groupBy("ip", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("requests").alias("requests"),
            count_distinct("cik").alias("companies_read"),
        )
    )


def find_robots(
    requests: DataFrame,
    max_daily_requests: int = 500,
    max_minute_requests: int = 25,
    max_minute_companies: int = 3,
) -> DataFrame:
    """Find days when a client exceeded a rate limit; ``declared`` flags self-declared crawlers."""
    minute_stats = (
        requests.filter(col("ip") != "")
        .groupBy("ip", clock.window_start("event_time", clock.MINUTE).alias("minute"))
        .agg(
            count("*").alias("requests"),
            count_distinct("cik").alias("companies"),
            bool_or(fields.is_crawler()).alias("declared"),
        )
    )
    daily_stats = minute_stats.groupBy(
        "ip", clock.utc_date("minute").alias("log_date")
    ).agg(
        F.sum("requests").alias("requests"),
        F.max("requests").alias("peak_minute_requests"),
        F.max("companies").alias("peak_minute_companies"),
        bool_or("declared").alias("declared"),
    )
    return daily_stats.filter(
        (col("requests") > max_daily_requests)
        | (col("peak_minute_requests") > max_minute_requests)
        | (col("peak_minute_companies") > max_minute_companies)
    )


def find_polling_clients(
    requests: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find clients that request a company in the same slot on more than half of all days.

    ``slot_share`` is their share of the company's requests in that slot, and so of its baseline.
    Even a continuously active client is first reduced to one row per company and window.
    """
    slot = clock.second_of_day("window_start").alias("slot")
    day = clock.utc_date("window_start")
    counts = materialize(count_windows(requests, window_seconds))
    slot_totals = counts.groupBy("cik", slot).agg(F.sum("cnt").alias("slot_requests"))
    polling_clients = (
        requests.filter(col("ip") != "")
        .withColumn("window_start", clock.window_start("event_time", window_seconds))
        .groupBy("ip", "cik", slot)
        .agg(
            count_distinct("window_start").alias("poll_days"),
            F.max(day).alias("last_date"),
            count("*").alias("requests"),
        )
        .filter(2 * col("poll_days") > counts.agg(count_distinct(day)).scalar())
    )
    return polling_clients.join(slot_totals, ["cik", "slot"]).select(
        "ip",
        "cik",
        clock.format_time_of_day(col("slot")).alias("start_time"),
        "poll_days",
        "last_date",
        "requests",
        (col("requests") / col("slot_requests")).alias("slot_share"),
    )


def count_transitions(
    requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Count reader transitions as a weighted edge list: ``src``, ``dst`` and ``weight``.

    A transition is two consecutive requests from one reader, ordered by time and then ``line_id``,
    for different companies and at most ``gap_seconds`` apart.

    Requests are first sorted within blocks of lines from the same second. Only the blocks are then
    sorted within each period, which keeps window partitions small even for bots. Blocks near the
    end of a period are replicated to the next, where they serve only as predecessors.
    """
    second = col("second")
    is_block_start = col("src").isNull()
    by_block = Window.partitionBy(second, "ip", "block").orderBy("line_id")
    block_frame = by_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    visits = (
        requests.filter(fields.is_reader())
        .withColumns(
            {"second": unix_seconds("event_time"), "block": block_index("line_id")}
        )
        .withColumns(
            {"src": lag("cik").over(by_block), "last": last("cik").over(block_frame)}
        )
        .filter(~col("src").eqNullSafe(col("cik")))
    )

    period_seconds = 6 * gap_seconds
    event_period = floor(second / period_seconds)
    overlap_end = when(is_block_start, second + gap_seconds).otherwise(second)
    # Requests whose predecessor is already known stay partitioned by block.
    keys = ["ip", "period", when(~is_block_start, col("block"))]
    # Leading with a hash lets the sort compare integers instead of IPs with common prefixes.
    by_period = Window.partitionBy(F.hash(*keys), *keys).orderBy(second, "block")
    within_gap = second - lag(second).over(by_period) <= gap_seconds
    return (
        visits.withColumn(
            "period",
            explode(sequence(event_period, floor(overlap_end / period_seconds))),
        )
        .withColumn(
            "src", coalesce("src", when(within_gap, lag("last").over(by_period)))
        )
        .filter((col("period") == event_period) & (col("src") != col("cik")))
        .groupBy("src", col("cik").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def find_closest_peers(transitions: DataFrame, per_company: int = 5) -> DataFrame:
    """Return each company's top peers by number of transitions in either direction."""
    edges = to_undirected(transitions).toDF("cik", "peer_cik", "moves")
    top_peers = top_n_per_group(
        edges, ["cik"], [desc("moves"), "peer_cik"], per_company
    )
    return top_peers.select("cik", "position", "peer_cik", "moves")


def find_overlapping_audiences(
    requests: DataFrame, threshold: Fraction = Fraction(3, 10), min_clients: int = 5
) -> DataFrame:
    """Find all company pairs whose reader sets have exact Jaccard similarity >= ``threshold``."""
    members = (
        requests.filter(fields.is_reader())
        .select(col("cik").alias("owner"), col("ip").alias("item"))
        .distinct()
        .withColumn("group", col("item"))
    )
    # Minimum intersection size needed to reach the threshold, even for the smallest allowed sets.
    min_shared = math.ceil(2 * min_clients * threshold / (1 + threshold))
    return find_similar_sets(members, threshold, min_shared, min_clients).select(
        col("owner_a").alias("cik_a"),
        col("owner_b").alias("cik_b"),
        col("size_a").alias("clients_a"),
        col("size_b").alias("clients_b"),
        "similarity",
    )
