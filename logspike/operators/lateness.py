"""Identify late-arriving requests in a recorded feed and measure their impact on the live job.

A job with a one-second trigger closes a window in the second it first receives a request whose
event time is at least the allowed delay past the window's end. Requests for that window that
arrive in a later second are late.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    stack,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from logspike.functions import clock
from logspike.operators.alerts import as_live_counts, filter_spiking_windows
from logspike.operators.joins import broadcast_if_small
from logspike.operators.ordered import max_before, with_session_start
from logspike.rule import STANDARD_RULE, WINDOW_SECONDS, AlertRule
from logspike.workspace import materialize


def with_lateness(requests: DataFrame, rule: AlertRule = STANDARD_RULE) -> DataFrame:
    """Add ``window_start`` and a ``late`` flag to requests that have an ``arrived_at`` column."""
    with_close_times = _with_window_close_times(
        requests, [rule.delay_seconds], rule.window_seconds
    )
    return with_close_times.withColumn("late", _is_late(rule.delay_seconds)).drop(
        "closings"
    )


def sweep_delays(
    requests: DataFrame, delays: Sequence[int], window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count the dropped requests and the affected and fully lost windows per watermark delay."""
    late_counts = array(*(count_if(_is_late(delay)) for delay in delays))
    windows = (
        _with_window_close_times(requests, delays, window_seconds)
        .groupBy("window_start", "cik")
        .agg(count("*").alias("cnt"), late_counts.alias("late"))
    )
    delay_metrics = [
        struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum("cnt")).alias("requests"),
            zeroifnull(F.sum(get("late", index))).alias("late_requests"),
            count_if(get("late", index) > 0).alias("affected_windows"),
            count_if(get("late", index) == col("cnt")).alias("lost_windows"),
        )
        for index, delay in enumerate(delays)
    ]
    return windows.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def reconcile_alerts(
    requests: DataFrame, baseline: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Recompute alerts from the complete log. ``requests`` must come from :func:`with_lateness`.

    ``action`` compares each alert with the live job's on-time result: the job missed the alert
    (inserted), undercounted it (corrected), or counted it correctly (confirmed).
    """
    counts = requests.groupBy("window_start", "cik").agg(
        count("*").alias("cnt"),
        (count("*") - count_if("late")).alias("on_time_count"),
    )
    action = (
        when(col("on_time_count") <= col("big_cnt"), "inserted")
        .when(col("on_time_count") == col("stream_count"), "confirmed")
        .otherwise("corrected")
    )
    return as_live_counts(filter_spiking_windows(counts, baseline, rule)).select(
        "stream_start",
        "cik",
        "stream_count",
        "on_time_count",
        "big_cnt",
        action.alias("action"),
    )


def as_original_alerts(reconciled: DataFrame) -> DataFrame:
    """Revert reconciled alerts to their state before late requests were counted."""
    return reconciled.filter(col("action") != "inserted").withColumns(
        {"stream_count": col("on_time_count"), "action": lit("confirmed")}
    )


def find_partition_stalls(
    requests: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Find consecutive windows where one partition was mostly late and the rest mostly on time.

    The live job silently undercounts these windows because the other partitions advance the
    watermark. A single late request does not count as a stall. ``requests`` must come from
    :func:`with_lateness`.
    """
    window_spec = Window.partitionBy("window_start")
    other_count, other_late_count = (
        F.sum(name).over(window_spec) - col(name) for name in ("cnt", "late")
    )
    is_lagging = (2 * col("late") > col("cnt")) & (2 * other_late_count < other_count)
    stalled_windows = (
        requests.groupBy("partition_id", "window_start")
        .agg(count("*").alias("cnt"), count_if("late").alias("late"))
        .withColumn("behind", is_lagging)
        .filter("behind")
        .withColumn("first_time", col("window_start"))
        .withColumn("last_time", clock.add_seconds("window_start", rule.window_seconds))
    )
    return (
        with_session_start(stalled_windows, ["partition_id"], gap_seconds=0)
        .groupBy("partition_id", col("session_start").alias("stall_start"))
        .agg(
            F.max("last_time").alias("stall_end"),
            count("*").alias("windows"),
            F.sum("cnt").alias("requests"),
            F.sum("late").alias("late_requests"),
        )
        .filter(col("late_requests") > 1)
    )


def _is_late(delay: int) -> Column:
    return coalesce(unix_seconds("arrived_at") > col("closings")[delay], lit(False))


def _with_window_close_times(
    requests: DataFrame, delays: Sequence[int], window_seconds: int
) -> DataFrame:
    """Join each request to its window's close times.

    The close times have one row per window, so they can usually be broadcast. The requests are
    scanned twice rather than materialized, since the first pass keeps only one row per second.
    """
    close_times = materialize(_window_close_times(requests, delays, window_seconds))
    windowed = requests.withColumn(
        "window_start", clock.window_start("event_time", window_seconds)
    )
    return windowed.join(
        broadcast_if_small(close_times, close_times.count()), "window_start"
    )


def _window_close_times(
    requests: DataFrame, delays: Sequence[int], window_seconds: int
) -> DataFrame:
    """Compute ``closings`` per ``window_start``: a map from delay to close time in Unix seconds."""
    first_arrivals = requests.groupBy("event_time").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    # A request closes all windows before the one containing its watermark (event time minus
    # delay). Its own window also needs a row, even if no request's watermark falls in it.
    watermark_window = clock.window_start(
        clock.add_seconds("event_time", -col("delay")), window_seconds
    )
    event_window = clock.window_start("event_time", window_seconds)
    window_arrivals = stack(
        lit(2), watermark_window, unix_seconds("arrived_at"), event_window, lit(None)
    )
    # Negate both times so the earliest arrival among later windows becomes a prefix maximum.
    negated_arrivals = (
        first_arrivals.withColumn("delay", explode(lit(list(delays))))
        .select("delay", window_arrivals.alias("window_start", "arrival"))
        .groupBy("delay", "window_start")
        .agg(F.max(-col("arrival")).alias("earliness"))
        .withColumn("position", -unix_seconds("window_start"))
    )
    close_time_by_delay = map_from_entries(
        collect_list(struct("delay", -col("max_before")))
    )
    prefix_maxima = max_before(
        negated_arrivals, "delay", "position", "earliness", depth=1
    )
    return prefix_maxima.groupBy("window_start").agg(
        close_time_by_delay.alias("closings")
    )
