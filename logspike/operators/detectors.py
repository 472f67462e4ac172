"""Alternative spike detectors for live windows, and tools for tuning the standard rule.

``live`` and ``history`` are window counts (see :mod:`logspike.operators.counts`).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    lit,
    median,
    posexplode,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
    zeroifnull,
)

from logspike.functions import clock, fields
from logspike.operators.alerts import as_live_counts, with_baseline
from logspike.operators.baseline import group_by_slot, slot_means, with_slot
from logspike.rule import (
    STANDARD_RULE,
    TOLERANCE,
    WINDOW_SECONDS,
    AlertRule,
    validate_window,
)
from logspike.workspace import materialize

_ALERT_COLUMNS = ("stream_start", "cik", "stream_count")

# Target number of windows, across all lengths, that one sweep task sorts and aggregates in memory.
_WINDOWS_PER_TASK = 1_000_000


def above_slot_mean(
    live: DataFrame,
    history: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    keys: Sequence[str] = ("cik",),
) -> DataFrame:
    """Apply the standard rule by ``keys`` and return the spiking live rows with ``avg_cnt``."""
    joined = _filter_candidate_windows(live, rule.factor).join(
        slot_means(history, *keys), ["slot", *keys]
    )
    return as_live_counts(joined.filter(col("cnt") > rule.factor * col("avg_cnt")))


def day_type_alerts(
    live: DataFrame, history: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Detect spikes using separate baselines for weekends and weekdays."""
    is_weekend = weekday(clock.utc_date("window_start")) >= 5
    day_type = {"day_type": when(is_weekend, "weekend").otherwise("weekday")}
    alerts = above_slot_mean(
        live.withColumns(day_type),
        history.withColumns(day_type),
        rule,
        ["cik", "day_type"],
    )
    return alerts.select("stream_start", "cik", "day_type", "stream_count", "avg_cnt")


def z_score_alerts(
    live: DataFrame, history: DataFrame, limit: float = 4.0
) -> DataFrame:
    """Return windows more than ``limit`` standard deviations above their slot's mean.

    Inactive days count as zeros, but no rows are generated for them: the variance over all days
    is derived from the active days' statistics and their share of all days. The score uses a
    minimum standard deviation of 1.
    """
    history = materialize(history)
    slot_stats = group_by_slot(history, "cik").agg(
        count("*").alias("active_days"),
        avg("cnt").alias("active_mean"),
        var_pop("cnt").alias("active_variance"),
    )
    active_share = try_divide("active_days", "history_days")
    variance = active_share * (
        col("active_variance") + (1 - active_share) * col("active_mean") ** 2
    )
    z_score = (col("stream_count") - col("mean_cnt")) / greatest("std_cnt", lit(1.0))
    return (
        as_live_counts(
            _filter_candidate_windows(live, limit).join(
                slot_stats, ["slot", "cik"], "left"
            )
        )
        .withColumn("history_days", _count_distinct_days(history))
        .filter(col("history_days") > 0)
        .select(
            *_ALERT_COLUMNS,
            zeroifnull(active_share * col("active_mean")).alias("mean_cnt"),
            zeroifnull(sqrt(variance)).alias("std_cnt"),
        )
        .withColumn("score", z_score)
        .filter(col("score") - limit > TOLERANCE)
    )


def above_median_alerts(
    live: DataFrame, history: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Detect spikes against the slot's exact median. ``masked`` flags those the mean would miss."""
    slot_stats = group_by_slot(history, "cik").agg(
        median("cnt").alias("median_cnt"), avg("cnt").alias("avg_cnt")
    )
    is_masked = col("stream_count") <= rule.factor * col("avg_cnt")
    return (
        as_live_counts(
            _filter_candidate_windows(live, rule.factor).join(
                slot_stats, ["slot", "cik"]
            )
        )
        .filter(col("stream_count") > rule.factor * col("median_cnt"))
        .select(*_ALERT_COLUMNS, "median_cnt", "avg_cnt", is_masked.alias("masked"))
    )


def count_readers(
    requests: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count distinct non-crawler clients with a 2xx response, per window and company."""
    start = clock.window_start("event_time", window_seconds).alias("window_start")
    successful_requests = requests.filter(
        fields.is_reader() & col("code").between(200, 299)
    )
    readers = successful_requests.select(start, "cik", "ip").distinct()
    return readers.groupBy("window_start", "cik").agg(count("*").alias("cnt"))


def count_networks(
    requests: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count requests and distinct ``companies_read`` per window and client ``network``."""
    start = clock.window_start("event_time", window_seconds).alias("window_start")
    return (
        requests.select(start, fields.network_prefix(col("ip")).alias("network"), "cik")
        .filter(col("network").isNotNull())
        .groupBy("window_start", "network")
        .agg(count("*").alias("cnt"), count_distinct("cik").alias("companies_read"))
    )


def fallback_alerts(
    live: DataFrame, baseline: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Detect spikes in windows with no baseline row, which the standard rule never flags.

    The expected count is the company's mean over its other slots or, if the company has no
    baseline at all, the mean of all companies in that slot. ``basis`` records which was used.
    """
    valid_baseline = baseline.filter(col("cik").isNotNull())
    company_means = valid_baseline.groupBy("cik").agg(
        avg("avg_cnt").alias("company_mean")
    )
    site_means = valid_baseline.groupBy("start_time", "end_time").agg(
        avg("avg_cnt").alias("slot_mean")
    )
    basis = when(col("company_mean").isNotNull(), "company").otherwise("slot")
    return (
        as_live_counts(with_baseline(live, baseline, rule, "left"))
        .filter(col("avg_cnt").isNull())
        .join(company_means, "cik", "left")
        .join(site_means, ["start_time", "end_time"], "left")
        .select(
            *_ALERT_COLUMNS,
            coalesce("company_mean", "slot_mean").alias("expected_cnt"),
            basis.alias("basis"),
        )
        .filter(col("stream_count") - rule.factor * col("expected_cnt") > TOLERANCE)
    )


def surge_adjusted_alerts(
    live: DataFrame, history: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return standard alerts, flagging those that hold after adjusting for site-wide ``surge``."""
    live, history = materialize(live), materialize(history)
    live_totals, history_totals = (
        counts.groupBy("window_start").agg(F.sum("cnt").alias("cnt"))
        for counts in (live, history)
    )
    surges = as_live_counts(
        with_slot(live_totals).join(slot_means(history_totals), "slot")
    ).select("stream_start", (col("stream_count") / col("avg_cnt")).alias("surge"))
    adjusted_ratio = col("stream_count") / col("avg_cnt") / greatest("surge", lit(1.0))
    return (
        above_slot_mean(live, history, rule)
        .join(surges, "stream_start")
        .select(
            *_ALERT_COLUMNS, "avg_cnt", "surge", adjusted_ratio.alias("adjusted_ratio")
        )
        .withColumn("company_specific", col("adjusted_ratio") - rule.factor > TOLERANCE)
    )


def drop_alerts(
    requests: DataFrame, history: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return closed windows where a company's count falls below ``1 / factor`` of its slot mean.

    Only companies that were active in the slot on most days of the history are checked. Windows
    with no live ``requests`` at all are treated as an outage and skipped.
    """
    start = clock.window_start("event_time", rule.window_seconds).alias("window_start")
    live = materialize(
        requests.groupBy(start, "cik").agg(
            count("*").alias("cnt"), F.max("event_time").alias("last_time")
        )
    )
    history = materialize(history)
    closes_at = clock.add_seconds(
        "window_start", rule.window_seconds + rule.delay_seconds
    )
    windows = live.select("window_start").distinct()
    closed_windows = windows.filter(closes_at <= live.agg(F.max("last_time")).scalar())
    active_slots = slot_means(history, "cik").filter(
        2 * col("active_days") > _count_distinct_days(history)
    )
    expected = with_slot(closed_windows).join(active_slots, "slot")
    return (
        as_live_counts(
            expected.join(live, ["window_start", "cik"], "left").fillna({"cnt": 0})
        )
        .filter(rule.factor * col("stream_count") < col("avg_cnt"))
        .select(*_ALERT_COLUMNS, "active_days", "avg_cnt")
    )


def backtest(
    counts: DataFrame, rule: AlertRule = STANDARD_RULE, lookback_days: int = 14
) -> DataFrame:
    """Return the alerts the rule would raise with a baseline of the prior ``lookback_days``."""
    day = unix_date(clock.utc_date("window_start"))
    lookback = (
        Window.partitionBy("cik", "slot").orderBy(day).rangeBetween(-lookback_days, -1)
    )
    rolling_stats = with_slot(counts).withColumns(
        {
            "history_days": count("*").over(lookback),
            "avg_cnt": avg("cnt").over(lookback),
        }
    )
    alerts = as_live_counts(
        rolling_stats.filter(col("cnt") > rule.factor * col("avg_cnt"))
    )
    return alerts.select(*_ALERT_COLUMNS, "history_days", "avg_cnt")


def sweep_thresholds(
    live: DataFrame,
    history: DataFrame,
    window_lengths: Sequence[int],
    factors: Sequence[int],
    rows: int | None = None,
) -> DataFrame:
    """Count the alerts each window length and factor would raise, one row per combination.

    The input window length must divide all ``window_lengths``. The counts are scanned once, with
    all factors evaluated as columns. ``rows`` is the estimated input row count and determines the
    number of partitions. If omitted, it is computed with an extra scan.
    """
    rows = live.count() + history.count() if rows is None else rows
    parallelism = live.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(rows * len(window_lengths) / _WINDOWS_PER_TASK)
    )
    alert_aggs = (count_if(col("live") > factor * col("usual")) for factor in factors)
    per_company = (
        _compare_at_lengths(live, history, window_lengths, num_partitions)
        .groupBy("window_seconds", "cik")
        .agg(
            count("*").alias("windows"),
            count("usual").alias("matched"),
            array(*alert_aggs).alias("hits"),
        )
    )
    lengths_df = live.sparkSession.range(1).select(
        _explode_window_lengths(window_lengths)
    )
    per_factor = per_company.unionByName(lengths_df, allowMissingColumns=True).select(
        "*", posexplode(lit(list(factors))).alias("index", "factor")
    )
    alert_count = get("hits", "index")
    return per_factor.groupBy("window_seconds", "factor").agg(
        zeroifnull(F.sum("windows")).alias("windows"),
        zeroifnull(F.sum("matched")).alias("matched"),
        zeroifnull(F.sum(alert_count)).alias("alerts"),
        count_if(alert_count > 0).alias("alerted_companies"),
    )


def _compare_at_lengths(
    live: DataFrame,
    history: DataFrame,
    window_lengths: Sequence[int],
    num_partitions: int,
) -> DataFrame:
    """Compute the ``live`` count and slot mean (``usual``) of each live window at each length.

    The day is split into blocks that all lengths divide, so no slot crosses a ``block`` boundary.
    One shuffle by company and block therefore serves every length, and blocks without live
    traffic are filtered out early. ``num_partitions`` is explicit because Spark would size
    partitions by the compressed counts, which are much smaller than their in-memory size.
    """
    for length in window_lengths:
        validate_window(length)
    block = clock.second_of_day(
        clock.window_start("window_start", math.lcm(*window_lengths))
    )
    combined = live.withColumnRenamed("cnt", "live").unionByName(
        history.withColumnRenamed("cnt", "past"), allowMissingColumns=True
    )
    start = clock.window_start("window_start", col("window_seconds")).alias(
        "window_start"
    )
    windows = (
        combined.withColumn("block", block)
        .repartition(num_partitions, "cik", "block")
        .withColumn(
            "is_live", count("live").over(Window.partitionBy("cik", "block")) > 0
        )
        .filter("is_live")
        .select("*", _explode_window_lengths(window_lengths))
        .groupBy("cik", "block", "window_seconds", start)
        .agg(F.sum("live").alias("live"), F.sum("past").alias("past"))
    )
    slot_mean = avg("past").over(
        Window.partitionBy("cik", "block", "window_seconds", "slot")
    )
    return (
        with_slot(windows)
        .withColumn("usual", slot_mean)
        .filter(col("live").isNotNull())
    )


def _explode_window_lengths(window_lengths: Sequence[int]) -> Column:
    return explode(lit(list(window_lengths))).alias("window_seconds")


def _filter_candidate_windows(live: DataFrame, factor: float) -> DataFrame:
    """Prefilter to the few live windows that can exceed ``factor`` times a value of at least 1."""
    return with_slot(live.filter(col("cnt") > factor))


def _count_distinct_days(counts: DataFrame) -> Column:
    return counts.agg(count_distinct(clock.utc_date("window_start"))).scalar()
