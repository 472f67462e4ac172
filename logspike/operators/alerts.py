"""Apply the alert rule by comparing window counts with a stored baseline.

The baseline can be as large as one row per company and slot, so it gets no broadcast hint. The
join key is unique in the baseline and occurs once a day in the counts, so there is no join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from logspike.functions import clock
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.schemas import BASELINE, BASELINE_KEY


def baseline_slot(rule: AlertRule) -> list[Column]:
    """Return the bounds of the slot containing the midpoint of the window at ``window_start``.

    A tumbling window matches its slot exactly. A sliding window maps to the slot it overlaps most.
    """
    midpoint = clock.second_of_day(
        clock.add_seconds("window_start", rule.window_seconds // 2)
    )
    return clock.slot_bounds(
        midpoint - midpoint % rule.window_seconds, rule.window_seconds
    )


def with_baseline(
    windows: DataFrame,
    baseline: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    how: str = "inner",
) -> DataFrame:
    """Add each window's slot bounds, baseline mean ``avg_cnt`` and threshold ``big_cnt``."""
    return (
        windows.select("*", *baseline_slot(rule))
        .join(baseline.select(BASELINE.names), BASELINE_KEY, how)
        .withColumn("big_cnt", col("avg_cnt") * rule.factor)
    )


def filter_spiking_windows(
    counts: DataFrame, baseline: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Keep windows whose count is strictly above the threshold; drop those without a baseline."""
    return with_baseline(counts, baseline, rule).filter(col("cnt") > col("big_cnt"))


def as_alerts(spikes: DataFrame, rule: AlertRule = STANDARD_RULE) -> DataFrame:
    """Convert spiking windows to the alert table schema."""
    return spikes.select(
        col("window_start").alias("stream_start"),
        clock.add_seconds("window_start", rule.window_seconds).alias("stream_end"),
        col("cik").alias("stream_cik"),
        col("cnt").alias("stream_count"),
        *BASELINE.names,
        "big_cnt",
    )


def classify_windows(
    counts: DataFrame, baseline: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Return every window with its threshold and a ``status``: alert, normal or no_baseline."""
    status = (
        when(col("big_cnt").isNull(), "no_baseline")
        .when(col("stream_count") > col("big_cnt"), "alert")
        .otherwise("normal")
    )
    return as_live_counts(with_baseline(counts, baseline, rule, "left")).select(
        "stream_start",
        "cik",
        "stream_count",
        "avg_cnt",
        "big_cnt",
        status.alias("status"),
    )


def measure_coverage(
    counts: DataFrame, baseline: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Measure how much traffic has a baseline, and so can raise an alert, per hour of the day.

    ``blind_spots`` counts uncovered windows that would alert against the minimum possible mean, 1.
    """
    has_baseline = col("avg_cnt").isNotNull()
    return (
        with_baseline(counts, baseline, rule, "left")
        .groupBy(clock.hour_of_day("window_start").alias("hour_of_day"))
        .agg(
            count("*").alias("windows"),
            count_if(has_baseline).alias("covered_windows"),
            count_if(~has_baseline & (col("cnt") > rule.factor)).alias("blind_spots"),
            F.sum("cnt").alias("requests"),
            (F.sum(col("cnt") * has_baseline.cast("int")) / F.sum("cnt")).alias(
                "covered_share"
            ),
        )
    )


def preview_baseline_swap(
    counts: DataFrame,
    stored: DataFrame,
    rebuilt: DataFrame,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Return the windows that alert against either baseline, with both means.

    ``change`` shows whether the alert is kept, lost or gained when ``rebuilt`` replaces ``stored``.
    """
    joined = counts.select("*", *baseline_slot(rule))
    for col_name, baseline in (
        ("stored_avg_cnt", stored),
        ("rebuilt_avg_cnt", rebuilt),
    ):
        means = baseline.select(*BASELINE_KEY, col("avg_cnt").alias(col_name))
        joined = joined.join(means, BASELINE_KEY, "left")
    was_alert = col("stream_count") > rule.factor * col("stored_avg_cnt")
    is_alert = col("stream_count") > rule.factor * col("rebuilt_avg_cnt")
    change = (
        when(was_alert & is_alert, "kept").when(was_alert, "lost").otherwise("gained")
    )
    return (
        as_live_counts(joined)
        .filter(was_alert | is_alert)
        .select(
            "stream_start", "cik", "stream_count", "stored_avg_cnt", "rebuilt_avg_cnt"
        )
        .withColumn("change", change)
    )


def as_live_counts(counts: DataFrame) -> DataFrame:
    """Rename window count columns to the ``stream_*`` names used in the alert table."""
    return counts.withColumnsRenamed(
        {"window_start": "stream_start", "cnt": "stream_count"}
    )
