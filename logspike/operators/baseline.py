"""Baselines: each company's mean request count in each time slot of the day.

A slot's mean is taken over the days on which the company had requests in it. Inactive days have no
window count, so they never lower the mean, and ``avg_cnt`` is at least 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.group import GroupedData

from logspike.functions import clock
from logspike.rule import STANDARD_RULE, WINDOW_SECONDS, AlertRule
from logspike.schemas import BASELINE_KEY


def with_slot(counts: DataFrame) -> DataFrame:
    """Add ``slot``, the second of the day at which the window starts."""
    return counts.withColumn("slot", clock.second_of_day("window_start"))


def group_by_slot(counts: DataFrame, *keys: str) -> GroupedData:
    """Group window counts by slot and ``keys``. Each group has at most one row per day."""
    return with_slot(counts).groupBy("slot", *keys)


def slot_means(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute ``active_days`` and ``avg_cnt`` by ``slot`` and ``keys``."""
    return group_by_slot(counts, *keys).agg(
        F.count("*").alias("active_days"), avg("cnt").alias("avg_cnt")
    )


def label_slots(df: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Replace ``slot`` with the baseline key columns ``start_time`` and ``end_time``."""
    return df.select(*clock.slot_bounds(col("slot"), window_seconds), "*").drop("slot")


def learn_baseline(
    counts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute a baseline from window counts, in the baseline table schema."""
    return label_slots(slot_means(counts, "cik"), window_seconds).drop("active_days")


def extend_baseline(
    baseline: DataFrame, counts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Incrementally update a running baseline with new window counts.

    Each row tracks its distinct active ``dates``, so a window whose lines arrive in several
    batches still counts as one active day.
    """
    batch = group_by_slot(counts, "cik").agg(
        F.sum("cnt").alias("requests"),
        collect_list(clock.utc_date("window_start")).alias("dates"),
    )
    joined = _join_baselines(
        baseline, label_slots(batch, window_seconds), "requests", "dates"
    )
    requests = zeroifnull("old_requests") + zeroifnull("new_requests")
    dates = coalesce(array_union("old_dates", "new_dates"), "old_dates", "new_dates")
    return (
        joined.select(*BASELINE_KEY, requests.alias("requests"), dates.alias("dates"))
        .withColumn("active_days", size("dates").cast("long"))
        .withColumn("avg_cnt", col("requests") / col("active_days"))
    )


def merge_baselines(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Upsert rebuilt means into the stored baseline; ``action`` is inserted, updated or kept."""
    old = col("old_avg_cnt")
    new = col("new_avg_cnt")
    action = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return _join_baselines(stored, rebuilt, "avg_cnt").select(
        *BASELINE_KEY,
        coalesce(new, old).alias("avg_cnt"),
        old.alias("previous_avg_cnt"),
        action.alias("action"),
    )


def measure_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Measure drift between two baselines per company: 0 if equal, 1 if they share no slot."""
    old = zeroifnull("old_avg_cnt")
    new = zeroifnull("new_avg_cnt")
    return (
        _join_baselines(stored, rebuilt, "avg_cnt")
        .filter(col("cik").isNotNull())
        .groupBy("cik")
        .agg(
            F.count("old_avg_cnt").alias("stored_slots"),
            F.count("new_avg_cnt").alias("rebuilt_slots"),
            F.count(col("old_avg_cnt") + col("new_avg_cnt")).alias("shared_slots"),
            F.sum(old).alias("stored_total"),
            F.sum(new).alias("rebuilt_total"),
            try_divide(F.sum(F.abs(old - new)), F.sum(old) + F.sum(new)).alias("drift"),
        )
    )


def learn_spike_free_baseline(
    counts: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Compute a baseline by iteratively removing alerting windows until none remain.

    Slots are independent and hold one count per day, so each converges within its own row and
    the job needs no driver-side loop over the data.
    """
    if rule.factor < 1:
        raise ValueError("a factor below 1 would remove every window")

    def trim_spikes(state: Column, _: Column) -> Column:
        inliers = F.filter(state.kept, lambda count: count <= rule.factor * state.mean)
        mean = aggregate(inliers, lit(0.0), lambda acc, x: acc + x) / size(inliers)
        return when(
            state.peak > rule.factor * state.mean,
            _trim_state(inliers, mean, array_max(inliers), state.passes + 1),
        ).otherwise(state)

    initial = _trim_state(collect_list("cnt"), avg("cnt"), F.max("cnt"), lit(0))
    slots = group_by_slot(counts, "cik").agg(
        initial.alias("all"), F.min("cnt").alias("least")
    )
    # These candidates bound the number of iterations: the mean never falls below the minimum
    # count, and every pass removes at least one of them.
    candidates = F.filter("all.kept", lambda count: count > rule.factor * col("least"))
    trimmed = slots.withColumn(
        "calm", aggregate(candidates, col("all"), trim_spikes)
    ).select(
        "slot",
        "cik",
        col("calm.mean").alias("avg_cnt"),
        size("calm.kept").cast("long").alias("kept_days"),
        (size("all.kept") - size("calm.kept")).cast("long").alias("removed_days"),
        col("calm.passes").alias("rounds"),
    )
    return label_slots(trimmed, rule.window_seconds)


def _trim_state(inliers: Column, mean: Column, peak: Column, passes: Column) -> Column:
    return struct(
        inliers.alias("kept"),
        mean.alias("mean"),
        peak.alias("peak"),
        passes.alias("passes"),
    )


def _join_baselines(old: DataFrame, new: DataFrame, *value_cols: str) -> DataFrame:
    """Full outer join two baselines on null-safe keys, prefixing values with ``old_``/``new_``."""
    join_condition = [
        col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in BASELINE_KEY
    ]
    joined = old.alias("old").join(new.alias("new"), join_condition, "full")
    return joined.select(
        *(coalesce(f"old.{key}", f"new.{key}").alias(key) for key in BASELINE_KEY),
        *(col(f"old.{name}").alias(f"old_{name}") for name in value_cols),
        *(col(f"new.{name}").alias(f"new_{name}") for name in value_cols),
    )
