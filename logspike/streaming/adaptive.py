"""Adaptive alerts using an exponentially weighted moving average (EWMA), with no batch baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from logspike.functions import clock
from logspike.operators.parsing import parse_valid_requests
from logspike.rule import STANDARD_RULE, TOLERANCE, AlertRule
from logspike.schemas import BIGINT, DOUBLE, TIMESTAMP, schema
from logspike.sources.alert_tables import AlertTable
from logspike.sources.versions import VersionedTable
from logspike.streaming.runner import StreamJob, foreach_cached_batch_job
from logspike.streaming.windows import count_closed_windows

ADAPTIVE_ALERTS_SCHEMA = schema(
    stream_start=TIMESTAMP, cik=BIGINT, stream_count=BIGINT, level=DOUBLE
)
LEVELS_SCHEMA = schema(cik=BIGINT, level=DOUBLE)

_ALERT_ARRAY_TYPE = (
    "array<struct<stream_start:timestamp,stream_count:bigint,level:double>>"
)


def adaptive_alert_job(
    records: DataFrame,
    levels_path: str,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
    smoothing: float = 0.25,
) -> StreamJob:
    """Build a job that checks each closed window against its company's EWMA level.

    Levels are stored in a versioned table that is updated whenever windows close. Alerts are
    written first, so a batch interrupted between the two writes is replayed with the same levels.
    """
    levels_table = VersionedTable(records.sparkSession, levels_path, LEVELS_SCHEMA)

    def write_alerts(closed_windows: DataFrame, batch_id: int) -> None:
        if levels_table.has_batch(batch_id):
            return
        new_levels, alerts = update_ewma_levels(
            closed_windows, levels_table.read(), rule, smoothing
        )
        table.append_new(alerts)
        levels_table.publish(new_levels, batch_id)

    return foreach_cached_batch_job(
        count_closed_windows(parse_valid_requests(records), rule), write_alerts
    )


def update_ewma_levels(
    counts: DataFrame, levels: DataFrame, rule: AlertRule, smoothing: float
) -> tuple[DataFrame, DataFrame]:
    """Apply ``counts`` to each company's EWMA level and return the new levels and any alerts.

    The first count initialises the level. Each later count is checked for a spike, then averaged
    in with weight ``smoothing``. The update is linear, so each day reduces to
    ``level * decay + gain``. Only these coefficients are folded per company to get each day's
    initial level, so no row holds more than one day of windows, regardless of backlog size.
    """

    def update_level(level: Column, window: Column) -> Column:
        return coalesce((1 - smoothing) * level + smoothing * window.cnt, window.cnt)

    def evaluate_window(state: Column, window: Column) -> Column:
        alert = struct(window.window_start, window.cnt, state.level)
        alerts = when(
            window.cnt - rule.factor * state.level > TOLERANCE,
            concat(state.alerts, array(alert).cast(_ALERT_ARRAY_TYPE)),
        ).otherwise(state.alerts)
        return struct(
            update_level(state.level, window).alias("level"), alerts.alias("alerts")
        )

    daily_windows = counts.groupBy(
        "cik", clock.utc_date("window_start").alias("day")
    ).agg(sort_array(collect_list(struct("window_start", "cnt"))).alias("windows"))
    daily_update = struct(
        "day",
        col("windows")[0].cnt.alias("first_count"),
        F.pow(1 - smoothing, size("windows")).alias("decay"),
        aggregate("windows", lit(0.0), update_level).alias("gain"),
    )
    level_history = _compute_level_history(
        daily_windows.select("cik", daily_update.alias("effect")), levels
    )
    initial_levels = level_history.select("cik", inline(arrays_zip("day", "level")))
    initial_state = struct("level", array().cast(_ALERT_ARRAY_TYPE).alias("alerts"))
    daily_alerts = aggregate("windows", initial_state, evaluate_window).alerts
    return (
        level_history.select("cik", element_at("level", -1).alias("level")),
        daily_windows.join(initial_levels, ["cik", "day"]).select(
            "cik", inline(daily_alerts)
        ),
    )


def _compute_level_history(daily_updates: DataFrame, levels: DataFrame) -> DataFrame:
    """Return ``day`` and ``level`` arrays for each company.

    ``level`` holds the EWMA at the start of each day, followed by its value after the last day.
    """

    def append_next_level(acc: Column, daily_update: Column) -> Column:
        previous_level = coalesce(element_at(acc, -1), daily_update.first_count)
        return array_append(
            acc, previous_level * daily_update.decay + daily_update.gain
        )

    updates_by_cik = daily_updates.groupBy("cik").agg(
        sort_array(collect_list("effect")).alias("effects")
    )
    history = aggregate(coalesce("effects", array()), array("level"), append_next_level)
    return updates_by_cik.join(levels, "cik", "full").select(
        "cik", "effects.day", history.alias("level")
    )
