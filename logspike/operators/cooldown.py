"""Convert alerts to notifications, with a cooldown after each notification.

Whether an alert triggers a notification depends on all earlier alerts, which would put a company's
whole history in one task. However, a cooldown carried over from the previous day expires soon
after midnight, so only a few alerts can be a day's first notification. Each day is simulated for
every candidate, and only these small summaries are chained to find the actual first notification.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    inline,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from logspike.functions import clock
from logspike.operators.ordered import preceding_rows_window

COOLDOWN_SECONDS = 30 * clock.MINUTE


@dataclass(frozen=True)
class _Cooldown:
    """Cooldown column expressions. ``last_sent`` is the latest notification time, or null."""

    seconds: int

    def is_over(self, last_sent: Column, time: Column) -> Column:
        return last_sent.isNull() | (time >= clock.add_seconds(last_sent, self.seconds))

    def last_after_alert(self, last_sent: Column, time: Column) -> Column:
        return when(self.is_over(last_sent, time), time).otherwise(last_sent)

    def last_after_day(self, last_sent: Column, outcomes: Column) -> Column:
        eligible = F.filter(
            outcomes, lambda outcome: self.is_over(last_sent, outcome.opening)
        )
        return coalesce(get(eligible, 0).closing, last_sent)

    def all_after_alert(self, sent_times: Column, time: Column) -> Column:
        should_notify = self.is_over(element_at(sent_times, -1), time)
        return when(should_notify, array_append(sent_times, time)).otherwise(sent_times)


def apply_cooldown(
    alerts: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Keep distinct alerts at least ``cooldown_seconds`` after their company's last notification.

    ``suppressed`` counts the alerts dropped during each cooldown. They do not extend it.
    """
    cooldown = _Cooldown(cooldown_seconds)
    days = _with_previous_notification(
        _with_outcomes(_group_by_company_day(alerts), cooldown), cooldown
    )
    sent_times = aggregate("times", array("carried"), cooldown.all_after_alert).alias(
        "notified"
    )
    last_sent = array_max(
        F.filter("notified", lambda time: time <= col("stream_start"))
    )
    return (
        days.select("cik", "alerts", sent_times)
        .select("cik", "notified", inline("alerts"))
        .groupBy("cik", last_sent.alias("notified_at"))
        .agg(
            min_by("stream_count", "stream_start").alias("stream_count"),
            (count("*") - 1).alias("suppressed"),
        )
        .withColumnRenamed("notified_at", "stream_start")
    )


def _group_by_company_day(alerts: DataFrame) -> DataFrame:
    """Collect sorted ``alerts`` and their ``times`` per company and day (``midnight``)."""
    midnight = clock.window_start("stream_start", clock.DAY).alias("midnight")
    sorted_alerts = sort_array(collect_list(struct("stream_start", "stream_count")))
    days = alerts.groupBy("cik", midnight).agg(sorted_alerts.alias("alerts"))
    return days.withColumn("times", col("alerts.stream_start"))


def _with_outcomes(days: DataFrame, cooldown: _Cooldown) -> DataFrame:
    """Add ``outcomes``: possible first (``opening``) and last (``closing``) notification pairs."""

    def is_candidate(_: Column, index: Column) -> Column:
        max_carryover_end = clock.add_seconds("midnight", cooldown.seconds)
        return (index == 0) | (get("times", index - 1) < max_carryover_end)

    def simulate_day(first_sent: Column) -> Column:
        last_sent = aggregate("times", first_sent, cooldown.last_after_alert)
        return struct(first_sent.alias("opening"), last_sent.alias("closing"))

    return days.withColumn(
        "outcomes", transform(F.filter("times", is_candidate), simulate_day)
    )


def _with_previous_notification(days: DataFrame, cooldown: _Cooldown) -> DataFrame:
    """Add ``carried``, the company's last notification time before the day, if still relevant.

    A full cooldown without alerts resets the state, so the lookback covers only the current run
    of days whose alerts continue across midnight.
    """
    by_day = Window.partitionBy("cik").orderBy("midnight")
    is_reset = cooldown.is_over(
        lag(element_at("times", -1)).over(by_day), get("times", 0)
    )
    lookback = preceding_rows_window(["cik", "spell"], ["midnight"])
    null_time = lit(None).cast("timestamp")
    return (
        days.withColumn("rested", is_reset)
        .withColumn("spell", count_if("rested").over(by_day))
        .withColumn("earlier", collect_list("outcomes").over(lookback))
        .withColumn("carried", aggregate("earlier", null_time, cooldown.last_after_day))
    )
