"""Root-cause analysis for alerts: the clients and filings involved, and the surrounding traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lag,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from logspike.functions import clock, fields
from logspike.operators.alerts import (
    as_live_counts,
    filter_spiking_windows,
    with_baseline,
)
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.workspace import materialize


def describe_alerts(
    requests: DataFrame, baseline: DataFrame, rule: AlertRule = STANDARD_RULE
) -> DataFrame:
    """Summarize each alert: client count, top client, top filing, and crawler and failed requests.

    Grouping sets aggregate by client and by filing in one pass, so a window's raw requests never
    have to be shuffled to a single task.
    """
    window_keys = ["window_start", "cik"]
    request_counts = (
        requests.withColumn(
            "window_start", clock.window_start("event_time", rule.window_seconds)
        )
        .groupingSets(
            [[*window_keys, "ip"], [*window_keys, "accession"]],
            *window_keys,
            "ip",
            "accession",
        )
        .agg(
            (grouping("ip") == 0).alias("per_client"),
            count("*").alias("requests"),
            count_if(fields.is_crawler()).alias("crawled"),
            count_if(fields.is_failed()).alias("failed"),
        )
    )

    def sum_over_clients(name: str) -> Column:
        return F.sum(when(col("per_client"), col(name)))

    def build_top_value_aggs(name: str) -> list[Column]:
        is_present = col(name) != ""
        top_entry = F.min(when(is_present, struct(-col("requests"), name)))
        top_count = F.max(when(is_present, col("requests")).otherwise(0))
        return [
            top_entry[name].alias(f"top_{name}"),
            top_count.alias(f"top_{name}_requests"),
        ]

    windows = request_counts.groupBy(window_keys).agg(
        sum_over_clients("requests").alias("cnt"),
        count(fields.null_if_empty("ip")).alias("clients"),
        *build_top_value_aggs("ip"),
        *build_top_value_aggs("accession"),
        sum_over_clients("crawled").alias("crawler_requests"),
        sum_over_clients("failed").alias("failed_requests"),
    )
    return as_live_counts(
        filter_spiking_windows(windows, baseline, rule).select(windows.columns)
    )


def trace_to_filings(
    requests: DataFrame,
    history: DataFrame,
    baseline: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    fresh_seconds: int = clock.DAY,
) -> DataFrame:
    """Count the requests for newly seen filings in each alert found in ``requests``.

    A filing is fresh for ``fresh_seconds`` from the window of its first request in ``requests``
    or ``history``. An alert is ``explained`` if fresh filings account for at least half of its
    requests; the remaining alerts are worth investigating.
    """
    start = clock.window_start("event_time", rule.window_seconds)
    filing_keys = ["cik", "accession"]
    filing_counts = requests.groupBy(*filing_keys, start.alias("window_start")).agg(
        count("*").alias("cnt")
    )
    history_first_seen = history.groupBy(filing_keys).agg(
        F.min(start).alias("window_start")
    )
    first_seen = F.min("window_start").over(Window.partitionBy(filing_keys))
    is_fresh = col("window_start") < clock.add_seconds(first_seen, fresh_seconds)
    windows = (
        filing_counts.unionByName(history_first_seen, allowMissingColumns=True)
        .withColumn("fresh", when(is_fresh & (col("accession") != ""), col("cnt")))
        .filter(col("cnt").isNotNull())
        .groupBy("window_start", "cik")
        .agg(
            F.sum("cnt").alias("cnt"),
            count("fresh").alias("fresh_filings"),
            zeroifnull(F.sum("fresh")).alias("fresh_requests"),
        )
        .withColumn("explained", 2 * col("fresh_requests") >= col("cnt"))
    )
    return as_live_counts(
        filter_spiking_windows(windows, baseline, rule).select(windows.columns)
    )


def count_new_readers(
    requests: DataFrame,
    history: DataFrame,
    baseline: DataFrame,
    rule: AlertRule = STANDARD_RULE,
) -> DataFrame:
    """Count each alert's ``readers``, and the ``newcomers`` with no ``history`` for its company.

    A spike from returning readers is routine, while new readers indicate growing interest.
    """
    known_readers = history.filter(fields.is_reader()).select("cik", "ip").distinct()
    windows = (
        _count_reader_windows(requests, rule)
        .join(known_readers.withColumn("regular", lit(True)), ["cik", "ip"], "left")
        .groupBy("window_start", "cik")
        .agg(
            F.sum("cnt").alias("cnt"),
            count("ip").alias("readers"),
            (count("ip") - count("regular")).alias("newcomers"),
        )
    )
    return as_live_counts(
        filter_spiking_windows(windows, baseline, rule).select(windows.columns)
    )


def traffic_near_alerts(
    counts: DataFrame,
    baseline: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    steps_before: int = 6,
    steps_after: int = 12,
) -> DataFrame:
    """Return actual and baseline counts around each alert. ``step`` is the offset in windows."""
    counts = materialize(counts)
    nearby_windows = (
        as_live_counts(filter_spiking_windows(counts, baseline, rule))
        .select("stream_start", "cik", _explode_steps(-steps_before, steps_after))
        .withColumn("window_start", _window_at_step(rule))
        .join(counts, ["window_start", "cik"], "left")
        .fillna({"cnt": 0})
    )
    return with_baseline(nearby_windows, baseline, rule, "left").select(
        "stream_start", "cik", "step", "window_start", "cnt", "avg_cnt"
    )


def readers_before_onsets(
    requests: DataFrame,
    baseline: DataFrame,
    rule: AlertRule = STANDARD_RULE,
    lookback_windows: int = 12,
) -> DataFrame:
    """Count, per client, the onsets whose company it read in the preceding ``lookback_windows``.

    An onset is an alert with no other alert for the same company in those windows. A company's
    lookback periods therefore never overlap, and an equi-join matches each visit to at most one
    onset.
    """
    visits = materialize(_count_reader_windows(requests, rule))
    counts = visits.groupBy("window_start", "cik").agg(F.sum("cnt").alias("cnt"))

    previous_start = lag("stream_start").over(
        Window.partitionBy("cik").orderBy("stream_start")
    )
    lookback_start = clock.add_seconds(
        "stream_start", -lookback_windows * rule.window_seconds
    )
    pre_onset_windows = (
        as_live_counts(filter_spiking_windows(counts, baseline, rule))
        .withColumn("is_onset", coalesce(previous_start < lookback_start, lit(True)))
        .filter("is_onset")
        .select("cik", "stream_start", _explode_steps(-lookback_windows, -1))
        .withColumn("window_start", _window_at_step(rule))
    )
    return (
        visits.filter(col("ip").isNotNull())
        .join(pre_onset_windows, ["window_start", "cik"], "left")
        .groupBy("ip", "cik")
        .agg(count_distinct("stream_start").alias("onsets"))
        .groupBy("ip")
        .agg(
            F.sum("onsets").alias("onsets"),
            count_if(col("onsets") > 0).alias("onset_companies"),
            count("*").alias("companies_read"),
        )
        .filter(col("onsets") > 0)
    )


def _count_reader_windows(requests: DataFrame, rule: AlertRule) -> DataFrame:
    """Count requests per window, company and ``ip``, grouping non-readers under a null ``ip``."""
    start = clock.window_start("event_time", rule.window_seconds).alias("window_start")
    reader_ip = when(fields.is_reader(), col("ip")).alias("ip")
    return requests.groupBy(start, "cik", reader_ip).agg(count("*").alias("cnt"))


def _explode_steps(first_step: int, last_step: int) -> Column:
    return explode(sequence(lit(first_step), lit(last_step))).alias("step")


def _window_at_step(rule: AlertRule) -> Column:
    return clock.add_seconds("stream_start", col("step") * rule.window_seconds)
