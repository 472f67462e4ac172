"""Streaming alert jobs that compare each window with the baseline as it closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from logspike.operators.alerts import as_alerts, baseline_slot, filter_spiking_windows
from logspike.operators.joins import prefilter_by_bitmap
from logspike.operators.parsing import parse_valid_requests
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.sources.alert_tables import AlertTable
from logspike.streaming.runner import StreamJob, foreach_cached_batch_job
from logspike.streaming.windows import (
    count_closed_windows,
    count_distinct_in_closed_windows,
)

# Every micro-batch sends its own broadcast through the driver, so each must stay small.
_BROADCAST_ROWS = 16_384


def spike_alert_job(
    records: DataFrame,
    baseline: DataFrame,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
) -> StreamJob:
    """Build a job that detects spikes in a stream of topic records and writes alerts to ``table``."""
    return window_alert_job(
        count_closed_windows(parse_valid_requests(records), rule), baseline, table, rule
    )


def sliding_alert_job(
    records: DataFrame,
    baseline: DataFrame,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
    slide_seconds: int = 60,
) -> StreamJob:
    """Build a sliding-window alert job. Each window is compared with the baseline slot at its midpoint."""
    counts = count_closed_windows(parse_valid_requests(records), rule, slide_seconds)
    return window_alert_job(counts, baseline, table, rule)


def distinct_alert_job(
    records: DataFrame,
    baseline: DataFrame,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
) -> StreamJob:
    """Build an alert job that deduplicates records by value, regardless of arrival time."""
    counts = count_distinct_in_closed_windows(
        parse_valid_requests(records, keep=["value"]), rule
    )
    return window_alert_job(counts, baseline, table, rule)


def window_alert_job(
    counts: DataFrame,
    baseline: DataFrame,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
) -> StreamJob:
    """Build a job that writes alerts for spikes in a stream of closed window counts.

    The baseline is not checkpointed, so it can be replaced on restart.
    """
    detector = SpikeDetector(baseline, rule)

    def write_alerts(closed_windows: DataFrame, _: int) -> None:
        spikes = detector.spiking(closed_windows)
        if spikes is not None:
            table.append_new(as_alerts(spikes, rule))

    return foreach_cached_batch_job(counts, write_alerts)


class SpikeDetector:
    """Compares micro-batches of window counts with a much larger baseline.

    A stream-static join would scan and shuffle the baseline on every trigger. Instead, counts at or
    below the minimum threshold are filtered out first. Most batches then skip the baseline, and the
    rest read only their slot range. Batches too large to broadcast use a sort-merge join, with the
    baseline prefiltered to likely matches.
    """

    def __init__(self, baseline: DataFrame, rule: AlertRule) -> None:
        self._baseline = baseline
        self._rule = rule
        min_threshold = coalesce(F.min("avg_cnt") * rule.factor, lit(float("inf")))
        self._lowest_threshold = baseline.agg(min_threshold).first()[0]

    def suspects(self, counts: DataFrame) -> DataFrame:
        """Filter batch or streaming ``counts`` to rows above the global minimum threshold."""
        return counts.filter(col("cnt") > self._lowest_threshold)

    def spiking(self, counts: DataFrame) -> DataFrame | None:
        """Return the spiking windows in ``counts``, or ``None`` if none exceeds the minimum threshold."""
        candidates = self.suspects(counts)
        start_time, _ = baseline_slot(self._rule)
        num_rows, first, last = candidates.agg(
            count("*"), F.min(start_time), F.max(start_time)
        ).first()
        if num_rows == 0:
            return None
        slots_df = self._baseline.filter(col("start_time").between(first, last))
        if num_rows <= _BROADCAST_ROWS:
            return filter_spiking_windows(broadcast(candidates), slots_df, self._rule)
        join_key = [col("start_time"), col("cik").cast("long")]
        pruned_df = prefilter_by_bitmap(
            slots_df, candidates.select(start_time, "cik"), join_key, _BROADCAST_ROWS
        )
        return filter_spiking_windows(
            candidates.hint("shuffle_merge"), pruned_df, self._rule
        )
