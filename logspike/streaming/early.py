"""Alert as soon as a window's count exceeds its threshold, identifying the triggering request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    floor,
    greatest,
    lit,
    shiftright,
    unix_seconds,
)

from logspike.functions import clock, fields
from logspike.operators.alerts import as_live_counts
from logspike.operators.joins import broadcast_if_small
from logspike.operators.ordered import block_index, find_row_at_rank
from logspike.operators.parsing import parse_valid_requests
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.schemas import BIGINT, DOUBLE, TIMESTAMP, schema
from logspike.sources.alert_tables import AlertTable
from logspike.streaming.runner import StreamJob, foreach_cached_batch_job
from logspike.streaming.spikes import SpikeDetector
from logspike.streaming.windows import event_window
from logspike.workspace import cached, materialize

EARLY_ALERTS_SCHEMA = schema(
    stream_start=TIMESTAMP,
    cik=BIGINT,
    big_cnt=DOUBLE,
    trigger_count=BIGINT,
    record_id=BIGINT,
    arrived_at=TIMESTAMP,
)

_WINDOW_KEY = ["window_start", "cik"]


def early_alert_job(
    records: DataFrame,
    baseline: DataFrame,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
    forget_after: str | None = None,
) -> StreamJob:
    """Build a job that alerts in the micro-batch where a running count crosses its threshold.

    The state store holds a count for each window and company that has a baseline; the others can
    never alert. Each micro-batch passes both its updated counts and its requests to the sink,
    which is enough to identify the triggering request. By default there is no watermark, so no
    request is dropped as late and state is kept indefinitely. Set ``forget_after`` to a watermark
    delay, such as ``"3 days"``, to expire old windows.
    """
    requests = parse_valid_requests(records, keep=["record_id", "arrived_at"])
    requests_to_count = (
        requests.withWatermark("event_time", forget_after) if forget_after else requests
    )
    running_counts = (
        _filter_requests_with_baseline(requests_to_count, baseline, rule)
        .groupBy(event_window(rule.window_seconds), "cik")
        .agg(count("*").alias("cnt"))
        .select(col("window.start").alias("window_start"), "cik", "cnt")
    )
    window_start = clock.window_start("event_time", rule.window_seconds)
    windowed_requests = requests.withColumn("window_start", window_start).drop(
        "event_time"
    )
    detector = SpikeDetector(baseline, rule)

    def write_alerts(batch: DataFrame, _: int) -> None:
        updated_counts = batch.filter(col("cnt").isNotNull()).select(
            running_counts.columns
        )
        new_requests = batch.filter(col("cnt").isNull()).select(
            windowed_requests.columns
        )
        spikes = detector.spiking(updated_counts)
        if spikes is not None:
            with cached(spikes):
                if num_spikes := spikes.count():
                    table.append_new(
                        find_threshold_crossings(
                            broadcast_if_small(spikes, num_spikes), new_requests
                        )
                    )

    counts_and_requests = running_counts.unionByName(
        windowed_requests, allowMissingColumns=True
    )
    return foreach_cached_batch_job(
        counts_and_requests, write_alerts, output_mode="update"
    )


def find_threshold_crossings(spikes: DataFrame, new_requests: DataFrame) -> DataFrame:
    """Find the request in ``new_requests``, if any, that crossed each spiking window's threshold.

    ``new_requests`` holds each window's latest requests, so the trigger is located by its rank
    from the end. If a window crossed earlier, that rank is out of range and no row is returned.
    """
    trigger_count = greatest(floor("big_cnt") + 1, lit(1))
    target_ranks = spikes.select(
        *_WINDOW_KEY,
        "big_cnt",
        trigger_count.alias("trigger_count"),
        (col("cnt") - trigger_count + 1).alias("rank"),
    )
    candidates = new_requests.join(target_ranks, _WINDOW_KEY, "left_semi").withColumns(
        {"second": unix_seconds("arrived_at"), "block": block_index("record_id")}
    )
    sort_levels = [["second"], ["arrived_at", "block"], ["record_id"]]
    crossings = find_row_at_rank(
        candidates, target_ranks, _WINDOW_KEY, sort_levels, weight=lit(1)
    )
    return as_live_counts(crossings).select(EARLY_ALERTS_SCHEMA.names)


def _filter_requests_with_baseline(
    requests: DataFrame, baseline: DataFrame, rule: AlertRule
) -> DataFrame:
    """Keep requests whose company and time slot have a baseline.

    Each micro-batch joins against a bitmap with one bit per slot instead of the full baseline.
    """

    def get_bitmap_columns(second_of_day: Column) -> list[Column]:
        slot = (second_of_day / rule.window_seconds).cast("int")
        bit = call_function("shiftleft", lit(1).cast("long"), slot % 64)
        return [shiftright(slot, 6).alias("word"), bit.alias("bit")]

    slot_start = fields.event_time(lit("1970-01-01"), col("start_time"))
    slots = baseline.select("cik", *get_bitmap_columns(clock.second_of_day(slot_start)))
    slot_bitmap = materialize(
        slots.groupBy("cik", "word").agg(bit_or("bit").alias("bits"))
    )
    return (
        requests.select("*", *get_bitmap_columns(clock.second_of_day("event_time")))
        .join(broadcast_if_small(slot_bitmap, slot_bitmap.count()), ["cik", "word"])
        .filter(col("bits").bitwiseAND(col("bit")) != 0)
    )
