"""Feed health metrics: partition load, delivery lag and gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    nvl2,
    octet_length,
    unix_millis,
    unix_seconds,
    zeroifnull,
)

from logspike.functions import clock
from logspike.operators.ordered import (
    block_index,
    find_row_at_rank,
    with_prefix_max_by_time,
)
from logspike.operators.parsing import parse_timestamped_requests
from logspike.rule import WINDOW_SECONDS
from logspike.workspace import materialize


def measure_partition_load(records: DataFrame) -> DataFrame:
    """Compute volume, key skew and delivery lag per topic partition and arrival hour.

    The 95th percentile is exact. It is computed from a lag histogram, so a hot partition is never
    sorted or held in memory by a single task.
    """
    keys = ["partition_id", "hour_start"]
    hourly = records.withColumn(
        "hour_start", clock.window_start("arrived_at", clock.HOUR)
    )
    volume = (
        hourly.groupBy(*keys, "key")
        .agg(count("*").alias("records"), F.sum(octet_length("value")).alias("bytes"))
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("records"),
            zeroifnull(F.sum("bytes")).alias("value_bytes"),
            F.max(nvl2("key", "records", lit(0))).alias("top_key_records"),
        )
    )
    lag_ms = (unix_millis("arrived_at") - unix_millis("event_time")).alias("lag")
    requests = parse_timestamped_requests(hourly, keep=[*keys, "arrived_at"])
    histogram = materialize(
        requests.groupBy(*keys, lag_ms).agg(count("*").alias("cnt"))
    )
    p95_ranks = histogram.groupBy(*keys).agg(
        F.max("lag").alias("max_lag_ms"), (floor(F.sum("cnt") / 20) + 1).alias("rank")
    )
    with_blocks = histogram.withColumn("block", block_index("lag"))
    lag_stats = find_row_at_rank(
        with_blocks, p95_ranks, keys, [["block"], ["lag"]], weight=col("cnt")
    )
    return volume.join(lag_stats, keys, "left").select(
        *volume.columns, col("lag").alias("p95_lag_ms"), "max_lag_ms"
    )


def find_gaps(requests: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Find site-wide gaps longer than one window between consecutive requests.

    Such a gap cannot fit inside a window, so only each window's first and last event times are
    compared.
    """
    start = clock.window_start("event_time", window_seconds).alias("window_start")
    windows = requests.groupBy(start).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    gap_seconds = unix_seconds("first_time") - unix_seconds("max_before")
    previous_window = clock.window_start("max_before", window_seconds)
    windows_elapsed = (
        unix_seconds("window_start") - unix_seconds(previous_window)
    ) / window_seconds
    return (
        with_prefix_max_by_time(materialize(windows), "window_start", "last_time")
        .filter(gap_seconds > window_seconds)
        .select(
            col("max_before").alias("gap_start"),
            col("first_time").alias("gap_end"),
            gap_seconds.alias("gap_seconds"),
            (windows_elapsed.cast("long") - 1).alias("empty_windows"),
        )
    )
