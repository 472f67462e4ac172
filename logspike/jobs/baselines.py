"""Build, merge and incrementally update stored baselines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, input_file_name, xxhash64

from logspike.functions import clock
from logspike.operators.baseline import (
    label_slots,
    learn_baseline,
    merge_baselines,
    slot_means,
)
from logspike.operators.counts import count_all_windows
from logspike.operators.joins import broadcast_if_small
from logspike.operators.parsing import parse_timestamped_requests
from logspike.rule import WINDOW_SECONDS
from logspike.schemas import (
    BASELINE,
    BASELINE_KEY,
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    schema,
)
from logspike.sources.baselines import (
    range_partition_by_slot,
    read_baseline,
    write_baseline,
)
from logspike.sources.daily import collect_distinct_dates
from logspike.sources.versions import VersionedDailyTable, VersionedTable
from logspike.workspace import cached, materialize

MERGED_BASELINE = schema(*BASELINE, previous_avg_cnt=DOUBLE, action=STRING)
ROLLING_BASELINE = schema(
    start_time=STRING, end_time=STRING, cik=BIGINT, active_days=BIGINT, avg_cnt=DOUBLE
)
_HISTORY_SCHEMA = schema(
    window_start=TIMESTAMP, cik=BIGINT, delivery=BIGINT, cnt=BIGINT, log_date=DATE
)


def build_baseline(
    lines: DataFrame, path: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build and write a baseline from log lines, then read it back. Fails if ``path`` exists."""
    write_baseline(
        learn_baseline(count_all_windows(lines, window_seconds), window_seconds), path
    )
    return read_baseline(lines.sparkSession, path)


def publish_merged_baseline(
    table: VersionedTable, existing: DataFrame, updates: DataFrame
) -> None:
    """Merge ``updates`` into ``existing`` and publish a new version if its keys are unique."""
    table.publish(
        range_partition_by_slot(merge_baselines(existing, updates)),
        check=check_unique_slots,
    )


def check_unique_slots(baseline: DataFrame) -> None:
    """Raise on duplicate (company, slot) keys, which would produce duplicate alerts."""
    most_frequent = (
        baseline.groupBy(BASELINE_KEY).count().orderBy(desc("count")).first()
    )
    if most_frequent and most_frequent["count"] > 1:
        raise ValueError(f"the baseline repeats a key: {most_frequent.asDict()}")


def open_history(spark: SparkSession, path: str) -> VersionedDailyTable:
    """Open the daily table of window counts, used to rebuild baselines without the raw logs."""
    return VersionedDailyTable(spark, path, _HISTORY_SCHEMA, "log_date")


def add_traffic(
    history: VersionedDailyTable, lines: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> None:
    """Append window counts for the source files of ``lines`` that are not yet in the history.

    Files are identified by a content hash, stored with their counts as ``delivery``. A redelivered
    file is therefore skipped even if its path changes. Hashes expire with their daily partitions.
    """
    lines_with_file = lines.withColumn("file", input_file_name())
    content_hash = xxhash64(
        F.sum(xxhash64(*lines.columns).cast("decimal(20, 0)"))
    ).alias("delivery")
    ingested_hashes = history.read().select("delivery").distinct()
    new_files = materialize(
        lines_with_file.groupBy("file")
        .agg(content_hash)
        .join(ingested_hashes, "delivery", "left_anti")
    )
    if not (new_file_count := new_files.count()):
        return
    requests = parse_timestamped_requests(lines_with_file, "cik", keep=["file"])
    counts = (
        requests.join(broadcast_if_small(new_files, new_file_count), "file")
        .withColumn("window_start", clock.window_start("event_time", window_seconds))
        .groupBy("window_start", "cik", "delivery")
        .agg(count("*").alias("cnt"), clock.utc_date("window_start").alias("log_date"))
    )
    with cached(counts):
        history.replace_days(
            history.read(collect_distinct_dates(counts, "log_date")).unionByName(counts)
        )


def update_rolling_baseline(
    history: VersionedDailyTable,
    baseline: VersionedTable,
    days: int = 28,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Expire old partitions and publish a baseline over the latest ``days`` complete days.

    The most recent day is incomplete, so it stays in the history but is excluded from the baseline.
    """
    if stored_days := history.days():
        history.expire_before(stored_days[-1] - timedelta(days))
    complete_history = history.read(history.days()[:-1])
    counts = complete_history.groupBy("window_start", "cik").agg(
        F.sum("cnt").alias("cnt")
    )
    baseline.publish(
        range_partition_by_slot(label_slots(slot_means(counts, "cik"), window_seconds))
    )
