"""Incrementally update a baseline as log files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from logspike.operators.baseline import extend_baseline
from logspike.operators.counts import count_all_windows
from logspike.rule import WINDOW_SECONDS
from logspike.schemas import BIGINT, DATE, DOUBLE, STRING, schema
from logspike.sources.baselines import range_partition_by_slot
from logspike.sources.logs import stream_log_files
from logspike.sources.versions import VersionedTable
from logspike.streaming.runner import StreamJob, foreach_batch_job

_RUNNING_BASELINE_SCHEMA = schema(
    start_time=STRING,
    end_time=STRING,
    cik=BIGINT,
    requests=BIGINT,
    active_days=BIGINT,
    avg_cnt=DOUBLE,
    dates=ArrayType(DATE),
)


def open_running_baseline(spark: SparkSession, path: str) -> VersionedTable:
    """Open the running baseline. Any version's directory can be passed to the streaming alert job."""
    return VersionedTable(spark, path, _RUNNING_BASELINE_SCHEMA)


def running_baseline_job(
    pattern: str, baseline: VersionedTable, window_seconds: int = WINDOW_SECONDS
) -> StreamJob:
    """Build a job that merges new files matching ``pattern`` into the baseline.

    The checkpoint tracks processed files, so redelivered files are not read again. Each version
    records its batch ID, so a failure before the checkpoint commit does not cause double counting.
    """

    def merge_batch(lines: DataFrame, batch_id: int) -> None:
        if not baseline.has_batch(batch_id):
            counts = count_all_windows(lines, window_seconds)
            updated_baseline = extend_baseline(baseline.read(), counts, window_seconds)
            baseline.publish(range_partition_by_slot(updated_baseline), batch_id)

    return foreach_batch_job(stream_log_files(baseline.spark, pattern), merge_batch)
