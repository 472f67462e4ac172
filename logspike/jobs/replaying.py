"""Replay archived log files through the topic and streaming alert job, for testing or backfills."""

import math
from functools import partial

from pyspark.sql import DataFrame

from logspike.rule import STANDARD_RULE, AlertRule
from logspike.schemas import ALERTS, BASELINE, STRING, schema
from logspike.sources import files
from logspike.sources.alert_tables import AlertTable, LabelledAlerts
from logspike.sources.topics import FolderTopic, StagedFile
from logspike.streaming.spikes import spike_alert_job
from logspike.workspace import cached

REPLAYED_ALERTS = schema(*ALERTS, file_name=STRING)

_LINES_PER_TASK = 1_000_000


def replay_files(
    lines: DataFrame,
    topic: FolderTopic,
    baseline: DataFrame,
    table: AlertTable,
    checkpoint: str,
    rule: AlertRule = STANDARD_RULE,
) -> None:
    """Publish files in name order, waiting for the alert job to process each one.

    Each alert is labelled with the ``file_name`` after which its window closed. Files are published
    atomically, so a rerun finishes processing the last published file and resumes from the next.
    """
    spark = lines.sparkSession
    records = topic.stream(spark)
    last_file = topic.last_file(spark)
    labelled_sink = LabelledAlerts(table, "file_name", last_file)
    pending_lines = (
        lines if last_file is None else lines.filter(lines.file_name > last_file)
    )
    if last_file is not None:
        spike_alert_job(records, baseline, labelled_sink, rule).drain(checkpoint)
    staged_files = topic.stage_files(pending_lines)
    # Cache the baseline: a live micro-batch needs only a slot or two, but each daily file needs all.
    with cached(baseline.select(BASELINE.names)) as cached_baseline:
        job = spike_alert_job(records, cached_baseline, labelled_sink, rule)
        with job.stepping(
            checkpoint, _tasks_per_file(records, staged_files)
        ) as process_available:
            process_available()
            for file in staged_files:
                labelled_sink.label = file.name
                file.publish()
                process_available()


def _tasks_per_file(records: DataFrame, staged_files: list[StagedFile]) -> int:
    """Return a task count large enough to use all cores and handle the largest file.

    The session's partition count is sized for a full archive. Each partition would launch several
    tasks per file, and even nearly empty tasks add driver overhead.
    """
    spark = records.sparkSession
    largest_dir = max(
        (file.folder for file in staged_files),
        key=partial(files.size, spark),
        default=None,
    )
    line_count = (
        files.read_with_schema_of(records, largest_dir).count() if largest_dir else 0
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(line_count / _LINES_PER_TASK)
    )
