"""Publish archived logs to a topic that a streaming job is consuming.

Parallel tasks send whole files out of event-time order. The first late-evening line would advance
the watermark and drop most other lines as late, so steps run in sequence, each written in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, lit, unix_seconds

from logspike.functions import clock
from logspike.operators.ordered import max_before
from logspike.operators.parsing import parse_lines
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.schemas import LOG_LINES
from logspike.sources import files
from logspike.sources.topics import Topic
from logspike.workspace import materialize, write_scratch

_MIN_EVENT_TIME = -(2**63)


def with_publish_step(lines: DataFrame, rule: AlertRule = STANDARD_RULE) -> DataFrame:
    """Add a ``step`` column that splits each file wherever a sequential read would close a window.

    No window closes within a step, so reordering a step's lines cannot produce late data.
    """
    timestamped = materialize(parse_lines(lines, ["event_time"], keep=LOG_LINES.names))
    watermark = clock.add_seconds(
        greatest("max_before", "event_time"), -rule.delay_seconds
    )
    oldest_open_window = unix_seconds(
        clock.window_start(watermark, rule.window_seconds)
    )
    step = coalesce(oldest_open_window, lit(_MIN_EVENT_TIME)).alias("step")
    return max_before(timestamped, "file_name", "line_id", "event_time").select(
        *LOG_LINES.names, step
    )


def publish_in_steps(
    lines: DataFrame, topic: Topic, rule: AlertRule = STANDARD_RULE
) -> None:
    """Publish all lines in step order. Not idempotent: a rerun publishes duplicates."""
    spark = lines.sparkSession
    lines_with_step = with_publish_step(lines, rule).hint("rebalance", "step")
    staging_dir = write_scratch(spark, lines_with_step.write.partitionBy("step"))
    steps = sorted(
        int(name.removeprefix("step=")) for name in files.list_names(spark, staging_dir)
    )
    for step in steps:
        topic.publish(
            spark.read.schema(LOG_LINES).parquet(f"{staging_dir}/step={step}")
        )
