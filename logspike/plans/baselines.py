"""Learn baselines and keep them up to date."""

from pyspark.sql import DataFrame, SparkSession

from logspike.jobs import baselines as jobs
from logspike.operators.alerts import measure_coverage, preview_baseline_swap
from logspike.operators.baseline import (
    learn_baseline,
    learn_spike_free_baseline,
    measure_drift,
)
from logspike.operators.counts import count_all_windows, count_company_windows
from logspike.sources.logs import read_log_files, write_log_files
from logspike.sources.tables import Tables
from logspike.sources.versions import VersionedTable
from logspike.streaming.replay import Replay
from logspike.streaming.running_baseline import (
    open_running_baseline,
    running_baseline_job,
)
from logspike.workspace import new_scratch_path


def baseline_build(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Compute and store each company's mean count per slot from the archive's text files."""
    pattern = write_log_files(
        Tables(spark, folder).archive, new_scratch_path(spark, "logs")
    )
    path = f"{store or new_scratch_path(spark, 'baseline')}/baseline"
    return jobs.build_baseline(read_log_files(spark, pattern), path)


def baseline_incremental(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Build the baseline incrementally, reading only the new files in each delivery."""
    store = new_scratch_path(spark, "running-baseline")
    replay = Replay.of_log_files(Tables(spark, folder).archive, f"{store}/logs")
    baseline = open_running_baseline(spark, f"{store}/baseline")
    for _ in replay.deliveries(at_most=deliveries):
        running_baseline_job(f"{replay.inbox}/*", baseline).drain(f"{store}/checkpoint")
    return baseline.read().drop("dates")


def baseline_upsert(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Upsert the archive's baseline into the current one; slots with no traffic keep their mean."""
    tables = Tables(spark, folder)
    path = f"{store or new_scratch_path(spark, 'merge')}/baseline"
    merged = VersionedTable(spark, path, jobs.MERGED_BASELINE)
    current = merged.read() if merged.version else tables.baseline
    jobs.publish_merged_baseline(
        merged, current, learn_baseline(count_all_windows(tables.archive))
    )
    return merged.read()


def baseline_roll_forward(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Add live traffic to the history and rebuild the baseline from its last 28 complete days."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "roll-forward")
    history = jobs.open_history(spark, f"{store}/history")
    baseline = VersionedTable(spark, f"{store}/baseline", jobs.ROLLING_BASELINE)
    for lines in (tables.archive, tables.topic):
        jobs.add_traffic(history, lines)
    jobs.update_rolling_baseline(history, baseline)
    return baseline.read()


def baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each company's archived traffic has drifted from the current baseline."""
    tables = Tables(spark, folder)
    return measure_drift(
        tables.baseline, learn_baseline(count_company_windows(tables.archive))
    )


def baseline_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much live traffic the current baseline covers, by hour of day."""
    tables = Tables(spark, folder)
    return measure_coverage(count_company_windows(tables.topic), tables.baseline)


def baseline_swap_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the live alerts kept, lost or gained by switching to the archive's baseline."""
    tables = Tables(spark, folder)
    rebuilt = learn_baseline(count_company_windows(tables.archive))
    return preview_baseline_swap(
        count_company_windows(tables.topic), tables.baseline, rebuilt
    )


def spike_free_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the archive's baseline, excluding past spikes that would inflate it."""
    return learn_spike_free_baseline(
        count_company_windows(Tables(spark, folder).archive)
    )
