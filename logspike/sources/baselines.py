"""Baselines stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from logspike.schemas import BASELINE


def range_partition_by_slot(baseline: DataFrame) -> DataFrame:
    """Range-partition by slot so the streaming job scans only files for the slots it is closing."""
    sort_columns = ["start_time", "cik"]
    return baseline.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )


def write_baseline(baseline: DataFrame, path: str) -> None:
    """Write a baseline. Fails if one already exists, since a streaming job may be reading it."""
    range_partition_by_slot(baseline).write.mode("errorifexists").parquet(path)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored baseline, ignoring any extra metadata columns."""
    return spark.read.schema(BASELINE).parquet(path)
