"""Helpers for Parquet tables partitioned by date."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import collect_set

from logspike.sources import files

# Parquet readers skip directories whose names start with an underscore.
SUPERSEDED = "_superseded"


def daily_partitioned_writer(df: DataFrame, date_col: str) -> DataFrameWriter:
    """Return a writer partitioned by ``date_col``.

    The rebalance hint splits large partitions and coalesces small ones.
    """
    return df.hint("rebalance", date_col).write.partitionBy(date_col)


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return the sorted distinct dates in ``df``, which identify the affected partitions."""
    return sorted(df.agg(collect_set(date_col)).first()[0])


def replace_days(
    df: DataFrame, date_col: str, path: str, clear: Iterable[date] = ()
) -> DataFrame:
    """Overwrite the partitions that ``df`` covers in a plain Parquet table; return the whole table.

    Dates in ``clear`` are cleared even if ``df`` has no rows for them. Each partition is staged and
    then renamed into place, so readers of ``path`` never see a partial or duplicated partition. The
    previous version is kept under ``_superseded``. If a run is interrupted between renames,
    rerunning it completes the table.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    staging_dir = f"{path}/_staged/{run_id}"
    backup_dir = f"{path}/{SUPERSEDED}/{run_id}"
    daily_partitioned_writer(df, date_col).parquet(staging_dir)
    staged, existing = (
        set(files.list_names(spark, folder)) for folder in (staging_dir, path)
    )
    for partition in sorted(staged | {f"{date_col}={day}" for day in clear}):
        if partition in existing:
            files.make_folder(spark, backup_dir)
            files.rename(spark, f"{path}/{partition}", f"{backup_dir}/{partition}")
        if partition in staged:
            files.rename(spark, f"{staging_dir}/{partition}", f"{path}/{partition}")
    return files.read_with_schema_of(df, path)
