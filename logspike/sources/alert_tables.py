"""Append-only tables with one row per window and company, in Parquet or in a database.

Appends are idempotent: existing keys are skipped. That makes it safe to retry a micro-batch
after a failure, and lets a backfill write to the streaming job's table while that job is stopped.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from logspike.functions import clock
from logspike.schemas import ALERT_KEY, ALERTS
from logspike.sources import files
from logspike.sources.daily import daily_partitioned_writer, collect_distinct_dates
from logspike.sources.database import Database
from logspike.workspace import cached


class AlertTable(Protocol):
    """A sink for a job's alerts."""

    def append_new(self, alerts: DataFrame) -> None:
        """Append the alerts whose (window, company) key is not already stored."""


def with_alert_date(alerts: DataFrame) -> DataFrame:
    """Add the ``alert_date`` partition column, the UTC date of the window start."""
    return alerts.withColumn("alert_date", clock.utc_date("stream_start"))


@dataclass(frozen=True)
class ParquetAlerts:
    """Alerts partitioned by date. An append reads only the keys of the affected partitions."""

    spark: SparkSession
    path: str
    layout: StructType = field(default_factory=lambda: ALERTS)
    key: tuple[str, ...] = tuple(ALERT_KEY)

    def read(self) -> DataFrame:
        """Read all stored alerts."""
        return self._read([self.path] if files.exists(self.spark, self.path) else [])

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the alerts for ``days`` without listing files in other partitions."""
        paths = (f"{self.path}/alert_date={day}" for day in days)
        return self._read([path for path in paths if files.exists(self.spark, path)])

    def read_latest(self, column: str) -> DataFrame:
        """Read a superset of the alerts with the maximum value of ``column``.

        Reads only the latest partition if ``column`` is a window bound, otherwise the whole table.
        """
        if column not in ("stream_start", "stream_end"):
            return self.read()
        partitions = files.list_names(self.spark, self.path)
        return self._read([f"{self.path}/{partition}" for partition in partitions[-1:]])

    def stream(self) -> DataFrame:
        """Stream the existing alerts, followed by new ones as they are appended."""
        files.make_folder(self.spark, self.path)
        return files.stream_table(self.spark, self.layout, self.path)

    def append_new(self, alerts: DataFrame) -> None:
        incoming_df = with_alert_date(alerts.select(self.layout.names))
        if not files.exists(self.spark, self.path):
            self._append(incoming_df)
            return
        with cached(incoming_df):
            if days := collect_distinct_dates(incoming_df, "alert_date"):
                new_df = incoming_df.join(
                    self.read_days(days), list(self.key), "left_anti"
                )
                self._append(new_df.select(incoming_df.columns))

    def _append(self, df: DataFrame) -> None:
        daily_partitioned_writer(df, "alert_date").mode("append").parquet(self.path)

    def _read(self, paths: list[str]) -> DataFrame:
        return files.read_partitions(self.spark, self.layout, self.path, paths)


@dataclass(frozen=True)
class DatabaseAlerts:
    """Alerts in a database table, which should have an index on ``(stream_start, cik)``."""

    spark: SparkSession
    database: Database
    table: str
    layout: StructType = field(default_factory=lambda: ALERTS)

    def read(self) -> DataFrame:
        """Read all stored alerts."""
        return self.database.read(self.spark, self.table, self.layout)

    def read_latest(self, column: str) -> DataFrame:
        """Read the alerts with the maximum ``column``, pushing the filter down to the database."""
        return self.database.read_greatest(self.spark, self.table, self.layout, column)

    def append_new(self, alerts: DataFrame) -> None:
        self.database.insert_missing(
            alerts.select(self.layout.names), self.table, ALERT_KEY
        )


@dataclass
class LabelledAlerts:
    """Writes to ``table`` with ``column`` set to the current ``label``, such as a baseline name."""

    table: AlertTable
    column: str
    label: str | None

    def append_new(self, alerts: DataFrame) -> None:
        self.table.append_new(
            alerts.withColumn(self.column, lit(self.label).cast("string"))
        )
