"""Parquet input tables for the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logspike import schemas
from logspike.sources.files import stream_table

TABLE_SCHEMAS = {
    "log_archive": schemas.LOG_LINES,
    "log_topic": schemas.TOPIC_RECORDS,
    "unsynced_topic": schemas.TOPIC_RECORDS,
    "stored_baseline": schemas.BASELINE,
    "alert_history": schemas.ALERTS,
    "companies": schemas.COMPANIES,
}


@dataclass(frozen=True)
class Tables:
    """Catalog of tables in ``folder``, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a stream: existing files first, then new ones."""
        return stream_table(self.spark, TABLE_SCHEMAS[name], self.path(name))

    @property
    def archive(self) -> DataFrame:
        """The archived log lines."""
        return self.read("log_archive")

    @property
    def topic(self) -> DataFrame:
        """The records of the live log topic."""
        return self.read("log_topic")

    @property
    def baseline(self) -> DataFrame:
        """The current baseline."""
        return self.read("stored_baseline")

    @property
    def alerts(self) -> DataFrame:
        """The alert history, including duplicates."""
        return self.read("alert_history")

    @property
    def companies(self) -> DataFrame:
        """The raw ticker list."""
        return self.read("companies")
