"""Replay recorded data to a streaming job in batches that simulate its original arrival."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from logspike.sources import files
from logspike.sources.logs import write_log_files


@dataclass(frozen=True)
class Replay:
    """Stages partitions of recorded data under ``folder`` and moves them into :attr:`inbox` on demand.

    Rows are only partitioned, never added, modified or dropped.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of_rows(cls, df: DataFrame, delivery_key: Column, folder: str) -> "Replay":
        """Stage one Parquet partition per value of ``delivery_key``."""
        replay = cls._create(df.sparkSession, folder)
        df.withColumn("delivery", delivery_key).write.partitionBy("delivery").parquet(
            replay._waiting
        )
        return replay

    @classmethod
    def of_log_files(cls, lines: DataFrame, folder: str) -> "Replay":
        """Stage one text partition per ``file_name``."""
        replay = cls._create(lines.sparkSession, folder)
        write_log_files(lines, replay._waiting)
        return replay

    @classmethod
    def _create(cls, spark: SparkSession, folder: str) -> "Replay":
        replay = cls(spark, folder)
        files.make_folder(spark, replay.inbox)
        return replay

    @property
    def inbox(self) -> str:
        """The input directory monitored by the streaming job."""
        return f"{self.folder}/inbox"

    @property
    def _waiting(self) -> str:
        return f"{self.folder}/waiting"

    def stream(self, schema: StructType) -> DataFrame:
        """Read the Parquet files in the inbox as a stream."""
        return files.stream_table(self.spark, schema, self.inbox)

    def deliver(self, delivery_key: str) -> None:
        """Move the partition for ``delivery_key`` into the inbox, if it exists."""
        if files.exists(self.spark, f"{self._waiting}/delivery={delivery_key}"):
            self._move(f"delivery={delivery_key}")

    def deliveries(self, at_most: int | None = None) -> Iterator[list[str]]:
        """Move all staged partitions into the inbox in name order, yielding after each batch.

        Each batch is one partition by default. ``at_most`` caps the number of evenly sized batches.
        """
        partitions = files.list_names(self.spark, self._waiting)
        num_batches = min(len(partitions), at_most or len(partitions))
        for i in range(num_batches):
            batch = partitions[
                i
                * len(partitions)
                // num_batches : (i + 1)
                * len(partitions)
                // num_batches
            ]
            for partition in batch:
                self._move(partition)
            yield batch

    def _move(self, partition: str) -> None:
        files.rename(
            self.spark, f"{self._waiting}/{partition}", f"{self.inbox}/{partition}"
        )
