"""Log topics backed by Kafka or by a directory of Parquet files.

Both stream records with the :data:`logspike.schemas.TOPIC_RECORDS` schema. A record's value
is a full log line and its key is the line's first field, the client IP address.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha1
from typing import Protocol
from urllib.parse import parse_qsl, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    substring_index,
)

from logspike.schemas import BIGINT, STRING, TOPIC_RECORDS, schema
from logspike.sources import files

KAFKA_SCHEME = "kafka://"

# Batch up to 16 KB per partition. Idempotence preserves ordering across producer retries.
_PRODUCER_OPTIONS = {"kafka.batch.size": "16384", "kafka.enable.idempotence": "true"}

_PARTITION_BITS = 16
_PUBLISHED_BATCH_PREFIX = "records-from-"
_PUBLISHED_RECORDS_SCHEMA = schema(*TOPIC_RECORDS, file_name=STRING, line_id=BIGINT)


class Topic(Protocol):
    """Interface for publishing and consuming log lines."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""

    def publish(self, lines: DataFrame) -> None:
        """Publish ``lines`` partitioned by key, preserving each key's line order within a file."""

    def backlog(self, spark: SparkSession, progress: dict, read: int) -> int:
        """Return a job's consumer lag from its source ``progress`` and ``read`` record count."""


def open_topic(uri: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic.

    Spark Kafka connector options may be given as a query string: ``?startingOffsets=earliest``.
    """
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(uri)
    location, _, query_string = uri.removeprefix(KAFKA_SCHEME).partition("?")
    servers, _, name = location.partition("/")
    if not servers or not name:
        raise ValueError(
            f"expected {KAFKA_SCHEME}host:port/topic; got {KAFKA_SCHEME}{location}"
        )
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)))


def to_keyed_records(lines: DataFrame) -> DataFrame:
    """Convert lines to binary ``key`` and ``value``, keeping ``file_name`` and ``line_id``."""
    return lines.select(
        "file_name",
        "line_id",
        substring_index("value", ",", 1).cast("binary").alias("key"),
        col("value").cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class StagedFile:
    """A log file whose records are staged in a hidden ``folder`` until ``publish`` is called."""

    name: str
    folder: str
    publish: Callable[[], None]


@dataclass
class FolderTopic:
    """A topic backed by the Parquet files at or below ``path``. Adding files appends records."""

    path: str
    partitions: int = 8

    def __post_init__(self) -> None:
        self._counted_files: set[str] = set()
        self._counted_records = 0

    def stream(self, spark: SparkSession) -> DataFrame:
        files.make_folder(spark, self.path)
        return files.stream_table(spark, TOPIC_RECORDS, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records. Those from :meth:`publish` include ``file_name`` and ``line_id``."""
        return spark.read.schema(_PUBLISHED_RECORDS_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, lines: DataFrame) -> None:
        """Append ``lines`` as one directory per topic partition, ordered by ``record_id``.

        Range partitioning splits a topic partition across tasks to avoid skew from hot keys. The
        records are published atomically: if a job saw one partition first, its watermark would
        close the windows of the others.
        """
        spark = lines.sparkSession
        first_id = self._next_record_id(spark)
        records = self._numbered(
            lines, first_id, ["partition_id", "file_name", "line_id"]
        )
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        records.withColumn("partition", records.partition_id).write.parquet(
            staging_path, partitionBy="partition"
        )
        if files.list_names(spark, staging_path):
            self._reveal(spark, staging_path, first_id)

    def stage_files(self, lines: DataFrame) -> list[StagedFile]:
        """Write records to a hidden staging directory, with one partition per ``file_name``.

        The returned files are sorted by name and must be published in that order. Publishing each
        takes one rename. File names are observed during the write to avoid reading the data back.
        """
        spark = lines.sparkSession
        observation = Observation()
        first_id = self._next_record_id(spark)
        staging_path = f"{self.path}/_{uuid.uuid4().hex}/files"
        records = self._numbered(
            lines, first_id, ["file_name", "partition_id", "line_id"]
        )
        with_file_hash = records.withColumn("file", F.sha1("file_name"))
        observed = with_file_hash.observe(
            observation, collect_set("file_name").alias("names")
        )
        files.write_partitioned(observed, "file", staging_path)
        folders = [
            f"{staging_path}/{folder}"
            for folder in files.list_names(spark, staging_path)
        ]
        names = observation.get["names"] if folders else []
        name_by_folder = {
            f"{staging_path}/file={sha1(name.encode()).hexdigest()}": name
            for name in names
        }
        sorted_files = sorted((name_by_folder[folder], folder) for folder in folders)
        # Every earlier file has at least one record, so `min_id` is a lower bound on a file's ids.
        return [
            StagedFile(name, folder, partial(self._reveal, spark, folder, min_id))
            for min_id, (name, folder) in enumerate(sorted_files, first_id)
        ]

    def last_file(self, spark: SparkSession) -> str | None:
        """Return the maximum ``file_name`` in the latest published batch, if there is one."""
        return self._last_published(spark, "file_name")

    def backlog(self, spark: SparkSession, progress: dict, read: int) -> int:
        """Return the number of unread records. Each file is counted once, when first seen."""
        if (
            new_files := set(map(unquote, self.read(spark).inputFiles()))
            - self._counted_files
        ):
            self._counted_records += (
                spark.read.schema(TOPIC_RECORDS).parquet(*new_files).count()
            )
            self._counted_files |= new_files
        return self._counted_records - read

    def _numbered(
        self, lines: DataFrame, first_id: int, sort_columns: list[str]
    ) -> DataFrame:
        return (
            to_keyed_records(lines)
            .withColumn("partition_id", pmod(F.hash("key"), lit(self.partitions)))
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .withColumn("record_id", first_id + monotonically_increasing_id())
            .withColumn("arrived_at", current_timestamp())
        )

    def _reveal(self, spark: SparkSession, staging_path: str, first_id: int) -> None:
        files.rename(
            spark, staging_path, f"{self.path}/{_PUBLISHED_BATCH_PREFIX}{first_id:019d}"
        )

    def _next_record_id(self, spark: SparkSession) -> int:
        last_id = self._last_published(spark, "record_id")
        return 0 if last_id is None else last_id + 1

    def _last_published(self, spark: SparkSession, column: str) -> int | str | None:
        names = files.list_names(spark, self.path)
        published = [name for name in names if name.startswith(_PUBLISHED_BATCH_PREFIX)]
        if not published:
            return None
        return (
            FolderTopic(f"{self.path}/{published[-1]}")
            .read(spark)
            .agg(F.max(column))
            .first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, with additional ``options`` for the ``spark-sql-kafka-0-10`` connector.

    A new job starts from the latest offsets unless ``options`` overrides this.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        return from_kafka(
            spark.readStream.load(format="kafka", **options | self.options)
        )

    def publish(self, lines: DataFrame) -> None:
        """Publish each (key, file) group from one task, as ordering only holds per producer."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
        }
        partitioned = to_keyed_records(lines).repartition("key", "file_name")
        messages = partitioned.sortWithinPartitions("file_name", "line_id").select(
            "key", "value"
        )
        messages.write.save(format="kafka", mode="append", **options | self.options)

    def backlog(self, spark: SparkSession, progress: dict, read: int) -> int:
        def sum_offsets(offsets: dict) -> int:
            return sum(offsets[self.name].values())

        # A batch replayed after a restart has not fetched the latest offsets from the brokers.
        return sum_offsets(
            progress.get("latestOffset") or progress["endOffset"]
        ) - sum_offsets(progress["endOffset"])


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to topic records, deriving ``record_id`` from offset and partition."""
    return messages.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("record_id"),
        "key",
        "value",
        col("partition").alias("partition_id"),
        col("timestamp").alias("arrived_at"),
    )
