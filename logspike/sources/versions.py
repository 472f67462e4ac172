"""Versioned, copy-on-write Parquet tables. Writes add a version and never delete files.

Each write creates a new data directory, then a small commit file listing the active directories.
Readers see the previous snapshot until that file appears, so an interrupted write loses no data.
A commit can record the id of the micro-batch that produced it, which lets a streaming job detect
replayed batches. Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logspike.sources import files
from logspike.sources.daily import daily_partitioned_writer, collect_distinct_dates
from logspike.workspace import cached

_UNPARTITIONED_KEY = "all"


@dataclass(frozen=True)
class Commit:
    """A table version, mapping each partition to its directory relative to the table path."""

    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int | None = None


class CommitLog:
    """The commit history of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        commit_files = files.list_names(spark, f"{path}/_commits")
        self._seen = int(commit_files[-1].removesuffix(".json")) if commit_files else 0

    @property
    def version(self) -> int:
        """The latest version number, or 0 if the table has no commits."""
        while files.exists(self.spark, self._commit_path(self._seen + 1)):
            self._seen += 1
        return self._seen

    def folders(self, version: int | None = None) -> list[str]:
        """Return the plain Parquet directories that make up ``version``, by default the latest."""
        return [
            f"{self.path}/{folder}"
            for _, folder in sorted(self._commit(version).folders.items())
        ]

    def superseded(self) -> list[str]:
        """Return directories referenced only by earlier versions. Cleanup is left to the owner."""
        latest = self.version
        old_folders = {
            folder for version in range(1, latest) for folder in self.folders(version)
        }
        unused_folders = old_folders.difference(self.folders(latest))
        return sorted(
            folder for folder in unused_folders if files.exists(self.spark, folder)
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been committed.

        This relies on increasing batch ids, so a table must be used with only one checkpoint.
        """
        last_batch_id = self._commit().batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    def _commit(self, version: int | None = None) -> Commit:
        version = self.version if version is None else version
        if version == 0:
            return Commit()
        return Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def _new_folder(self, base: Commit) -> str:
        return f"version={base.version + 1}-{uuid.uuid4().hex}"

    def _append_commit(
        self, base: Commit, folders: dict[str, str], batch_id: int | None
    ) -> None:
        commit = Commit(
            base.version + 1, folders, base.batch_id if batch_id is None else batch_id
        )
        temp_path = f"{self.path}/_commits/_{uuid.uuid4().hex}"
        files.write_text(self.spark, temp_path, json.dumps(asdict(commit)))
        files.rename(self.spark, temp_path, self._commit_path(commit.version))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"


class VersionedTable(CommitLog):
    """A table where each version is a full snapshot. Earlier versions remain readable."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, by default the latest."""
        return files.read_partitions(
            self.spark, self.schema, self.path, self.folders(version)
        )

    def publish(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit ``df`` as a new version, unless ``check`` raises on the written data."""
        base = self._commit()
        version_folder = self._new_folder(base)
        df = df.select(self.schema.names)
        df.write.parquet(f"{self.path}/{version_folder}")
        if check:
            check(files.read_with_schema_of(df, f"{self.path}/{version_folder}"))
        self._append_commit(base, {_UNPARTITIONED_KEY: version_folder}, batch_id)

    def publish_if_changed(self, df: DataFrame) -> None:
        """Publish ``df`` unless the latest version contains exactly the same rows."""
        df = df.select(self.schema.names)
        current = self.read()
        if (
            not self.version
            or not df.exceptAll(current).union(current.exceptAll(df)).isEmpty()
        ):
            self.publish(df)


class VersionedDailyTable(CommitLog):
    """A versioned table partitioned by the date column named by ``day``.

    Each write rewrites only the affected partitions and commits them atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.day = day

    def days(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions."""
        return sorted(map(date.fromisoformat, self._commit().folders))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, by default all partitions."""
        partitions = self._commit().folders
        selected_days = (
            partitions
            if days is None
            else partitions.keys() & {day.isoformat() for day in days}
        )
        partition_paths = [
            f"{self.path}/{partitions[day]}" for day in sorted(selected_days)
        ]
        return files.read_partitions(
            self.spark, self.schema, self.path, partition_paths
        )

    def replace_days(
        self, df: DataFrame, batch_id: int | None = None, clear: Iterable[date] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others listed in ``clear``."""
        base = self._commit()
        version_folder = self._new_folder(base)
        daily_partitioned_writer(df.select(self.schema.names), self.day).parquet(
            f"{self.path}/{version_folder}"
        )
        new_partitions = {
            folder.removeprefix(f"{self.day}="): f"{version_folder}/{folder}"
            for folder in files.list_names(self.spark, f"{self.path}/{version_folder}")
        }
        self._append_commit(
            base, _exclude_partitions(base.folders, clear) | new_partitions, batch_id
        )

    def upsert(
        self, df: DataFrame, key_columns: list[str], update: bool = True
    ) -> None:
        """Insert rows with new keys and, if ``update`` is true, update rows with existing keys.

        No version is committed if a non-empty table is unchanged.
        """
        if not self.days():
            self.replace_days(df)
            return
        df = df.select(self.schema.names)
        existing = self.read(collect_distinct_dates(df, self.day))
        delta = (
            df.subtract(existing)
            if update
            else df.join(existing, key_columns, "left_anti")
        )
        with cached(delta) as changes:
            if days := collect_distinct_dates(changes, self.day):
                unchanged = self.read(days).join(changes, key_columns, "left_anti")
                self.replace_days(unchanged.unionByName(changes))

    def expire_before(self, cutoff_date: date) -> None:
        """Drop partitions before ``cutoff_date`` from the table without deleting their files."""
        if expired := [day for day in self.days() if day < cutoff_date]:
            base = self._commit()
            self._append_commit(base, _exclude_partitions(base.folders, expired), None)


def _exclude_partitions(
    partitions: dict[str, str], days: Iterable[date]
) -> dict[str, str]:
    excluded_days = {day.isoformat() for day in days}
    return {
        day: folder for day, folder in partitions.items() if day not in excluded_days
    }
