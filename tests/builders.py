"""Builders for small test inputs. All addresses, companies and filings are synthetic."""

import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logspike.operators.parsing import LOG_FIELDS
from logspike.schemas import LOG_LINES, TOPIC_RECORDS
from logspike.sources.tables import TABLE_SCHEMAS
from logspike.sources.topics import FolderTopic

HEADER = ",".join(LOG_FIELDS)
WINDOW = timedelta(minutes=5)


def utc_datetime(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2024-01-04 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-04 {text}")


def line(when: datetime | str, cik: object = 101, **fields: object) -> str:
    """Build a log line from valid defaults, with ``fields`` as overrides."""
    event_time = utc_datetime(when) if isinstance(when, str) else when
    defaults = dict.fromkeys(LOG_FIELDS, "0.0") | {
        "ip": "10.0.0.aaa",
        "date": f"{event_time:%Y-%m-%d}",
        "time": f"{event_time:%H:%M:%S}",
        "cik": f"{cik}.0" if isinstance(cik, int) else cik,
        "accession": "0007654321-24-000001",
        "extention": "view.htm",
        "code": "200.0",
        "size": "512.0",
    }
    return ",".join(str(value) for value in (defaults | fields).values())


def baseline_row(start: str, cik: int | None, avg_count: float) -> tuple:
    """Build a baseline row."""
    return (
        f"{utc_datetime(start):%H:%M:%S}",
        f"{utc_datetime(start) + WINDOW:%H:%M:%S}",
        cik,
        avg_count,
    )


def alert_row(
    start: datetime | str, cik: int, requests: int = 5, avg_count: float = 1.0
) -> tuple:
    """Build an alert table row."""
    window_start = utc_datetime(start) if isinstance(start, str) else start
    slot_bounds = f"{window_start:%H:%M:%S}", f"{window_start + WINDOW:%H:%M:%S}"
    return (
        window_start,
        window_start + WINDOW,
        cik,
        requests,
        *slot_bounds,
        cik,
        avg_count,
        4 * avg_count,
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def to_archive_rows(
    values: Iterable[str], file_name: str = "access.csv"
) -> list[tuple]:
    return [(line_id, file_name, value) for line_id, value in enumerate(values)]


def make_lines_df(spark: SparkSession, values: Iterable[str]) -> DataFrame:
    return make_df(spark, to_archive_rows(values), LOG_LINES)


def sample_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet. Tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class FakeTopic:
    """A directory-backed topic that tests publish to one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.topic = FolderTopic(str(folder))
        self.records = self.topic.stream(spark)
        self._folder = folder
        self._record_ids = count()
        self._file_numbers = count()

    def send(self, *values: str, arrived_at: str = "12:00:00") -> None:
        rows = [
            (next(self._record_ids), None, v.encode(), 0, utc_datetime(arrived_at))
            for v in values
        ]
        temp_path = self._folder / f"_{next(self._file_numbers)}.parquet"
        pq.write_table(make_arrow_table(rows, TOPIC_RECORDS), temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash between the sink write and the checkpoint commit."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
