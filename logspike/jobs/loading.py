"""Validate raw input, loading valid rows and quarantining invalid ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logspike.operators.companies import clean_companies, rejected_companies
from logspike.operators.quality import triage_lines
from logspike.sources.files import read_with_schema_of, write_partitioned
from logspike.sources.versions import VersionedTable


class LoadResult(NamedTuple):
    """The clean and quarantined rows written by a load."""

    clean: DataFrame
    quarantine: DataFrame


def load_archive(lines: DataFrame, output_dir: str) -> LoadResult:
    """Split log lines into clean requests and quarantined rows under a new ``output_dir``.

    A single pass writes the ``verdict=accepted`` and ``verdict=rejected`` partitions and the header
    rows. Raises if their row counts, read from Parquet footers, do not sum to the input count.
    """
    triaged = triage_lines(lines)
    write_partitioned(triaged, "verdict", output_dir)
    stored = read_with_schema_of(triaged, output_dir)

    output_counts = dict(stored.groupBy("verdict").count().collect())
    input_count = lines.count()
    if sum(output_counts.values()) != input_count:
        raise RuntimeError(f"read {input_count} lines, but wrote {output_counts}")

    accepted, rejected = (
        stored.filter(col("verdict") == v) for v in ("accepted", "rejected")
    )
    return LoadResult(
        clean=accepted.drop("value", "reason", "verdict"),
        quarantine=rejected.select("line_id", "file_name", "value", "reason"),
    )


def load_companies(raw: DataFrame, output_dir: str) -> LoadResult:
    """Load the ticker list and quarantine invalid rows. Reloading the same list is a no-op."""

    def publish_table(df: DataFrame, name: str) -> DataFrame:
        table = VersionedTable(raw.sparkSession, f"{output_dir}/{name}", df.schema)
        table.publish_if_changed(df)
        return table.read()

    return LoadResult(
        quarantine=publish_table(rejected_companies(raw), "quarantine"),
        clean=publish_table(clean_companies(raw), "clean"),
    )
