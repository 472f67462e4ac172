"""Cache intermediate results or write them to scratch tables on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from logspike.session import is_local
from logspike.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logspike-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/logspike/{prefix}-{uuid.uuid4().hex}"


def write_scratch(spark: SparkSession, writer: DataFrameWriter) -> str:
    """Write Parquet to a new directory that is deleted when Spark exits, and return its path."""
    scratch_dir = new_scratch_path(spark, "scratch")
    writer.mode("errorifexists").parquet(scratch_dir)
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Use this to truncate lineage in loops, or when several branches of a plan would each reparse
    the logs. The table survives executor loss and gives Spark accurate size statistics for
    choosing a join strategy.
    """
    spark = rows.sparkSession
    # Dictionary encoding can shrink millions of rows into a file below Spark's broadcast threshold.
    scratch_dir = write_scratch(
        spark, rows.write.option("parquet.enable.dictionary", False)
    )
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
