"""File system and Parquet I/O utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default a file stream skips any file that is a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 64
_ROW_GROUP_BYTES = 16 << 20


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using session credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory at ``path`` and its parents, if they are missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or below ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system; fail if ``target`` exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fail if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that Spark can prune from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_partitions(
    spark: SparkSession, schema: StructType, path: str, partition_paths: Sequence[str]
) -> DataFrame:
    """Read the given partitions of the table at ``path`` without listing the others."""
    if not partition_paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(schema.names)
    )


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_partitioned(df: DataFrame, column: str, path: str) -> None:
    """Write a new table partitioned by a low-cardinality ``column``, without a shuffle.

    By default, each task sorts its rows by the partition column before writing. With concurrent
    writers it keeps one file open per partition and buffers at most one encoded row group per
    file. A task falls back to sorting its remaining rows only if it reaches the writer limit.
    """
    conf = df.sparkSession.conf
    was_unset = conf.get(_MAX_CONCURRENT_WRITERS_KEY, None) is None
    if was_unset:
        conf.set(_MAX_CONCURRENT_WRITERS_KEY, _MAX_CONCURRENT_WRITERS)
    try:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            column
        ).parquet(path)
    finally:
        if was_unset:
            conf.unset(_MAX_CONCURRENT_WRITERS_KEY)


def stream_table(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Stream the Parquet files at or below ``path``: existing files first, then new ones."""
    reader = spark.readStream.schema(schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    return reader.parquet(path, recursiveFileLookup=True)
