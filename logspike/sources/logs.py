"""Read and write archived log files: plain text, one request per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id, sha1, when

from logspike.sources.files import UNLIMITED_FILE_AGE_OPTIONS

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
_IDS_PER_BYTE = 1 << 16

_MAX_NAME_LENGTH = 60


def read_log_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files matching ``pattern`` as ``line_id``, ``file_name`` and ``value`` columns.

    ``line_id`` increases with the line's position in its file but is not consecutive. It is derived
    from the byte offset of the file split, so no shuffle is needed regardless of file size.
    """
    split_base_id = col("_metadata.file_block_start") * _IDS_PER_BYTE
    line_id = split_base_id + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return spark.read.text(pattern).select(
        line_id.alias("line_id"), col("_metadata.file_path").alias("file_name"), "value"
    )


def stream_log_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream lines from existing and new files matching ``pattern``. Each path is read once."""
    return spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS).text(pattern)


def write_log_files(lines: DataFrame, path: str) -> str:
    """Write ``lines`` as text partitioned by ``file_name`` and return a glob for the output.

    Each task writes its own part file, which avoids a shuffle and parallelises large log files.
    """
    # Hash long names, which could exceed the directory name length limit once escaped.
    too_long = length("file_name") > _MAX_NAME_LENGTH
    name = when(too_long, sha1("file_name")).otherwise(col("file_name"))
    lines.select(name.alias("file_name"), "value").write.partitionBy("file_name").text(
        path
    )
    return f"{path}/*"
