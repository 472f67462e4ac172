"""Explicit schemas for the stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields`` followed by the nullable ``columns``."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


LOG_LINES = schema(line_id=BIGINT, file_name=STRING, value=STRING)

TOPIC_RECORDS = schema(
    record_id=BIGINT, key=BINARY, value=BINARY, partition_id=INT, arrived_at=TIMESTAMP
)

REQUESTS = schema(
    ip=STRING,
    date=STRING,
    time=STRING,
    event_time=TIMESTAMP,
    accession=STRING,
    extention=STRING,
    code=INT,
    size=INT,
    idx=INT,
    norefer=INT,
    noagent=INT,
    find=INT,
    crawler=INT,
    cik=BIGINT,
)

BASELINE = schema(start_time=STRING, end_time=STRING, cik=BIGINT, avg_cnt=DOUBLE)
# `cik` comes first because joins sort much faster with a high-cardinality leading column.
BASELINE_KEY = ["cik", "start_time", "end_time"]

ALERTS = schema(
    stream_start=TIMESTAMP,
    stream_end=TIMESTAMP,
    stream_cik=BIGINT,
    stream_count=BIGINT,
    start_time=STRING,
    end_time=STRING,
    cik=BIGINT,
    avg_cnt=DOUBLE,
    big_cnt=DOUBLE,
)
ALERT_KEY = ["stream_start", "cik"]

COMPANIES = schema(cik=BIGINT, ticker=STRING, name=STRING)
