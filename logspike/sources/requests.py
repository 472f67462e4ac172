"""Typed request tables partitioned by event date, with a partition for null event times."""

from pyspark.sql import DataFrame, SparkSession

from logspike.functions import clock
from logspike.schemas import BIGINT, DATE, REQUESTS, schema
from logspike.sources.files import write_partitioned

EVENT_DATE = "event_date"


def with_event_date(requests: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column, the UTC date of ``event_time``."""
    return requests.withColumn(EVENT_DATE, clock.utc_date("event_time"))


def write_requests(requests: DataFrame, path: str) -> None:
    """Write a new request table. Logs are roughly time-ordered, so no shuffle is needed."""
    write_partitioned(with_event_date(requests), EVENT_DATE, path)


def read_requests(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Read a request table whose rows are identified by ``id_column``."""
    table_schema = schema(
        *schema(**{id_column: BIGINT}), *REQUESTS, **{EVENT_DATE: DATE}
    )
    return spark.read.schema(table_schema).parquet(path)
