"""Ingest the live feed into a typed request table."""

from pyspark.sql import DataFrame

from logspike.operators.parsing import parse_requests
from logspike.sources.requests import EVENT_DATE, with_event_date
from logspike.streaming.runner import StreamJob, parquet_sink_job


def ingest_job(records: DataFrame, path: str) -> StreamJob:
    """Build a job that appends all requests, even late or malformed ones, partitioned by event date.

    The job is stateless and has no shuffle. The sink's metadata log ensures exactly-once writes.
    """
    requests = with_event_date(parse_requests(records, keep=["record_id"]))
    return parquet_sink_job(requests, path, EVENT_DATE)
