"""Protect streaming jobs from future-dated records caused by server clock skew.

Any request can advance the watermark, so a single one dated next year would close every window.
Both filters are stateless and evaluate each record independently, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from logspike.functions.clock import add_seconds
from logspike.operators.parsing import parse_lines, parse_requests


def select_future_dated_requests(
    records: DataFrame, max_lead_seconds: int
) -> DataFrame:
    """Return records whose event time is more than ``max_lead_seconds`` after their arrival.

    The result includes the parsed ``event_time`` and ``cik`` columns.
    """
    requests = parse_requests(records, ["event_time", "cik"], keep=records.columns)
    return requests.filter(_is_future_dated(max_lead_seconds))


def drop_future_dated_records(records: DataFrame, max_lead_seconds: int) -> DataFrame:
    """Drop records whose event time is more than ``max_lead_seconds`` after their arrival.

    Records with a null event time are kept.
    """
    parsed = parse_lines(records, ["event_time"], keep=records.columns)
    return parsed.filter(~_is_future_dated(max_lead_seconds)).drop("event_time")


def _is_future_dated(max_lead_seconds: int) -> Column:
    return (col("event_time") > add_seconds("arrived_at", max_lead_seconds)).eqNullSafe(
        True
    )
