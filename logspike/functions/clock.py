"""UTC date and time helpers that use epoch arithmetic to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def window_start(timestamp: Column | str, window_seconds: Column | int) -> Column:
    """Return the start of the midnight-aligned tumbling window containing ``timestamp``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(window_seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def second_of_day(timestamp: Column | str) -> Column:
    """Return whole seconds since UTC midnight. For a window start, this identifies its time slot."""
    return pmod(unix_seconds(timestamp), lit(DAY))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (second_of_day(timestamp) / HOUR).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``. A full day wraps to ``00:00:00``."""
    # Parse and format in the same time zone, on a date with no DST or offset change in any zone.
    midnight = lit("2015-01-15").cast("timestamp")
    return date_format(timestamp_seconds(unix_seconds(midnight) + seconds), "HH:mm:ss")


def slot_bounds(slot: Column, window_seconds: int) -> list[Column]:
    """Return ``start_time`` and ``end_time`` for the slot starting ``slot`` seconds after midnight."""
    return [
        format_time_of_day(slot).alias("start_time"),
        format_time_of_day(slot + window_seconds).alias("end_time"),
    ]
