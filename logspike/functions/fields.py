"""Column expressions for parsing log fields. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    substring_index,
    timestamp_seconds,
    unix_timestamp,
    when,
)

# A CIK field longer than this is invalid. Characters 4 to 10 of the accession number hold the CIK.
MAX_CIK_LENGTH = 9
ACCESSION_CIK_START = 4
ACCESSION_CIK_LENGTH = 7

_INTEGER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]*)?\z"
_DATETIME_PATTERN = r"\A(?!0000)\d\d\d\d-[01]\d-[0-3]\d [0-2]\d:[0-5]\d:[0-5]\d\z"


def integer(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction because the logs write 200 as ``200.0``."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def flag(text: Column) -> Column:
    """Parse like :func:`integer`, with a fast path for fields that are almost always 0 or 1."""
    return when(text == "0.0", 0).when(text == "1.0", 1).otherwise(integer(text))


def event_time(date: Column, time: Column) -> Column:
    """Parse a UTC timestamp from fields in strict ``yyyy-MM-dd`` and ``HH:mm:ss`` format."""
    text = concat(date, lit(" "), time)
    # TIMESTAMP_NTZ converts to epoch seconds as UTC, regardless of the session time zone.
    epoch_seconds = unix_timestamp(text.try_cast("timestamp_ntz"))
    return when(text.rlike(_DATETIME_PATTERN), timestamp_seconds(epoch_seconds))


def is_cik_too_long(raw_cik: Column) -> Column:
    """Return whether the CIK field exceeds ``MAX_CIK_LENGTH`` and needs repair."""
    return length(raw_cik) > MAX_CIK_LENGTH


def extract_accession_cik(accession: Column) -> Column:
    """Extract the CIK string from the prefix of an accession number."""
    return accession.substr(ACCESSION_CIK_START, ACCESSION_CIK_LENGTH)


def repaired_cik(raw_cik: Column, accession: Column) -> Column:
    """Parse the company's CIK, falling back to the accession number if the field is too long."""
    text = when(is_cik_too_long(raw_cik), extract_accession_cik(accession)).otherwise(
        raw_cik
    )
    return integer(text).cast("long")


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null so that aggregations ignore them."""
    return when(col(col_name) != "", col(col_name))


def network_prefix(ip: Column) -> Column:
    """Return the IP address without its last octet, or null if it contains no dot."""
    last_octet = substring_index(ip, ".", -1)
    return when(ip.contains("."), left(ip, length(ip) - length(last_octet) - 1))


def is_failed() -> Column:
    """Return whether the request has an HTTP error status."""
    return col("code") >= 400


def is_crawler() -> Column:
    """Return whether the client identified itself as a crawler. Never null."""
    return col("crawler").eqNullSafe(1)


def is_reader() -> Column:
    """Return whether the request has a client IP address and a crawler flag of 0."""
    return (col("ip") != "") & (col("crawler") == 0)
