"""Log line parser shared by all batch and streaming jobs.

Input is any DataFrame whose ``value`` column holds a line, as text or as UTF-8 bytes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, split, struct

from logspike.functions import fields
from logspike.schemas import REQUESTS

# The comma-separated fields of a line, in order. Spelling matches the log header.
LOG_FIELDS = (
    "ip",
    "date",
    "time",
    "unused",
    "cik",
    "accession",
    "extention",
    "code",
    "size",
    "idx",
    "norefer",
    "noagent",
    "find",
    "crawler",
)
HEADER_START = "ip"
REQUEST_COLUMNS = tuple(REQUESTS.names)

_STRING_FIELDS = ("ip", "date", "time", "accession", "extention")
_INTEGER_FIELDS = ("code", "size", "find")
_FLAG_FIELDS = ("idx", "norefer", "noagent", "crawler")

# Maps each supported output column to its source fields and the function that parses them.
_COLUMN_PARSERS: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = {
    **{name: ((name,), lambda text: text) for name in _STRING_FIELDS},
    **{name: ((name,), fields.integer) for name in _INTEGER_FIELDS},
    **{name: ((name,), fields.flag) for name in _FLAG_FIELDS},
    "event_time": (("date", "time"), fields.event_time),
    "cik": (("cik", "accession"), fields.repaired_cik),
    "raw_cik": (("cik",), lambda text: text),
    "is_header": (("ip",), lambda text: text == HEADER_START),
}


def parse_lines(
    lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line, including headers, with the ``keep`` then the parsed ``columns``.

    In addition to the request columns, ``is_header`` and the unrepaired ``raw_cik`` are supported.
    Lines are split on commas, ignoring quoting, and only up to the last required field.
    """
    max_field_index = max(
        LOG_FIELDS.index(field)
        for name in columns
        for field in _COLUMN_PARSERS[name][0]
    )
    raw_fields = split(col("value").cast("string"), ",", max_field_index + 2)

    def parse_column(name: str) -> Column:
        source_fields, parser = _COLUMN_PARSERS[name]
        return parser(
            *(get("fields", LOG_FIELDS.index(field)) for field in source_fields)
        ).alias(name)

    # The generator blocks predicate pushdown. With a plain projection, each downstream filter would
    # be pushed down with its own copy of the parsing expressions, tripling the cost of a scan.
    parsed = inline(array(struct(*(parse_column(name) for name in columns))))
    return lines.select(*keep, raw_fields.alias("fields")).select(*keep, parsed)


def parse_requests(
    lines: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse lines into typed requests, dropping nulls and headers but keeping malformed lines."""
    parsed = parse_lines(lines, [*columns, "is_header"], keep)
    return parsed.filter(~col("is_header")).drop("is_header")


def parse_timestamped_requests(
    lines: DataFrame, *columns: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``event_time`` and ``columns``, dropping requests with a null ``event_time``."""
    requests = parse_requests(lines, ["event_time", *columns], keep)
    return requests.filter(col("event_time").isNotNull())


def parse_valid_requests(
    lines: DataFrame, *columns: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``event_time``, ``cik`` and ``columns``, dropping requests with a null time or CIK."""
    return parse_requests(lines, ["event_time", "cik", *columns], keep).filter(
        is_valid_request()
    )


def is_valid_request() -> Column:
    """Check that a request has the ``event_time`` and ``cik`` required for window counts."""
    return col("event_time").isNotNull() & col("cik").isNotNull()
