"""Tests for parsing log lines into typed requests. All malformed lines here are synthetic."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logspike.operators.parsing import LOG_FIELDS, REQUEST_COLUMNS, parse_requests
from tests.builders import HEADER, utc_datetime, make_df, line, make_lines_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.odd_tables import DIRTY_FIELD_VALUES, INVALID_LINES


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def parsed(request, spark, configure):
    """Return a function that parses one column in line order, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def parse_column(name: str, lines) -> list:
        requests_df = parse_requests(
            make_lines_df(spark, lines), [name], keep=["line_id"]
        )
        return [value for _, value in sorted(collect_sorted_rows(requests_df))]

    return parse_column


def test_maps_each_field_to_its_column(spark):
    text = "1.2.3.x,2024-01-04,10:00:07,9,55.0,acc,a.htm,404.0,8.0,1.0,2.0,3.0,4.0,5.0,ignored"
    expected_prefix = (
        "1.2.3.x",
        "2024-01-04",
        "10:00:07",
        utc_datetime("10:00:07"),
        "acc",
        "a.htm",
    )
    assert_rows(
        parse_requests(make_lines_df(spark, [text])),
        [(*expected_prefix, 404, 8, 1, 2, 3, 4, 5, 55)],
    )


def test_only_overlong_cik_is_repaired_from_accession(parsed):
    cases = {
        "1234567": 1234567,
        "1234567.0": 1234567,
        "123456789": 123456789,
        "n/a": None,
        "": None,
        "12345678.0": 7654321,
        "0001234567": 7654321,
        "99999999999": 7654321,
    }
    assert parsed("cik", [line("10:00:00", raw_cik) for raw_cik in cases]) == list(
        cases.values()
    )


def test_cik_repair_handles_short_or_invalid_accession(parsed):
    cases = {"00012": 12, "000": None, "": None, "unknown-filing": None}
    lines = [line("10:00:00", "9" * 10, accession=accession) for accession in cases]
    assert parsed("cik", lines) == list(cases.values())


def test_decimals_are_truncated_and_invalid_numbers_become_null(parsed):
    valid_cases = {
        "12.7": 12,
        "-12.7": -12,
        "+3": 3,
        "5.": 5,
        "007": 7,
        "-2147483648": -(2**31),
    }
    invalid_values = [
        ".5",
        "1e3",
        " 1",
        "1 ",
        "1\n",
        "1.2.3",
        "1.x",
        "-",
        "٣",
        "2147483648",
        "",
    ]
    lines = [line("10:00:00", size=text) for text in [*valid_cases, *invalid_values]]
    assert parsed("size", lines) == [
        *valid_cases.values(),
        *[None] * len(invalid_values),
    ]


def test_malformed_or_out_of_range_timestamps_become_null(parsed):
    lines = [
        line("10:00:00", **{name: text})
        for name in ("date", "time")
        for text in DIRTY_FIELD_VALUES[name]
    ]
    assert parsed("event_time", lines) == [None] * len(lines)


def test_timestamps_parse_as_utc_even_in_session_timezone_dst_gap(parsed):
    timestamps = [
        utc_datetime("2024-03-10 02:30:00"),
        utc_datetime("2024-02-29 23:59:59"),
        utc_datetime("1969-12-31 23:59:59"),
    ]
    assert parsed("event_time", map(line, timestamps)) == timestamps


def test_only_exact_headers_are_dropped(parsed):
    lines = [HEADER, "broken", HEADER, "ip", " ip,date", "IP,date", ""]
    assert parsed("ip", lines) == ["broken", " ip", "IP", ""]


def test_quoted_comma_shifts_subsequent_fields(parsed):
    assert parsed("size", [line("10:00:00", extention='"a,b.htm"')]) == [200]


def test_binary_values_are_decoded_and_nulls_are_skipped(spark):
    values = [("é.1,2024-01-04".encode(),), (None,), (b"\xff,2024-01-05",)]
    requests_df = parse_requests(make_df(spark, values, "value binary"), ["ip", "date"])
    assert_rows(requests_df, [("é.1", "2024-01-04"), ("�", "2024-01-05")])


def reference_parse_line(text: str) -> tuple:
    row = dict.fromkeys(LOG_FIELDS) | dict(zip(LOG_FIELDS, text.split(",")))
    if len(row["cik"] or "") > 9:
        row["cik"] = (row["accession"] or "")[3:10]
    for name in ("cik", *LOG_FIELDS[7:]):
        match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", row[name] or "")
        row[name] = (
            int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None
        )
    timestamp_text = f"{row['date']} {row['time']}"
    try:
        timestamp = datetime.strptime(timestamp_text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        timestamp = None
    row["event_time"] = timestamp if str(timestamp) == timestamp_text else None
    return tuple(row[name] for name in REQUEST_COLUMNS)


@st.composite
def damaged_lines(draw) -> str:
    text = line(draw(st.datetimes(datetime(1900, 1, 1))), draw(st.integers(0, 10**9)))
    start = draw(st.integers(0, len(text)))
    replacement = draw(
        st.text("0123456789+-.,: \tTZe٣", max_size=3) | st.sampled_from(INVALID_LINES)
    )
    return (
        text[:start]
        + replacement
        + text[start + draw(st.sampled_from([0, 1, 1, 2, 200])) :]
    )


@given(st.lists(damaged_lines(), min_size=80, max_size=80))
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
def test_parser_matches_reference_on_malformed_lines(spark, lines):
    expected = [
        reference_parse_line(text) for text in lines if text.split(",")[0] != "ip"
    ]
    assert_rows(parse_requests(make_lines_df(spark, lines)), expected)
