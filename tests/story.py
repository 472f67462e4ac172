"""A few days of synthetic traffic and the expected results, small enough to verify by hand."""

from tests.builders import HEADER, alert_row, line, baseline_row

HISTORY_LINES = [
    HEADER,
    line("2024-01-01 10:00:00", 101),
    *[line("2024-01-03 10:04:59", 101)] * 3,
    line("2024-01-02 10:01:00", 102),
    HEADER,
    line("2024-01-01 23:59:59", 103),
    line("2024-01-01 10:02:00", "garbage-cik", accession="0000000104-24-000001"),
    *[line("2024-01-01 10:00:00", "n/a")] * 2,
    "broken",
]

# Company 101 has no requests on the day between its two active days; this does not lower its mean.
BASELINE_ROWS = [
    baseline_row("10:00:00", 101, 2.0),
    baseline_row("10:00:00", 102, 1.0),
    baseline_row("23:55:00", 103, 1.0),
    baseline_row("10:00:00", 104, 1.0),
    baseline_row("10:00:00", None, 2.0),
]

LIVE_LINES = [
    *[line("2024-01-04 10:00:00", 101)] * 9,
    *[line("2024-01-04 10:01:00", 102)] * 4,  # exactly at the threshold
    *[line("2024-01-04 10:02:00", 104)] * 5,
    *[line("2024-01-04 10:03:00", 105)] * 50,  # no baseline
    *[line("2024-01-04 10:04:00", "n/a")] * 20,  # no valid CIK
    *[line("2024-01-05 10:00:00", 101)] * 8,  # exactly at the threshold
    *[line("2024-01-05 10:01:00", 102)] * 6,
    *[line("2024-01-05 23:56:00", 103)] * 5,
    line(
        "2024-01-06 00:00:30", 105
    ),  # advances the watermark to close the previous window
]

ALERT_ROWS = [
    alert_row("2024-01-04 10:00:00", 101, 9, 2.0),
    alert_row("2024-01-04 10:00:00", 104, 5),
    alert_row("2024-01-05 10:00:00", 102, 6),
    alert_row("2024-01-05 23:55:00", 103, 5),
]

# Company 104 is missing from the lookup table.
COMPANY_ROWS = [(101, "AAA", "Alpha"), (102, "BBB", "Beta"), (103, "CCC", "Gamma")]

EXPECTED_REPORT_BY_MODE = {
    "clock": [
        (1, "AAA", "Alpha", 101, 9, "10:00:00", "10:05:00", 2.0, 8.0),
        (2, "BBB", "Beta", 102, 6, "10:00:00", "10:05:00", 1.0, 4.0),
    ],
    "timestamp": [(1, "CCC", "Gamma", 103, 5, "23:55:00", "00:00:00", 1.0, 4.0)],
}
