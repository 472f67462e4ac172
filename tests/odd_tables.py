"""Small, dense synthetic test tables covering ties, boundary values and malformed data.

Traffic is concentrated in a few windows so that every detector fires. The date range includes a
leap day, a DST transition and missing days. IDs are sparse and some are negative.
"""

from datetime import datetime, timedelta
from random import Random

from tests.builders import HEADER, WINDOW, alert_row, utc_datetime, line, baseline_row

HOT_CIK = 101
CIKS = [HOT_CIK] * 6 + [102, 102, 103, 104, 105, 106, 107, 108, 0, -5, 7654321, 9999999]
BOT_IP = "10.9.9.bot"
IPS = [f"10.0.{n % 4}.c{n}" for n in range(18)] + [
    "",
    "nodot",
    "é.1",
    "IP",
    "10.0.1.",
    ".x",
]
SLOTS = ["00:00:00", "09:30:00", "10:00:00", "10:05:00", "11:00:00", "23:55:00"]
SECONDS = [0, 0, 1, 29, 30, 31, 60, 61, 120, 150, 299]

# Deliberately corrupted fields and lines.
DIRTY_FIELD_VALUES = {
    "cik": [
        "",
        "n/a",
        " 101",
        "101.",
        "+101",
        "12.7",
        ".5",
        "1e2",
        "٣",
        "9" * 11,
        "0000000101",
    ],
    "accession": ["", "000", "000000010", "unknown-filing", "0000000102-24-000009"],
    "date": ["", "2024-02-30", "2024-3-01", "03/05/2024", "0000-01-01", " 2024-03-01"],
    "time": [
        "",
        "24:00:00",
        "10:00:60",
        "10:00",
        "10:00:00.250",
        "1:00:00",
        "10:00:00Z",
    ],
    "extention": ['"notes,main.htm"', "résumé.htm", "x" * 3000, ".txt"],
    "code": ["", "err", "199.9", "299.0", "300.0", "400.0", "404.0"],
    "size": ["", "-1.0", "1.2e+07", "2147483647.0", "2147483648.0", "-2147483648"],
    "idx": ["", "1.0", "1", "2.0"],
    "crawler": ["", "true", "1.0", "2.0", "-0", "0.0,desk"],
}
HEADERS = [HEADER, " " + HEADER, HEADER.upper(), "ip"]
INVALID_LINES = [*HEADERS, "", "   ", "\t", "# log rotated", ",,,,", "a,b,c,d"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "log_archive": _generate_archive_rows(rng),
        "log_topic": _generate_topic_rows(rng),
        "stored_baseline": _baseline(rng),
        "alert_history": _generate_alert_rows(rng),
        "companies": _companies(),
        "unsynced_topic": _generate_unsynced_topic_rows(rng),
    }


def _generate_daily_traffic(
    rng: Random, day: datetime, bursts: int
) -> list[tuple[datetime, str]]:
    def sample_event_time(slot_start: str) -> datetime:
        return utc_datetime(f"{day:%Y-%m-%d} {slot_start}") + timedelta(
            seconds=rng.choice(SECONDS)
        )

    requests = [
        (sample_event_time(rng.choice(SLOTS)), rng.choice(CIKS)) for _ in range(70)
    ]
    for _ in range(bursts):
        slot_start, cik = rng.choice(SLOTS), rng.choice([*CIKS, 555 + day.day])
        requests += [
            (sample_event_time(slot_start), cik)
            for _ in range(rng.choice([4, 5, 8, 9, 16, 70]))
        ]

    lines = []
    for event_time, cik in sorted(
        requests, key=lambda r: r[0] + timedelta(seconds=rng.gauss(0, 30))
    ):
        fields = {
            "ip": rng.choice(IPS),
            "accession": f"{cik:010d}-24-00000{rng.randrange(5)}",
        }
        for field_name in rng.sample(
            list(DIRTY_FIELD_VALUES), rng.choice([0, 0, 0, 1, 2])
        ):
            fields[field_name] = rng.choice(DIRTY_FIELD_VALUES[field_name])
        text = line(event_time, **{"cik": cik} | fields)
        if rng.random() < 0.04:
            text = rng.choice([*INVALID_LINES, text[: rng.randrange(len(text))]])
        lines += [(event_time, text)] * rng.choice([1] * 12 + [2, 3])
    return lines


def _generate_archive_rows(rng: Random) -> list[tuple]:
    rows = []
    line_id = -50_000
    day_offsets = sorted(set(range(36)) - {3, 17, 18})
    for day_offset in day_offsets:
        day = utc_datetime("2024-02-02 00:00:00") + timedelta(days=day_offset)
        lines = [
            text for _, text in _generate_daily_traffic(rng, day, bursts=day_offset % 2)
        ]
        if day_offset == 9:
            lines += [
                line(day + timedelta(minutes=n), 104, ip=BOT_IP) for n in range(501)
            ]
        if day_offset == 12:
            lines += [line(day, 105, ip=BOT_IP, crawler="1.0")] * 26
        for text in lines:
            line_id += rng.choice([1, 1, 1, 2, 4095, 20_000_000])
            file_date = day + timedelta(days=rng.choice([0] * 9 + [14]))
            rows.append((line_id, f"access {file_date:%m/%d}*.csv", text))
    rows.append((2**62, "", "ip"))
    rng.shuffle(rows)
    # One client polls on just over half of the 33 days, one on just under; a third has an empty IP.
    polling_lines = [
        line(
            utc_datetime("2024-02-02 09:30:00") + timedelta(days=day_offset), 108, ip=ip
        )
        for ip, active_days in (("10.8.8.a", 17), ("10.8.8.b", 16), ("", 20))
        for day_offset in day_offsets[:active_days]
    ]
    return rows + [
        (2**61 + n, "access 03/08*.csv", text) for n, text in enumerate(polling_lines)
    ]


def _generate_topic_rows(rng: Random) -> list[tuple]:
    events = []
    for day_offset in range(4):
        day = utc_datetime("2024-03-08 00:00:00") + timedelta(days=day_offset)
        events += _generate_daily_traffic(rng, day, bursts=9)
    cutoff = utc_datetime("2024-03-11 10:12:00")
    events += [
        (cutoff - timedelta(seconds=90), line(cutoff - timedelta(seconds=90), 108))
    ]
    events += [(cutoff, line(cutoff + timedelta(hours=1), "n/a"))]

    rows = []
    for event_time, text in events:
        lag = rng.choice([0, 0, 0, 0.5, 0.5, 1, 2.0005, -1.0005, 31, 330, 400, 90_000])
        key = rng.choice([text.split(",")[0].encode()] * 9 + [None])
        value = rng.choice([text.encode()] * 40 + [None])
        if event_time + timedelta(seconds=lag) <= cutoff:
            rows.append(
                (key, value, rng.randrange(3), event_time + timedelta(seconds=lag))
            )
    # Partition 5 stalls for 15 minutes, while partition 6 has no lag.
    for minute in range(15):
        event_time = utc_datetime("2024-03-09 15:00:00") + timedelta(minutes=minute)
        rows.append(
            (
                b"slow",
                line(event_time, 102).encode(),
                5,
                utc_datetime("2024-03-09 15:20:00"),
            )
        )
        rows.append((b"quick", line(event_time, 103).encode(), 6, event_time))
    rows.append((None, None, 7, cutoff))
    record_ids = rng.sample(range(-10_000, 10_000), len(rows))
    return [(record_id, *row) for record_id, row in zip(record_ids, rows)]


def _generate_unsynced_topic_rows(rng: Random) -> list[tuple]:
    """Generate topic rows with future event times, skewed from about the allowed lead to decades."""
    noon = utc_datetime("2024-03-08 12:00:00")
    lead_seconds = [30, 29.999, 30.001, 3600, 86_400, 10**9]
    future_events = [
        (line(noon, cik), noon - timedelta(seconds=30.001)) for cik in (101, "n/a")
    ]
    for lead in lead_seconds:
        event_time = noon + timedelta(seconds=int(lead))
        future_events += [
            (line(event_time, ip=ip), event_time - timedelta(seconds=lead))
            for ip in (BOT_IP, "ip")
        ]
    rows = [
        (20_000 + n, None, text.encode(), 0, arrival_time)
        for n, (text, arrival_time) in enumerate(future_events)
    ]
    return _generate_topic_rows(rng) + rows


def _baseline(rng: Random) -> list[tuple]:
    means = [1.0, 1.0, 1.0, 1.25, 2.0, 4 / 3, 0.0]
    rows = [
        baseline_row(slot_start, cik, rng.choice(means))
        for slot_start in SLOTS
        for cik in [*sorted(set(CIKS) - {107}), None]
        if rng.random() < 0.8
    ]
    return [*rows, ("10:00:00", "10:10:00", 107, 1.0), ("junk", "", HOT_CIK, 3.0)]


def _generate_alert_rows(rng: Random) -> list[tuple]:
    rows = []
    for day_offset in range(0, 44, 2):
        midnight = utc_datetime("2023-12-20 00:00:00") + timedelta(days=day_offset)
        for cik_group in rng.sample(
            [[101, 102], [102, 103], [104, 105, 106], [0], [-5], [107]], 3
        ):
            first_window = rng.randrange(-9, 3)
            streak = range(first_window, first_window + rng.choice([1, 3, 15]))
            window_offsets = [n for n in streak if rng.random() < 0.8]
            misalignment = timedelta(seconds=rng.choice([0] * 7 + [0.25, 100]))
            for cik in cik_group:
                rows += [
                    alert_row(
                        midnight + n * WINDOW + misalignment * (n % 2),
                        cik,
                        rng.choice([5, 5, 9]),
                    )
                    for n in window_offsets
                ]
    for window_start in ("2024-02-02 23:50:00", "2024-02-02 23:55:00"):
        rows += [
            alert_row(window_start, cik, rng.choice([5, 6])) for cik in range(100, 170)
        ]
    rows += rng.sample(rows, 30)
    rows_to_revise = rng.sample(rows, 40)
    rows += [
        alert_row(row[0], row[6], rng.choice([5, 12]), 1.125) for row in rows_to_revise
    ]
    # Add rows where the two copies of the key do not match.
    rows += [(*row[:2], 104, *row[3:]) for row in rng.sample(rows, 10)]
    rng.shuffle(rows)
    return rows


def _companies() -> list[tuple]:
    return [
        (101, "AAA", "Alpha"),
        (101, "AAA", "Alpha"),
        (101, " aaa ", " Alpha, old name "),
        (101, "AAB", None),
        (102, None, None),
        (102, "", "Beta"),
        (103, "ßé", "😀 Gamma"),
        (103, "ßé", "ﬁ Gamma"),
        (104, "aaa", ""),
        (105, "  ", "\tEpsilon"),
        (105, "\tE", "\tEpsilon"),
        (None, "ZZZ", "Nobody"),
        (None, None, None),
        (0, "NIL", "Zero"),
        *((cik, f"T{cik}", f"Company {cik}") for cik in range(110, 168)),
    ]
