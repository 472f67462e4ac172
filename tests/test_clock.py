"""Tests for date and time arithmetic and alert rule validation."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from logspike import AlertRule
from logspike.functions import clock
from tests.builders import utc_datetime, make_df
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "zone", ["UTC", "America/St_Johns", "Asia/Kathmandu", "Pacific/Apia"]
)
def test_windows_slots_and_dates_ignore_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = ["2024-03-10 02:04:59", "2024-03-10 02:05:00", "1969-12-31 23:59:59"]
    window_start = clock.window_start("time", 300)
    result_df = make_df(
        spark, [(utc_datetime(ts),) for ts in timestamps], "time timestamp"
    ).select(
        window_start,
        clock.utc_date("time"),
        *clock.slot_bounds(clock.second_of_day(window_start), 300)
    )
    assert_rows(
        result_df,
        [
            (
                utc_datetime("2024-03-10 02:00:00"),
                date(2024, 3, 10),
                "02:00:00",
                "02:05:00",
            ),
            (
                utc_datetime("2024-03-10 02:05:00"),
                date(2024, 3, 10),
                "02:05:00",
                "02:10:00",
            ),
            (
                utc_datetime("1969-12-31 23:55:00"),
                date(1969, 12, 31),
                "23:55:00",
                "00:00:00",
            ),
        ],
    )


def test_adding_one_day_adds_24_hours_across_dst_transition(spark):
    before_dst_df = make_df(
        spark, [(utc_datetime("2024-03-09 12:00:00"),)], "time timestamp"
    )
    next_day_df = before_dst_df.select(clock.add_seconds("time", lit(clock.DAY)))
    assert_rows(next_day_df, [(utc_datetime("2024-03-10 12:00:00"),)])


@pytest.mark.parametrize(
    "setting",
    [
        {"window_seconds": 420},
        {"window_seconds": 0},
        {"factor": 0},
        {"delay_seconds": -1},
    ],
)
def test_alert_rule_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        AlertRule(**setting)
