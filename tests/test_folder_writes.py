"""Tests that partitioned writes skip the sort that would buffer parsed lines in task memory."""

from datetime import timedelta

import pytest

from logspike.jobs.loading import load_archive
from logspike.operators.parsing import parse_requests
from logspike.sources.requests import EVENT_DATE, read_requests, write_requests
from tests.builders import HEADER, utc_datetime, line, make_lines_df
from tests.compare import assert_rows


@pytest.fixture
def write_plan(spark):
    """Return a function that looks up the physical plan of the latest write to a path."""

    def find_write_plan(path: str) -> str:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while executions.hasNext():
            plan = executions.next().physicalPlanDescription()
            if "WriteFiles" in plan and path in plan:
                return plan
        raise LookupError(path)

    return find_write_plan


def test_lines_are_quarantined_without_a_sort(spark, tmp_path, write_plan):
    lines_df = make_lines_df(spark, [line("10:00:00"), "", HEADER] * 20)
    load_result = load_archive(lines_df, f"{tmp_path}/lines")
    assert "Sort" not in write_plan(f"{tmp_path}/lines")
    assert (load_result.clean.count(), load_result.quarantine.count()) == (20, 20)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("days", [3, 70])
def test_requests_are_partitioned_by_date_without_a_planned_sort(
    spark, tmp_path, write_plan, days
):
    timestamps = [
        utc_datetime("10:00:00") + timedelta(days=day) for day in range(days)
    ] * 2
    lines_df = make_lines_df(spark, [*map(line, timestamps), ""]).coalesce(1)
    path = f"{tmp_path}/requests"
    write_requests(parse_requests(lines_df, keep=["line_id"]), path)
    assert "Sort" not in write_plan(path)
    requests_df = read_requests(spark, path, "line_id").select("line_id", EVENT_DATE)
    assert_rows(requests_df, list(enumerate([*(ts.date() for ts in timestamps), None])))
