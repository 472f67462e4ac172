"""Incrementally update the report and chart as alerts arrive, without rescanning the alert table."""

from collections.abc import Callable
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logspike.operators.report import (
    REPORT_ROWS,
    build_chart_series,
    select_report_candidates,
    rank_report_candidates,
)
from logspike.schemas import ALERTS, COMPANIES
from logspike.sources.files import create_empty_df
from logspike.sources.versions import VersionedTable
from logspike.streaming.runner import StreamJob, foreach_batch_job

REFRESH_SECONDS = 5


class StreamingReport:
    """Manages the ``report`` and ``chart`` tables in ``folder`` and the job that updates them.

    ``read_companies`` is called on every refresh. The job retains the top alerts in the latest slot
    for every company, listed or not, so ticker list changes also apply to earlier alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_companies: Callable[[], DataFrame],
        by: str = "clock",
        rows: int = REPORT_ROWS,
    ) -> None:
        self._read_companies = read_companies
        self._by = by
        self._rows = rows
        self._contenders = VersionedTable(spark, f"{folder}/contenders", ALERTS)
        self._writing = RLock()
        empty_report = self._ranked(create_empty_df(spark, COMPANIES))
        self.report = VersionedTable(spark, f"{folder}/report", empty_report.schema)
        self.chart = VersionedTable(
            spark, f"{folder}/chart", _build_company_series(empty_report).schema
        )

    def job(self, alerts: DataFrame) -> StreamJob:
        """Build a job that publishes a new report and chart after each batch of ``alerts``.

        The chart is derived from the stored report, so both are based on the same alerts.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._writing:
                if not self._contenders.has_batch(batch_id):
                    candidates = self._contenders.read().unionByName(batch_df)
                    self._contenders.publish(
                        select_report_candidates(candidates, self._by, self._rows),
                        batch_id,
                    )
                self.report.publish(self._ranked(self._read_companies()))
                self.chart.publish(_build_company_series(self.report.read()))

        return foreach_batch_job(alerts, merge_batch)

    def refresh(self) -> None:
        """Apply the current ticker list, skipping the write for any table that is unchanged."""
        with self._writing:
            self.report.publish_if_changed(self._ranked(self._read_companies()))
            self.chart.publish_if_changed(_build_company_series(self.report.read()))

    def follow(
        self, query: StreamingQuery, interval_seconds: float = REFRESH_SECONDS
    ) -> None:
        """Refresh until ``query`` terminates, picking up ticker list changes even when no alerts arrive."""
        while not query.awaitTermination(interval_seconds):
            self.refresh()
        self.refresh()

    def _ranked(self, companies: DataFrame) -> DataFrame:
        return rank_report_candidates(
            self._contenders.read(), companies, self._by, self._rows
        )


def _build_company_series(report: DataFrame) -> DataFrame:
    return build_chart_series(report, "stream_cik")
