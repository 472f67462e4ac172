"""Emit notifications for streaming alerts, with a per-company cooldown after each notification."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, sequence

from logspike.functions import clock
from logspike.operators.cooldown import COOLDOWN_SECONDS, apply_cooldown
from logspike.schemas import BIGINT, TIMESTAMP, schema
from logspike.sources.alert_tables import ParquetAlerts
from logspike.sources.daily import collect_distinct_dates
from logspike.workspace import cached

NOTIFICATIONS_SCHEMA = schema(stream_start=TIMESTAMP, cik=BIGINT, stream_count=BIGINT)


@dataclass(frozen=True)
class Notifier:
    """Drop-in replacement for a streaming job's alert table that suppresses alerts during cooldown.

    Windows close in event-time order, so the notifications in ``sent`` are the only state required.
    """

    sent: ParquetAlerts
    pause_seconds: int = COOLDOWN_SECONDS

    def append_new(self, alerts: DataFrame) -> None:
        with cached(alerts.select(NOTIFICATIONS_SCHEMA.names)) as new_alerts:
            candidates = new_alerts.unionByName(self._sent_lately(new_alerts))
            self.sent.append_new(apply_cooldown(candidates, self.pause_seconds))

    def _sent_lately(self, new_alerts: DataFrame) -> DataFrame:
        """Read the same companies' notifications for dates in the cooldown lookback of ``new_alerts``."""
        lookback_date = clock.utc_date(
            clock.add_seconds("stream_start", -self.pause_seconds)
        )
        days = explode(sequence(lookback_date, clock.utc_date("stream_start"))).alias(
            "day"
        )
        recent_notifications = self.sent.read_days(
            collect_distinct_dates(new_alerts.select(days), "day")
        )
        return recent_notifications.join(new_alerts, "cik", "left_semi")
