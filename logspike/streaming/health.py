"""Health metrics table for the streaming alert job, with one row per micro-batch.

Spark's late-row metric counts windows, because late rows are dropped after aggregation. To get exact
counts, each record also emits a narrow row that bypasses the stateful operator and is counted in the sink.
"""

import json
import time
from datetime import datetime, timezone
from threading import RLock

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    unix_millis,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from logspike.functions import clock
from logspike.operators.alerts import as_alerts
from logspike.operators.parsing import (
    is_valid_request,
    parse_lines,
    parse_valid_requests,
)
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.schemas import BIGINT, DOUBLE, TIMESTAMP, schema
from logspike.sources import files
from logspike.sources.alert_tables import AlertTable
from logspike.sources.topics import Topic
from logspike.streaming.runner import StreamJob, foreach_batch_job, rebind_to_session
from logspike.streaming.spikes import SpikeDetector
from logspike.streaming.windows import count_closed_windows
from logspike.workspace import cached

HEALTH_SCHEMA = schema(
    batch_id=BIGINT,
    started_at=TIMESTAMP,
    duration_ms=BIGINT,
    records=BIGINT,
    records_per_second=DOUBLE,
    total_records=BIGINT,
    backlog_records=BIGINT,
    requests=BIGINT,
    late_requests=BIGINT,
    open_windows=BIGINT,
    watermark=TIMESTAMP,
    newest_arrival=TIMESTAMP,
    alerts=BIGINT,
    mean_alert_delay_seconds=DOUBLE,
    max_alert_delay_seconds=DOUBLE,
)

# Spark local property that exposes the current query ID to a sink.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class HealthLog:
    """Builds the instrumented alert job and writes its metrics to the table at ``path``.

    Each batch's row is written before the next batch is processed, so none is lost however long
    the job runs. Call :meth:`record` or :meth:`follow` to write the final batch's row.

    Alert delay is the time from window close (window end plus the watermark delay) to the arrival
    of the latest record read, plus the time the batch took to write the alert. Using the source's
    arrival timestamps keeps the metric meaningful when historical data is replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: Topic,
        rule: AlertRule = STANDARD_RULE,
    ) -> None:
        self.spark = spark
        self.path = path
        self.topic = topic
        self.rule = rule
        self._gauges: dict[int, dict] = {}
        self._recording = RLock()
        latest_rows = (
            self.read().orderBy(desc("batch_id")).limit(1).toArrow().to_pylist()
        )
        self._last = (
            latest_rows[0] if latest_rows else {"batch_id": -1, "total_records": 0}
        )

    def read(self) -> DataFrame:
        """Read the health table, or return an empty DataFrame if it does not exist yet."""
        if not files.exists(self.spark, self.path):
            return files.create_empty_df(self.spark, HEALTH_SCHEMA)
        return self.spark.read.schema(HEALTH_SCHEMA).parquet(self.path)

    def alert_job(
        self, records: DataFrame, baseline: DataFrame, table: AlertTable
    ) -> StreamJob:
        """Build the standard alert job with metrics collection. It requires its own checkpoint."""
        counts = count_closed_windows(parse_valid_requests(records), self.rule)
        start = clock.window_start("event_time", self.rule.window_seconds)
        arrivals = parse_lines(
            records, ["is_header", "event_time", "cik"], ["arrived_at"]
        ).select(
            "arrived_at",
            when(~col("is_header") & is_valid_request(), start).alias("window_start"),
        )
        counts_and_arrivals = counts.unionByName(arrivals, allowMissingColumns=True)
        detector = SpikeDetector(baseline, self.rule)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.record(
                self.spark.streams.get(
                    self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
                )
            )
            observation = Observation()
            observed_df = self._observe(
                rebind_to_session(self.spark, batch_df), observation
            )
            with cached(
                observed_df.where(isnotnull("cnt")).select(counts.columns)
            ) as closed_windows:
                spikes = (
                    detector.spiking(closed_windows) if closed_windows.count() else None
                )
                self._gauges[batch_id] = observation.get | self._store(spikes, table)

        return foreach_batch_job(counts_and_arrivals, process_batch)

    def follow(self, query: StreamingQuery, interval_seconds: float = 5) -> None:
        """Poll ``query`` until it terminates, keeping the table current even while it is idle."""
        try:
            while not query.awaitTermination(interval_seconds):
                self.record(query)
        finally:
            self.record(query)

    def record(self, query: StreamingQuery) -> None:
        """Append metrics for the batch that ``query`` has completed since the last call, if any."""
        with self._recording:
            for progress in query.recentProgress if self._gauges else ():
                if (
                    "addBatch" in progress.durationMs
                    and progress.batchId in self._gauges
                ):
                    metrics = self._gauges.pop(progress.batchId)
                    if progress.batchId > self._last["batch_id"]:
                        self._append(self._row(json.loads(progress.json), metrics))

    def _observe(self, batch_df: DataFrame, observation: Observation) -> DataFrame:
        """Attach input metrics. A request is late if its window was closed as of the previous batch."""
        is_arrival = isnull("cnt")
        watermark = self._last.get("watermark")
        watermark_seconds = watermark.timestamp() if watermark else 0
        window_end = unix_seconds("window_start") + self.rule.window_seconds
        return batch_df.observe(
            observation,
            count_if(is_arrival).alias("records"),
            count_if(is_arrival & isnotnull("window_start")).alias("requests"),
            count_if(is_arrival & (window_end <= watermark_seconds)).alias(
                "late_requests"
            ),
            (F.max(unix_millis("arrived_at")) / 1000).alias("arrival"),
        )

    def _store(self, spikes: DataFrame | None, table: AlertTable) -> dict:
        """Write the alerts and return their count, with close and write times in epoch seconds."""
        if spikes is None:
            return {"alerts": 0}
        close_time = unix_seconds("stream_end") + self.rule.delay_seconds
        with cached(as_alerts(spikes, self.rule)) as alerts:
            count, earliest, mean = alerts.agg(
                F.count("*"), F.min(close_time), avg(close_time)
            ).first()
            table.append_new(alerts)
        return {
            "alerts": count,
            "first_close": earliest,
            "mean_close": mean,
            "stored_at": time.time(),
        }

    def _row(self, progress: dict, metrics: dict) -> dict:
        total_records = self._last["total_records"] + metrics["records"]
        duration_ms = progress["durationMs"]["triggerExecution"]
        row = {
            **{
                name: metrics[name]
                for name in ("records", "requests", "late_requests", "alerts")
            },
            "batch_id": progress["batchId"],
            "started_at": datetime.fromisoformat(progress["timestamp"]),
            "duration_ms": duration_ms,
            "records_per_second": 1000 * metrics["records"] / max(duration_ms, 1),
            "total_records": total_records,
            "backlog_records": self.topic.backlog(
                self.spark, progress["sources"][0], total_records
            ),
            "open_windows": progress["stateOperators"][0]["numRowsTotal"],
            "watermark": datetime.fromisoformat(progress["eventTime"]["watermark"]),
            "newest_arrival": self._last.get("newest_arrival"),
        }
        if metrics["arrival"] is not None:
            row["newest_arrival"] = datetime.fromtimestamp(
                metrics["arrival"], timezone.utc
            )
        if metrics["alerts"]:
            source_time = (row["newest_arrival"] or row["started_at"]).timestamp()
            stored_at = (
                source_time + metrics["stored_at"] - row["started_at"].timestamp()
            )
            row["mean_alert_delay_seconds"] = stored_at - metrics["mean_close"]
            row["max_alert_delay_seconds"] = stored_at - metrics["first_close"]
        return row

    def _append(self, row: dict) -> None:
        arrow_table = pa.Table.from_pylist([row], to_arrow_schema(HEALTH_SCHEMA))
        self.spark.createDataFrame(arrow_table).coalesce(1).write.parquet(
            self.path, mode="append"
        )
        self._last = row
