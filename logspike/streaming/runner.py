"""Attach sinks to streaming DataFrames and run them from a checkpoint."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logspike.session import default_settings, partitions_at_most
from logspike.sources.files import create_empty_df, make_folder
from logspike.workspace import cached

TRIGGER_INTERVAL = "1 second"


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink, which can be run repeatedly from the same checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter

    def start(
        self, checkpoint: str, trigger_interval: str = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the query from ``checkpoint`` with a processing-time trigger."""
        with default_settings(self.spark):
            return self.writer.trigger(processingTime=trigger_interval).start(
                checkpointLocation=checkpoint
            )

    def drain(
        self, checkpoint: str, deliveries: Iterable[object] | None = None
    ) -> StreamingQuery:
        """Process all data that has arrived since the last run, then stop.

        If ``deliveries`` is given, a single query processes the new data after each iteration.
        Draining each delivery separately would reload state from the checkpoint every time.
        """
        if deliveries is not None:
            with self._running(checkpoint) as query:
                for _ in deliveries:
                    _process_available(query)
            return query
        with default_settings(self.spark):
            query = self.writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            )
            query.awaitTermination()
        return query

    @contextmanager
    def stepping(
        self, checkpoint: str, max_partitions: int | None = None
    ) -> Iterator[Callable[[], None]]:
        """Run the query in a context, yielding a callable that blocks until available data is processed.

        For a new checkpoint, ``max_partitions`` caps the number of state store partitions.
        """
        with self._running(checkpoint, max_partitions) as query:
            yield partial(_process_available, query)

    @contextmanager
    def _running(
        self, checkpoint: str, max_partitions: int | None = None
    ) -> Iterator[StreamingQuery]:
        with default_settings(self.spark), partitions_at_most(
            self.spark, max_partitions
        ):
            query = self.start(checkpoint, "0 seconds")
        try:
            yield query
        finally:
            query.stop()


def _process_available(query: StreamingQuery) -> None:
    # Wait twice: the first call can return after a source poll that began before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def foreach_batch_job(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that calls ``handler`` with each micro-batch and its ID.

    Spark replays the last batch after a failure, so ``handler`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    return StreamJob(stream.sparkSession, writer)


def foreach_cached_batch_job(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamJob:
    """Like :func:`foreach_batch_job`, for stateful streams whose batches must be computed only once.

    Each batch is cached before it is passed to ``handler``. Empty batches are skipped.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(rebind_to_session(stream.sparkSession, batch_df)) as cached_df:
            # count() evaluates every partition, so all state is committed whatever the handler reads.
            if cached_df.count():
                handler(cached_df, batch_id)

    return foreach_batch_job(stream, process_cached_batch, output_mode)


def rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the session that started its stream to restore AQE skew handling.

    Batches of a stateful query belong to a session with adaptive query execution disabled. A union
    inherits the session of its left side.
    """
    return create_empty_df(spark, batch_df.schema).union(batch_df)


def parquet_sink_job(stream: DataFrame, path: str, *partition_cols: str) -> StreamJob:
    """Build a job that appends each row of ``stream`` to a Parquet table exactly once."""
    make_folder(stream.sparkSession, path)
    writer = (
        stream.writeStream.outputMode("append").format("parquet").option("path", path)
    )
    return StreamJob(stream.sparkSession, writer.partitionBy(*partition_cols))
