"""Tests that a single streaming query counts all input batches, finishing each before the next."""

from threading import current_thread

from pyspark.sql.streaming import DataStreamWriter

from logspike.plans.live import live_window_counts
from tests.builders import HEADER, WINDOW, utc_datetime, line, write_tables
from tests.compare import assert_rows


def run_window_counts(spark, tables_dir, batches):
    """Return window counts for a topic where each batch of values arrives on a separate day."""
    records = [
        (
            record_id,
            None,
            None if value is None else value.encode(),
            0,
            utc_datetime(f"2024-01-0{day} 12:00"),
        )
        for day, values in enumerate(batches, 4)
        for record_id, value in enumerate(values)
    ]
    return live_window_counts(spark, write_tables(tables_dir, log_topic=records))


def window_count_row(window_start, cik, request_count):
    return (
        utc_datetime(window_start),
        utc_datetime(window_start) + WINDOW,
        cik,
        request_count,
    )


def test_single_query_processes_all_batches_and_drops_late_requests(
    spark, tmp_path, monkeypatch
):
    original_start = DataStreamWriter.start
    test_thread = current_thread()
    started_queries = []

    def start_and_record_query(writer, **options):
        query = original_start(writer, **options)
        # Ignore queries that concurrent tests start in other threads.
        if current_thread() is test_thread:
            started_queries.append(query)
        return query

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record_query)
    batches = [
        [line("10:00:00"), line("10:05:30")],
        [line("10:04:59"), line("10:05:00")],
        [line("10:10:30")],
    ]
    counts_df = run_window_counts(spark, tmp_path, batches)
    assert_rows(
        counts_df,
        [window_count_row("10:00:00", 101, 1), window_count_row("10:05:00", 101, 2)],
    )
    assert [query.isActive for query in started_queries] == [False]
    assert [
        state.numRowsTotal for state in started_queries[0].lastProgress.stateOperators
    ] == [1]


def test_malformed_batches_and_duplicate_record_ids_lose_no_requests(spark, tmp_path):
    # The malformed values are synthetic test data. Record IDs restart in each batch.
    batches = [
        [line("10:00:00"), line("10:00:00"), line("10:00:00", "junk")],
        [None, "", HEADER, "junk"],
        [line("10:00:00"), line("10:05:30", "junk")],
    ]
    counts_df = run_window_counts(spark, tmp_path, batches)
    assert_rows(
        counts_df,
        [window_count_row("10:00:00", 101, 3), window_count_row("10:00:00", None, 1)],
    )
