"""Tests for log files, topics, versioned tables, databases and working directories."""

from datetime import date
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.streaming import DataStreamReader

from logspike import workspace
from logspike.schemas import (
    ALERTS,
    BASELINE,
    BIGINT,
    COMPANIES,
    DATE,
    LOG_LINES,
    TOPIC_RECORDS,
    schema,
)
from logspike.session import default_settings
from logspike.sources.alert_tables import DatabaseAlerts, ParquetAlerts
from logspike.sources.baselines import write_baseline
from logspike.sources.database import PASSWORD_ENV_VAR, USER_ENV_VAR, Database
from logspike.sources.logs import read_log_files, write_log_files
from logspike.sources.topics import FolderTopic, KafkaTopic, open_topic
from logspike.sources.versions import VersionedDailyTable, VersionedTable
from tests.builders import (
    HEADER,
    FakeTopic,
    alert_row,
    utc_datetime,
    make_df,
    make_lines_df,
    baseline_row,
)
from tests.compare import assert_rows, collect_sorted_rows

DAILY_SCHEMA = schema(day=DATE, cik=BIGINT, cnt=BIGINT)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


def test_line_ids_preserve_file_order_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.files.openCostInBytes", 0)
    lines = [f"line {number}" for number in range(700)]
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    lines_df = read_log_files(spark, f"{tmp_path}/*.csv")
    sorted_rows = sorted(collect_sorted_rows(lines_df, "file_name", "line_id", "value"))
    assert [value for _, _, value in sorted_rows] == lines * 2


def test_log_lines_round_trip_with_special_file_names(spark, tmp_path):
    file_names = ["", "_hidden", "a/b *{c}[d]", "é" * 200]
    lines_df = make_df(
        spark, [(n, name, f"line {n}") for n, name in enumerate(file_names)], LOG_LINES
    )
    reloaded_df = read_log_files(spark, write_log_files(lines_df, f"{tmp_path}/logs"))
    assert collect_sorted_rows(reloaded_df, "value") == collect_sorted_rows(
        lines_df, "value"
    )
    assert len(set(collect_sorted_rows(reloaded_df, "file_name"))) == len(file_names)


def test_folder_topic_partitions_by_key_and_preserves_order(spark, tmp_path):
    lines = [
        HEADER,
        "",
        "no comma",
        *(f"é{number % 7},{number}" for number in range(90)),
    ]
    topic = FolderTopic(str(tmp_path), partitions=4)
    for batch in (lines[:50], [], lines[50:]):
        topic.publish(make_lines_df(spark, batch))

    records = sorted(
        collect_sorted_rows(
            topic.read(spark), "key", "record_id", "partition_id", "value"
        )
    )
    assert len({record_id for _, record_id, _, _ in records}) == len(lines)
    for key, group in groupby(records, key=lambda record: record[0].decode()):
        _, _, partitions, values = zip(*group)
        assert len(set(partitions)) == 1
        assert [value.decode() for value in values] == [
            line for line in lines if line.split(",")[0] == key
        ]


def test_open_topic_parses_addresses():
    address = "kafka://a:1,b:2/logs?startingOffsets=earliest"
    assert open_topic(address) == KafkaTopic(
        "a:1,b:2", "logs", {"startingOffsets": "earliest"}
    )
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")


def test_kafka_stream_converts_rows_to_topic_records(spark, monkeypatch):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    rows = [
        (b"k", b"v", partition, offset, utc_datetime("10:00:00"))
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    captured_options = {}

    def fake_load(_, **options):
        captured_options.update(options)
        return make_df(spark, rows, kafka_schema)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    records_df = KafkaTopic("host:9092", "logs").stream(spark)
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "logs",
    }
    assert records_df.schema.simpleString() == TOPIC_RECORDS.simpleString()
    assert len(set(collect_sorted_rows(records_df, "record_id"))) == len(rows)


def test_kafka_publish_writes_binary_records_in_line_order(
    spark, monkeypatch, tmp_path
):
    captured_options = {}

    def fake_save(writer, **options):
        captured_options.update(options)
        writer.parquet(f"{tmp_path}/sent")

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    lines = [f"client,{number}" for number in range(30)]
    KafkaTopic("broker:9092", "logs").publish(
        make_lines_df(spark, lines).repartition(3)
    )
    assert (captured_options["format"], captured_options["topic"]) == ("kafka", "logs")
    published_rows = spark.read.parquet(f"{tmp_path}/sent").collect()
    assert published_rows == [(b"client", line.encode()) for line in lines]


def test_kafka_backlog_sums_offset_lag_across_partitions(spark):
    progress = {"endOffset": {"logs": {"0": 5, "1": 7}}}
    batches = [progress | {"latestOffset": {"logs": {"0": 6, "1": 17}}}, progress]
    topic = KafkaTopic("broker:9092", "logs")
    assert [topic.backlog(spark, batch, 0) for batch in batches] == [11, 0]


def test_folder_topic_backlog_counts_each_file_once(spark, tmp_path):
    feed = FakeTopic(spark, tmp_path / "a topic")
    feed.send("a", "b", "c")
    assert feed.topic.backlog(spark, {}, read=1) == 2
    (Path(feed.topic.path) / "0.parquet").write_text(
        "spoilt on purpose, and not opened again"
    )
    feed.send("d")
    assert feed.topic.backlog(spark, {}, read=1) == 3


def test_database_read_latest_is_unaffected_by_newer_rows(spark, configure, database):
    configure("spark.sql.maxMetadataStringLength", 1000)
    table = DatabaseAlerts(spark, database, "alerts")
    latest_rows = [alert_row("10:00:00", cik) for cik in (1, 50, 99)]
    table.append_new(make_df(spark, [alert_row("09:00:00", 1), *latest_rows], ALERTS))
    latest_dfs = [table.read_latest(column) for column in ("end_time", "stream_end")]
    table.append_new(make_df(spark, [alert_row("10:05:00", 1)], ALERTS))
    for df in latest_dfs:
        assert_rows(df, latest_rows)
        assert "EqualTo(" in df._jdf.queryExecution().executedPlan().toString()


def test_baseline_files_are_range_partitioned_by_time_slot(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        baseline_row(f"{hour:02d}:00:00", cik, 1.0)
        for cik in range(20)
        for hour in range(24)
    ]
    write_baseline(
        make_df(spark, rows, BASELINE).repartition("cik"), f"{tmp_path}/baseline"
    )
    baseline_df = spark.read.parquet(f"{tmp_path}/baseline")
    slot_files_df = baseline_df.select("start_time", "_metadata.file_name").distinct()
    assert len(baseline_df.inputFiles()) == 3 and slot_files_df.count() <= 24 + 2


def test_versioned_table_keeps_history_and_skips_unchanged_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), DAILY_SCHEMA)
    initial_rows = [(MONDAY, 1, 1)]
    duplicated_rows = [(MONDAY, 1, 1)] * 2
    for rows in (initial_rows, initial_rows, duplicated_rows):
        table.publish_if_changed(make_df(spark, rows, DAILY_SCHEMA))
    reopened_table = VersionedTable(spark, str(tmp_path), DAILY_SCHEMA)
    assert reopened_table.version == 2
    assert_rows(reopened_table.read(1), initial_rows)
    assert_rows(reopened_table.read(), duplicated_rows)


def test_daily_table_replaces_clears_and_expires_only_affected_partitions(
    spark, tmp_path
):
    table = VersionedDailyTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    table.replace_days(
        make_df(spark, [(day, 1, 1) for day in (MONDAY, TUESDAY, FRIDAY)], DAILY_SCHEMA)
    )
    table.replace_days(make_df(spark, [(TUESDAY, 2, 2)], DAILY_SCHEMA), clear=[FRIDAY])
    assert_rows(table.read(), [(MONDAY, 1, 1), (TUESDAY, 2, 2)])
    superseded_partitions = [Path(folder).name for folder in table.superseded()]
    assert superseded_partitions == [f"day={TUESDAY}", f"day={FRIDAY}"]
    table.expire_before(TUESDAY)
    assert table.days() == [TUESDAY]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedDailyTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    rows = [(MONDAY, 1, 1), (TUESDAY, 1, 1)]
    table.replace_days(make_df(spark, rows, DAILY_SCHEMA))
    failing_expr = when(col("day") == MONDAY, 2).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.replace_days(table.read().withColumn("cnt", failing_expr.cast("long")))
    assert_rows(table.read(), rows)


@pytest.mark.parametrize("kind", ["parquet", "database"])
def test_alert_table_keeps_first_row_per_key(spark, tmp_path, database, kind):
    table = {
        "parquet": ParquetAlerts(spark, f"{tmp_path}/alerts"),
        "database": DatabaseAlerts(spark, database, "alerts"),
    }[kind]
    initial_rows = [alert_row("10:00:00", 1)]
    new_rows = [alert_row("10:00:00", 2), alert_row("2024-01-05 09:00:00", 1)]
    for rows in (
        [],
        initial_rows,
        [alert_row("10:00:00", 1, requests=99), *new_rows],
        new_rows,
    ):
        table.append_new(make_df(spark, rows, ALERTS))
    assert_rows(table.read(), initial_rows + new_rows)
    assert_rows(table.read_latest("stream_end"), new_rows[1:])


def test_parallel_database_reads_keep_null_and_extreme_keys(spark, database):
    rows = [(None, "N", None), (-7, "L", "Löw"), (3, "M", "a,b"), (2**40, "H", "")]
    make_df(spark, rows, COMPANIES).write.jdbc(database.url, "companies")
    assert_rows(database.read(spark, "companies", COMPANIES), rows)


def test_database_table_supports_uppercase_column_names(spark, database):
    existing_row = alert_row("10:00:00", 1)
    new_row = alert_row("10:05:00", 1)
    uppercase_df = make_df(spark, [existing_row], ALERTS).toDF(
        *(name.upper() for name in ALERTS.names)
    )
    jdbc_properties = {"createTableColumnTypes": "START_TIME CHAR(8), END_TIME CHAR(8)"}
    uppercase_df.write.jdbc(database.url, "alerts", properties=jdbc_properties)

    table = DatabaseAlerts(spark, database, "alerts")
    table.append_new(make_df(spark, [existing_row, new_row, new_row], ALERTS))
    assert_rows(table.read(), [existing_row, new_row])
    assert_rows(table.read_latest("end_time"), [new_row])


def test_credentials_load_from_environment_and_repr_hides_password(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv(USER_ENV_VAR, "someone")
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-password")
    database = Database.from_environment("jdbc:mysql://db/traffic")
    assert database.properties == {"user": "someone", "password": "not-a-password"}
    assert "not-a-password" not in repr(database)


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    paths = workspace.materialize(spark.range(3)).inputFiles()
    assert paths and all(shared_folder in path for path in paths)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_user_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    config_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set("spark.sql.shuffle.partitions", 17)
    with default_settings(session):
        assert session.conf.get("spark.sql.shuffle.partitions") == "17"
        assert session.conf.get(config_key) == "TIMESTAMP_MICROS"
    assert session.conf.get(config_key, None) is None
