"""Shared fixtures for the Spark session, input datasets and query results."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from logspike.plans import named_queries
from logspike.session import build_session, default_settings
from logspike.sources.database import Database
from tests.builders import FakeTopic, sample_folder, write_tables
from tests.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "logspike tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tiny inputs gain nothing from the optimising JIT compiler, and it is slow to warm up.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}"
            ),
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # A half-hour offset with daylight saving time exposes any dependence on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> Callable[[str], str]:
    """Return a lookup from dataset name to input directory. Only "sample" needs ``$TEST_DATA_DIR``."""
    generated_dirs = {
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    return lambda dataset: (
        sample_folder() if dataset == "sample" else generated_dirs[dataset]
    )


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark, folders):
    """Submit the named queries that the selected tests request through the ``result`` fixture.

    They run concurrently in a separate session, because one small query leaves most cores idle.
    """
    queries = named_queries()
    session = spark.newSession()
    result_tests = (
        item for item in request.session.items if "result" in item.fixturenames
    )
    cases = [item.callspec.params for item in result_tests]

    def run_query(name: str, tables: str) -> pa.Table:
        return queries[name](session, folders(tables)).toArrow()

    with default_settings(session):
        if cases:
            # PySpark starts its callback server with the first stream; run one up front to avoid a race.
            run_query("live_spike_alerts", "empty")
        pool = ThreadPoolExecutor(max_workers=4)
        unique_cases = dict.fromkeys((case["name"], case["tables"]) for case in cases)
        yield {case: pool.submit(run_query, *case) for case in unique_cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["odd", "sample"])
def tables(request) -> str:
    return request.param


@pytest.fixture
def folder(folders, tables) -> str:
    return folders(tables)


@pytest.fixture
def result(query_runs, name, tables) -> pa.Table:
    """Return the output of query ``name`` on the ``tables`` dataset."""
    return query_runs[name, tables].result()


@pytest.fixture
def database() -> Database:
    """Return an empty in-memory database in Spark's JVM. Derby ships with Spark and needs no server."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)


@pytest.fixture
def feed(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "feed")


@pytest.fixture
def configure(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)
