"""Spark configuration tuned for these jobs. These settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

# These must be set before Spark starts, so only arguments to `build_session` can override them.
LAUNCH_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

COMMON_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, these timestamps have statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let identical stages, such as loop iterations, reuse compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # Merge session windows locally before a hot company key is shuffled to a single partition.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Use RocksDB because streaming state at cluster scale outgrows the executor heap.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_DEFAULTS = {
    # On a local disk, the default manager spawns several processes for each file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Opening files and launching tasks is cheap locally, so let even small tables use all cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a local directory on the driver is faster than launching a task to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings``, applying the defaults for any unset keys."""
    launch_conf = LAUNCH_DEFAULTS | dict(settings or {})
    spark = SparkSession.builder.appName(name).config(map=launch_conf).getOrCreate()
    _apply_defaults(spark)
    return spark


@contextmanager
def default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults to an existing session. Streams started inside keep them."""
    applied_keys = _apply_defaults(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def partitions_at_most(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Temporarily cap shuffle partitions at ``most``. Also caps a new stream's state partitions."""
    key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(key, None)
    if most is None or most >= int(spark.conf.get(key)):
        yield
        return
    spark.conf.set(key, most)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def _apply_defaults(spark: SparkSession) -> list[str]:
    if is_local(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        defaults = COMMON_DEFAULTS | LOCAL_DEFAULTS | shuffle_conf
    else:
        defaults = COMMON_DEFAULTS | CLUSTER_DEFAULTS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
