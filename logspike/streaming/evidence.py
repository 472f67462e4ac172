"""Store the requests that contributed to each alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from logspike.operators.alerts import as_live_counts
from logspike.operators.joins import skew_join_summary
from logspike.operators.parsing import parse_valid_requests
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.schemas import BIGINT, STRING, TIMESTAMP, schema
from logspike.sources.alert_tables import AlertTable, ParquetAlerts
from logspike.streaming.runner import StreamJob, foreach_cached_batch_job
from logspike.streaming.spikes import SpikeDetector
from logspike.streaming.windows import event_window, with_watermark

EVIDENCE_SCHEMA = schema(
    record_id=BIGINT,
    stream_start=TIMESTAMP,
    cik=BIGINT,
    stream_count=BIGINT,
    event_time=TIMESTAMP,
    ip=STRING,
    accession=STRING,
)

# Limited to 64 because the salts used by a window's requests are tracked in a 64-bit mask.
_NUM_SALT_BUCKETS = 64


def open_evidence(spark: SparkSession, path: str) -> ParquetAlerts:
    """Open the evidence table, partitioned by day and deduplicated on ``record_id``."""
    return ParquetAlerts(spark, path, EVIDENCE_SCHEMA, key=("record_id",))


def evidence_job(
    records: DataFrame,
    baseline: DataFrame,
    table: AlertTable,
    rule: AlertRule = STANDARD_RULE,
) -> StreamJob:
    """Build a job that writes the requests in each alerting window when the window closes.

    The streaming plan never reads the baseline. A micro-batch that closes windows reads only the
    baseline slots for those windows.
    """
    detector = SpikeDetector(baseline, rule)
    join_key = struct("window_start", "cik", "cnt").alias("count")

    def write_evidence(requests: DataFrame, _: int) -> None:
        spikes = detector.spiking(
            requests.select("window_start", "cik", "cnt").distinct()
        )
        if spikes is not None:
            evidence = skew_join_summary(
                requests.select("*", join_key), spikes.select(join_key), "count"
            )
            table.append_new(as_live_counts(evidence))

    return foreach_cached_batch_job(
        _get_candidate_window_requests(records, detector, rule), write_evidence
    )


def _get_candidate_window_requests(
    records: DataFrame, detector: SpikeDetector, rule: AlertRule
) -> DataFrame:
    """Return a stream of the requests in closed windows whose count ``cnt`` might raise an alert.

    Requests are buffered in stream-stream join state until the watermark passes their window, then
    joined to its count or evicted. The join key is salted to spread a hot company's requests
    across state partitions. Each count is replicated only to the salts in use.
    """
    requests = parse_valid_requests(records, "ip", "accession", keep=["record_id"])
    # A join allows one event-time column per side, so carry the request time as epoch seconds.
    salted_requests = with_watermark(requests, rule).select(
        event_window(rule.window_seconds),
        "cik",
        pmod(F.hash("record_id"), lit(_NUM_SALT_BUCKETS)).alias("salt"),
        "record_id",
        unix_seconds("event_time").alias("event_second"),
        "ip",
        "accession",
    )
    salt_bit = call_function("shiftleft", lit(1).cast("long"), col("salt"))
    counts = salted_requests.groupBy("window", "cik").agg(
        count("*").alias("cnt"), bit_or(salt_bit).alias("salts")
    )
    all_salts = sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1))
    used_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
    candidate_windows = (
        detector.suspects(counts).withColumn("salt", explode(used_salts)).drop("salts")
    )
    return salted_requests.join(candidate_windows, ["window", "cik", "salt"]).select(
        "record_id",
        col("window.start").alias("window_start"),
        "cik",
        "cnt",
        timestamp_seconds("event_second").alias("event_time"),
        "ip",
        "accession",
    )
