"""Detect anomalous windows using per-company baselines that go beyond request counts.

A baseline covers request volume and four rates. Each is shrunk toward the site-wide value, so that
new and low-traffic companies are scored sensibly. A window's deviations are all on the scale of a
z-score, and its anomaly score is their Euclidean norm.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from logspike.functions import clock, fields
from logspike.operators.sketches import estimate_distinct
from logspike.rule import WINDOW_SECONDS
from logspike.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, schema
from logspike.sources import files
from logspike.workspace import materialize

ANOMALY_SCORES = schema(
    stream_start=TIMESTAMP,
    cik=BIGINT,
    requests=BIGINT,
    clients=BIGINT,
    filings=BIGINT,
    failed_requests=BIGINT,
    crawler_requests=BIGINT,
    score=DOUBLE,
    oddest=STRING,
    anomalous=BOOLEAN,
)

_BASELINE_STATS = (
    "volume",
    "volume_squared",
    "failures",
    "crawlers",
    "readers",
    "filing_mix",
)
_COMPANY_STATS_SCHEMA = schema(cik=BIGINT, **dict.fromkeys(_BASELINE_STATS, DOUBLE))
_SITE_STATS_SCHEMA = schema(cutoff=DOUBLE, **dict.fromkeys(_BASELINE_STATS, DOUBLE))

# Weight of the site-wide prior in each company's baseline, in pseudo-observations.
_PRIOR_WEIGHT = 20
_MIN_VOLUME_VARIANCE = 0.25


def window_metrics() -> list[Column]:
    """Return the per-window aggregate expressions shared by batch and streaming jobs."""
    return [
        F.count("*").alias("requests"),
        estimate_distinct(fields.null_if_empty("ip")).alias("clients"),
        estimate_distinct(fields.null_if_empty("accession")).alias("filings"),
        count_if(fields.is_failed()).alias("failed_requests"),
        count_if(fields.is_crawler()).alias("crawler_requests"),
    ]


class NormalWindows:
    """A baseline model of normal traffic windows, loaded from ``path``."""

    FIELDS = ("ip", "accession", "code", "crawler")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._companies = spark.read.schema(_COMPANY_STATS_SCHEMA).parquet(
            f"{path}/companies"
        )
        self._site = (
            spark.read.schema(_SITE_STATS_SCHEMA)
            .parquet(f"{path}/site")
            .first()
            .asDict()
        )

    @classmethod
    def learn(
        cls,
        requests: DataFrame,
        path: str,
        window_seconds: int = WINDOW_SECONDS,
        cutoff_quantile: float = 0.995,
    ) -> "NormalWindows":
        """Fit and save a model whose anomaly cutoff is the ``cutoff_quantile`` of training scores.

        The model is written to ``path`` atomically. If one already exists, it is loaded instead, so
        that scores stay consistent across job restarts.
        """
        spark = requests.sparkSession
        if files.exists(spark, path):
            return cls(spark, path)
        tmp_path = f"{path}.draft-{uuid.uuid4().hex}"
        window_start = clock.window_start("event_time", window_seconds).alias(
            "stream_start"
        )
        windows = materialize(
            requests.groupBy(window_start, "cik").agg(*window_metrics())
        )
        site_stats = (
            windows.agg(*_smoothed_stats(dict.fromkeys(_BASELINE_STATS, 0.5), weight=2))
            .first()
            .asDict()
        )
        windows.groupBy("cik").agg(
            *_smoothed_stats(site_stats, _PRIOR_WEIGHT)
        ).write.parquet(f"{tmp_path}/companies")

        companies = spark.read.schema(_COMPANY_STATS_SCHEMA).parquet(
            f"{tmp_path}/companies"
        )
        cutoff = percentile_approx("score", cutoff_quantile).alias("cutoff")
        site_columns = {name: lit(value) for name, value in site_stats.items()}
        summary = (
            _with_score(windows, companies, site_stats)
            .agg(cutoff)
            .withColumns(site_columns)
        )
        summary.write.parquet(f"{tmp_path}/site")
        files.rename(spark, tmp_path, path)
        return cls(spark, path)

    def score(self, windows: DataFrame) -> DataFrame:
        """Add each window's ``score``, most deviant metric (``oddest``) and ``anomalous`` flag."""
        exceeds_cutoff = col("score") > lit(self._site["cutoff"])
        scored = _with_score(windows, self._companies, self._site)
        return scored.withColumn("anomalous", exceeds_cutoff.eqNullSafe(True)).select(
            ANOMALY_SCORES.names
        )


def _rates() -> dict[str, tuple[Column, Column]]:
    """Return the per-window ``(successes, trials)`` expressions for each rate."""
    requests = col("requests")

    def diversity_counts(name: str) -> tuple[Column, Column]:
        return least(greatest(name, lit(1)), requests) - 1, requests - 1

    return {
        "failures": (col("failed_requests"), requests),
        "crawlers": (col("crawler_requests"), requests),
        "readers": diversity_counts("clients"),
        "filing_mix": diversity_counts("filings"),
    }


def _smoothed_stats(prior: dict[str, float], weight: float) -> list[Column]:
    log_volume = log("requests")
    observed = {
        "volume": (log_volume, lit(1)),
        "volume_squared": (log_volume**2, lit(1)),
        **_rates(),
    }

    def shrink_to_prior(name: str) -> Column:
        total, count = (zeroifnull(F.sum(column)) for column in observed[name])
        return ((total + weight * prior[name]) / (count + weight)).alias(name)

    return [shrink_to_prior(name) for name in _BASELINE_STATS]


def _with_score(
    windows: DataFrame, companies: DataFrame, site_stats: dict[str, float]
) -> DataFrame:
    raw_variance = col("volume_squared") - col("volume") ** 2
    variance = greatest(raw_variance, lit(_MIN_VOLUME_VARIANCE))
    squared_scores = {"volume": (log("requests") - col("volume")) ** 2 / variance}
    squared_scores |= {
        name: _binomial_deviance(*counts, col(name))
        for name, counts in _rates().items()
    }
    max_deviation = greatest(
        *(
            struct(col(name).alias("square"), lit(name).alias("aspect"))
            for name in squared_scores
        )
    )
    return (
        windows.join(companies, "cik", "left")
        .fillna({name: site_stats[name] for name in _BASELINE_STATS})
        .select(
            *windows.columns,
            *(column.alias(name) for name, column in squared_scores.items()),
        )
        .select(
            *windows.columns,
            sqrt(sum(col(name) for name in squared_scores)).alias("score"),
            max_deviation.aspect.alias("oddest"),
        )
    )


def _binomial_deviance(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial deviance, which is like a squared z-score but reliable for few trials."""

    def term(observed: Column, probability: Column) -> Column:
        return when(
            observed > 0, observed * log(observed / (trials * probability))
        ).otherwise(0.0)

    return greatest(
        2 * (term(successes, rate) + term(trials - successes, 1 - rate)), lit(0.0)
    )
