"""Hourly traffic profiles: the share of a company's requests in each hour of the day."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    date_diff,
    get,
    lit,
    log,
    posexplode,
    sqrt,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from logspike.functions import clock
from logspike.sources.files import read_with_schema_of
from logspike.workspace import materialize

HOURS = range(24)


def count_hourly_requests(requests: DataFrame, *keys: Column) -> DataFrame:
    """Count ``requests`` by ``cik``, ``hour_of_day`` and any additional ``keys``."""
    hour = clock.hour_of_day("event_time").alias("hour_of_day")
    return requests.groupBy("cik", hour, *keys).agg(F.count("*").alias("requests"))


def smooth_profiles(
    requests: DataFrame,
    strengths: Sequence[float] = (5, 10, 20, 40, 80, 160),
    holdout_days: int = 7,
) -> DataFrame:
    """Return ``requests`` and a smoothed, positive ``share`` for every company and hour.

    Each day's hourly count is square-root transformed, because a burst says less about typical
    traffic than the same volume spread over several days. The site-wide profile is added as a
    prior, which dominates for sparse companies and has little effect on busy ones. The prior
    strength is the one in ``strengths`` that best predicts the last ``holdout_days`` from the
    earlier days.
    """
    hourly = materialize(
        count_hourly_requests(requests, clock.utc_date("event_time").alias("day"))
    )
    is_holdout = date_diff(hourly.agg(F.max("day")).scalar(), "day") < holdout_days
    weights = materialize(
        hourly.withColumn("held_out", is_holdout.cast("int"))
        .groupBy("cik", "hour_of_day")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(sqrt("requests")).alias("evidence"),
            F.sum(sqrt("requests") * col("held_out")).alias("recent"),
        )
    )
    site_weights = weights.agg(_sum_by_hour("evidence")).first()[0]
    site_shares = [
        (weight + 1) / (sum(site_weights) + len(HOURS)) for weight in site_weights
    ]
    prior = get(lit(site_shares), "hour_of_day")
    strength = _select_smoothing_strength(weights, prior, strengths)
    companies = weights.groupBy("cik").agg(
        _sum_by_hour("requests").alias("counts"),
        _sum_by_hour("evidence").alias("evidence"),
        F.sum("evidence").alias("total"),
    )
    share = (get("evidence", "hour_of_day") + strength * prior) / (
        col("total") + strength
    )
    return companies.select(
        "*", posexplode("counts").alias("hour_of_day", "requests")
    ).select("cik", "hour_of_day", "requests", share.alias("share"))


def _select_smoothing_strength(
    weights: DataFrame, prior: Column, strengths: Sequence[float]
) -> float:
    train_weight = col("evidence") - col("recent")
    with_totals = weights.withColumn(
        "total", F.sum(train_weight).over(Window.partitionBy("cik"))
    )

    def holdout_loss(strength: float) -> Column:
        share = (train_weight + strength * prior) / (col("total") + strength)
        return zeroifnull(F.sum(-col("recent") * log(share)))

    losses = with_totals.agg(
        *(holdout_loss(strength) for strength in strengths)
    ).first()
    return min(zip(losses, strengths))[1]


def cluster_profiles(
    requests: DataFrame,
    centres_path: str,
    clusters: int = 8,
    min_requests: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Cluster companies with at least ``min_requests`` using k-means on their hourly shares.

    Writes each cluster's centroid (``centre``), the mean profile of its members, and returns each
    company's ``cluster_id`` and squared ``distance`` from the stored centroid.
    """
    profiles = materialize(
        count_hourly_requests(requests)
        .groupBy("cik")
        .agg(
            F.sum("requests").alias("requests"),
            _sum_by_hour("requests").alias("profile"),
        )
        .filter(col("requests") >= min_requests)
        .withColumn(
            "profile", transform("profile", lambda count: count / col("requests"))
        )
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        kmeans = KMeans(
            k=clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
        )
        clustered = kmeans.fit(features).transform(features)
    centroids = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("companies"),
        array(*(avg(get("profile", hour)) for hour in HOURS)).alias("centre"),
    )
    centroids.write.parquet(centres_path)
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return clustered.join(
        read_with_schema_of(centroids, centres_path), "cluster_id"
    ).select("cik", "requests", "cluster_id", distance.alias("distance"))


def _sum_by_hour(col_name: str) -> Column:
    """Aggregate a column into an array of hourly sums."""
    hourly_values = (when(col("hour_of_day") == hour, col(col_name)) for hour in HOURS)
    return array(*(zeroifnull(F.sum(value)) for value in hourly_values))
