"""Train models on historical data and apply them to later data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from logspike.models import crawlers, forecast, persistence, profiles
from logspike.models.anomalies import ANOMALY_SCORES, NormalWindows
from logspike.operators.counts import count_daily_requests
from logspike.operators.parsing import parse_valid_requests
from logspike.sources.alert_tables import ParquetAlerts
from logspike.sources.tables import Tables
from logspike.streaming.anomalies import anomaly_job
from logspike.workspace import new_scratch_path


def crawler_classifier(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Train a classifier on the archive's declared crawlers and score each live client per day."""
    tables = Tables(spark, folder)
    model_path = f"{store or new_scratch_path(spark, 'crawlers')}/model"
    crawlers.train(parse_valid_requests(tables.archive, *crawlers.FIELDS), model_path)
    return crawlers.score(
        parse_valid_requests(tables.topic, *crawlers.FIELDS), model_path
    )


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each company's traffic for five days after the archive and join the live actuals."""
    tables = Tables(spark, folder)
    predicted = forecast.forecast_days(
        count_daily_requests(parse_valid_requests(tables.archive))
    )
    return forecast.with_actuals(
        predicted, count_daily_requests(parse_valid_requests(tables.topic))
    )


def smoothed_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's smoothed hourly shares from the archive and join the live counts."""
    tables = Tables(spark, folder)
    archive_profiles = profiles.smooth_profiles(parse_valid_requests(tables.archive))
    topic_counts = profiles.count_hourly_requests(parse_valid_requests(tables.topic))
    return archive_profiles.join(topic_counts, ["cik", "hour_of_day"], "left").select(
        "cik",
        "hour_of_day",
        archive_profiles.requests.alias("archive_requests"),
        zeroifnull(topic_counts.requests).alias("topic_requests"),
        "share",
    )


def profile_clusters(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Cluster companies by intraday traffic profile so that similar ones can share a baseline."""
    centroids_path = f"{store or new_scratch_path(spark, 'clusters')}/centres"
    return profiles.cluster_profiles(
        parse_valid_requests(Tables(spark, folder).archive), centroids_path
    )


def alert_persistence_model(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Predict how likely each alert of the last 14 days is to persist, training on earlier ones."""
    model_path = f"{store or new_scratch_path(spark, 'persistence')}/model"
    return persistence.score_recent_alerts(Tables(spark, folder).alerts, model_path)


def live_anomaly_scores(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Compute each closed live window's anomaly score against the company's archived windows."""
    tables = Tables(spark, folder)
    store = store or new_scratch_path(spark, "anomalies")
    history = parse_valid_requests(tables.archive, *NormalWindows.FIELDS)
    model = NormalWindows.learn(history, f"{store}/model")
    scores = ParquetAlerts(spark, f"{store}/scores", ANOMALY_SCORES)
    anomaly_job(tables.stream("log_topic"), model, scores).drain(f"{store}/checkpoint")
    return scores.read()
