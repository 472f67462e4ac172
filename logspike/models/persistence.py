"""Predict whether an alert will continue into the next window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    log1p,
    nvl2,
    when,
)

from logspike.functions import clock
from logspike.models import logistic
from logspike.operators.joins import skew_join_summary
from logspike.rule import WINDOW_SECONDS
from logspike.schemas import ALERT_KEY
from logspike.workspace import materialize

FEATURES = ("strength", "threshold", "follows_alert", "follows_two", "growth", "crowd")


def build_alert_features(
    alerts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build point-in-time features and the ``continued`` label for each distinct alert.

    Each alert is replicated to nearby windows, so one aggregation finds all lag and lead values.
    """
    deduplicated = alerts.groupBy(ALERT_KEY).agg(
        F.max("stream_count").alias("stream_count"), F.min("big_cnt").alias("big_cnt")
    )
    window_stats = deduplicated.groupBy("stream_start").agg(
        log(count("*")).alias("crowd")
    )

    def at_lag(lag: int, col_name: str = "stream_count") -> Column:
        return F.max(when(col("age") == lag, col(col_name)))

    def log_scale(value: Column) -> Column:
        return log1p(greatest(value, lit(0)))

    shifted_start = clock.add_seconds("stream_start", col("age") * window_seconds)
    examples = (
        deduplicated.withColumn("age", explode(lit([-1, 0, 1, 2])))
        .groupBy(shifted_start.alias("stream_start"), "cik")
        .agg(
            at_lag(0).alias("stream_count"),
            at_lag(-1).isNotNull().alias("continued"),
            log_scale(at_lag(0)).alias("strength"),
            log_scale(at_lag(0, "big_cnt")).alias("threshold"),
            at_lag(1).isNotNull().alias("follows_alert"),
            (at_lag(1).isNotNull() & at_lag(2).isNotNull()).alias("follows_two"),
            nvl2(
                at_lag(1), log_scale(at_lag(0)) - log_scale(at_lag(1)), lit(0.0)
            ).alias("growth"),
        )
        .filter(col("stream_count").isNotNull())
    )
    return skew_join_summary(examples, window_stats, "stream_start")


def score_recent_alerts(
    alerts: DataFrame,
    path: str,
    recent_days: int = 14,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Train on alerts before the last ``recent_days``, save the model, and score those days.

    Training uses only alerts whose label was known at the cutoff. Alerts in the latest window are
    not scored because their label is not known yet.
    """
    examples = materialize(build_alert_features(alerts, window_seconds))
    latest = alerts.agg(F.max("stream_start")).scalar()
    cutoff = clock.add_seconds(latest, -recent_days * clock.DAY)
    training = examples.filter(
        clock.add_seconds("stream_start", window_seconds) <= cutoff
    )
    logistic.train(training, FEATURES, "continued", path)
    recent = examples.filter(
        (col("stream_start") > cutoff) & (col("stream_start") < latest)
    )
    return logistic.score(recent, path).select(
        *ALERT_KEY, "stream_count", "continued", "score"
    )
