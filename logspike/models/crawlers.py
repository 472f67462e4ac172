"""Classify clients as crawlers or humans by behaviour, using self-declared crawlers as labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    unix_seconds,
)

from logspike.functions import clock, fields
from logspike.models import logistic

FIELDS = ("ip", "extention", "code", "idx", "norefer", "noagent", "find", "crawler")

_METADATA_COLUMNS = ("ip", "log_date", "requests", "declared")


def _behaviour_flags() -> dict[str, Column]:
    return {
        "no_referrer": col("norefer") == 1,
        "no_agent": col("noagent") == 1,
        "index_page": col("idx") == 1,
        "direct": col("find") == 0,
        "plain_text": col("extention").endswith(".txt"),
        "failed": fields.is_failed(),
    }


def _active_hours() -> Column:
    """Count a day's distinct active hours, using a bitmask to avoid a second distinct aggregation."""
    hour_bit = call_function("shiftleft", lit(1), clock.hour_of_day("event_time"))
    return bit_count(bit_or(hour_bit))


def build_client_day_features(requests: DataFrame) -> DataFrame:
    """Build one feature row per client and day. No feature uses the IP address or crawler flag."""
    flags = _behaviour_flags()
    request_count = count("*")
    span_seconds = unix_seconds(F.max("event_time")) - unix_seconds(F.min("event_time"))

    def log_odds(flag: Column) -> Column:
        """Return smoothed log odds, so that behaviour sustained over many requests weighs more."""
        return log((count_if(flag) + 0.5) / (request_count - count_if(flag) + 0.5))

    return (
        requests.filter(col("ip") != "")
        .groupBy("ip", clock.utc_date("event_time").alias("log_date"))
        .agg(
            request_count.alias("requests"),
            bool_or(fields.is_crawler()).alias("declared"),
            log(request_count).alias("volume"),
            log(count_distinct("cik")).alias("breadth"),
            log(_active_hours()).alias("active_hours"),
            log1p(span_seconds / request_count).alias("pause"),
            *(log_odds(flag).alias(name) for name, flag in flags.items()),
        )
    )


def train(requests: DataFrame, model_path: str) -> None:
    """Train the classifier on client-day features from ``requests`` and save it to ``model_path``."""
    examples = build_client_day_features(requests)
    feature_cols = [name for name in examples.columns if name not in _METADATA_COLUMNS]
    logistic.train(examples, feature_cols, "declared", model_path)


def score(requests: DataFrame, model_path: str) -> DataFrame:
    """Score each client-day in ``requests``. A higher ``score`` means a crawler is more likely."""
    return logistic.score(build_client_day_features(requests), model_path).select(
        *_METADATA_COLUMNS, "score"
    )
