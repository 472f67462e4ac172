"""Forecast daily requests as the site's median weekday total times the company's traffic share.

Both factors are medians, which are robust to filing deadlines and news-driven spikes and
minimize absolute error. ``daily`` is the output of ``count_daily_requests``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    desc,
    explode,
    inline,
    lit,
    median,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from logspike.workspace import materialize


def forecast_days(
    daily: DataFrame, days_ahead: int = 5, half_life_days: float = 10
) -> DataFrame:
    """Return ``predicted`` requests and the ``naive`` mean per company and forecast day.

    A day's weight in a company's share halves every ``half_life_days`` to track lasting shifts.
    """
    daily = materialize(daily)
    site_stats = materialize(_daily_site_stats(daily, half_life_days))
    site_totals = _forecast_site_totals(site_stats, days_ahead)
    horizon = inline(
        site_totals.agg(collect_list(struct("log_date", "typical"))).scalar()
    )
    return (
        _median_shares(daily, site_stats)
        .select("*", horizon)
        .select(
            "cik",
            "log_date",
            (col("share") * col("typical")).alias("predicted"),
            "naive",
        )
    )


def with_actuals(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the ``actual`` request count to each forecast row, defaulting to zero."""
    return forecast.join(daily, ["cik", "log_date"], "left").select(
        "cik", "log_date", "predicted", zeroifnull("requests").alias("actual"), "naive"
    )


def _daily_site_stats(daily: DataFrame, half_life_days: float) -> DataFrame:
    """Compute each day's total (``site``), weekday median (``typical``) and weight (``say``)."""
    age_days = date_diff(daily.agg(F.max("log_date")).scalar(), "log_date")
    return (
        daily.groupBy("log_date", weekday("log_date").alias("weekday"))
        .agg(F.sum("requests").alias("site"))
        .withColumn("typical", median("site").over(Window.partitionBy("weekday")))
        .withColumn("say", col("typical") * F.pow(lit(0.5), age_days / half_life_days))
    )


def _forecast_site_totals(site_stats: DataFrame, days_ahead: int) -> DataFrame:
    """Forecast daily totals from weekday medians, using the overall median for unseen weekdays."""
    last_date = F.max("log_date")
    future_days = site_stats.agg(
        sequence(date_add(last_date, 1), date_add(last_date, days_ahead)).alias("days"),
        median("site").alias("any_day"),
    ).select(explode("days").alias("log_date"), "any_day")
    weekdays = site_stats.select("weekday", "typical").distinct()
    return future_days.join(
        weekdays, weekday("log_date") == col("weekday"), "left"
    ).select("log_date", coalesce("typical", "any_day").alias("typical"))


def _median_shares(daily: DataFrame, site_stats: DataFrame) -> DataFrame:
    """Compute each company's weighted median share of daily site traffic.

    Accumulating weights in descending share order avoids generating rows for inactive days: if
    the active days never reach half of the total weight, the median is zero.
    """
    by_share_desc = Window.partitionBy("cik").orderBy(desc("share"), "log_date")
    midpoint = site_stats.agg(F.sum("say") / 2).scalar()
    return (
        daily.join(site_stats, "log_date")
        .withColumn("share", col("requests") / col("site"))
        .withColumn("gathered", F.sum("say").over(by_share_desc))
        .withColumn(
            "share", when(col("gathered") >= midpoint, col("share")).otherwise(0.0)
        )
        .groupBy("cik")
        .agg(F.max("share").alias("share"), F.sum("requests").alias("requests"))
        .withColumn("naive", col("requests") / site_stats.agg(count("*")).scalar())
    )
