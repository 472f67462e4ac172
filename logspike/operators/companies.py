"""Clean the raw ticker list and use it to enrich alerts."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, translate, trim, when

from logspike.operators.joins import skew_join_summary


def _trim_to_null(col_name: str) -> Column:
    return nullif(trim(col_name), lit(""))


def _rejection_reason() -> Column:
    return when(col("cik").isNull(), "no_cik").when(
        _trim_to_null("ticker").isNull(), "no_ticker"
    )


def rejected_companies(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with a rejection ``reason``."""
    return raw.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def clean_companies(raw: DataFrame) -> DataFrame:
    """Trim spaces, uppercase tickers (ASCII only) and deduplicate by company and ticker.

    ``source_rows`` counts the raw rows merged. ``shared`` flags tickers used by several companies.
    """
    ticker = translate(
        _trim_to_null("ticker"), string.ascii_lowercase, string.ascii_uppercase
    )
    cleaned = (
        raw.filter(_rejection_reason().isNull())
        .select("cik", ticker.alias("ticker"), _trim_to_null("name").alias("name"))
        .groupBy("cik", "ticker")
        .agg(F.min("name").alias("name"), count("*").alias("source_rows"))
    )
    # Only single-owner tickers need a match, so join on cik too to avoid skew from common tickers.
    owners = cleaned.groupBy("ticker").agg(
        F.min("cik").alias("cik"), count("*").alias("owners")
    )
    is_shared = (~col("owners").eqNullSafe(1)).alias("shared")
    return cleaned.join(owners, ["cik", "ticker"], "left").select(
        *cleaned.columns, is_shared
    )


def with_companies(alerts: DataFrame, companies: DataFrame) -> DataFrame:
    """Prepend ``ticker`` and ``name`` to each alert, with one row per matching company entry."""
    return alerts.join(companies, "cik").select("ticker", "name", *alerts.columns)


def filter_unmatched_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the rows whose ``cik`` has no match in ``companies``."""
    listed_ciks = companies.select("cik").distinct()
    return skew_join_summary(df, listed_ciks, "cik", "left_anti").select(df.columns)
