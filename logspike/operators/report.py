"""Reports of the top alerts, enriched with company tickers and names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, sort_array

from logspike.functions import clock
from logspike.functions.fields import null_if_empty
from logspike.operators.joins import skew_join_summary
from logspike.operators.ordered import top_n_per_group

REPORT_ROWS = 50
REPORT_COLUMNS = (
    "ticker",
    "name",
    "stream_cik",
    "stream_count",
    "start_time",
    "end_time",
    "avg_cnt",
    "big_cnt",
)

# The alert column whose maximum defines "latest". Clock mode ignores the date, and the slot ending
# at midnight sorts earliest. Timestamp mode selects the most recent window.
LATEST_COLUMN_BY_MODE = {"clock": "end_time", "timestamp": "stream_end"}

_LISTING_COLUMNS = ("ticker", "name")


def get_top_alerts(
    alerts: DataFrame, companies: DataFrame, by: str = "clock", rows: int = REPORT_ROWS
) -> DataFrame:
    """Return the largest alerts of the latest slot, one row per matching company listing.

    The latest slot is selected before unlisted companies are dropped, so the report can be empty.
    Duplicate rows on either side fan out in the join.
    """
    return rank_report_candidates(
        select_report_candidates(alerts, by, rows), companies, by, rows
    )


def select_report_candidates(alerts: DataFrame, by: str, rows: int) -> DataFrame:
    """Return each company's top ``rows`` alerts in the latest slot, enough for any ticker list."""
    return top_n_per_group(
        _filter_latest_slot(alerts, by), ["cik"], _ranking_order(), rows
    ).drop("position")


def rank_report_candidates(
    candidates: DataFrame, companies: DataFrame, by: str, rows: int
) -> DataFrame:
    """Build the report from the output of :func:`select_report_candidates`.

    Each company's listings are limited before the join to bound the fan-out.
    """
    listings = top_n_per_group(companies, ["cik"], _LISTING_COLUMNS, rows).select(
        "cik", *_LISTING_COLUMNS
    )
    order_by = _ranking_order(*_LISTING_COLUMNS)
    top_alerts = candidates.join(listings, "cik").orderBy(*order_by).limit(rows)
    return top_n_per_group(
        top_alerts, [LATEST_COLUMN_BY_MODE[by]], order_by, rows
    ).select("position", *REPORT_COLUMNS)


def build_chart_series(report: DataFrame, *label_cols: str) -> DataFrame:
    """Unpivot each report row into live and baseline chart series, keeping any ``label_cols``."""
    value_cols = ["stream_count", "avg_cnt"]
    return report.unpivot(
        ["position", "ticker", *label_cols], value_cols, "series", "value"
    )


def get_top_alerts_per_window(
    alerts: DataFrame, companies: DataFrame, rows: int = REPORT_ROWS
) -> DataFrame:
    """Return each window's top alerts, one row per company. ``alerts`` must be deduplicated."""
    listings = companies.groupBy("cik").agg(
        sort_array(collect_set(null_if_empty("ticker"))).alias("tickers"),
        F.min("name").alias("name"),
    )
    order_by = [desc("stream_count"), "cik"]
    return top_n_per_group(
        skew_join_summary(alerts, listings, "cik"), ["stream_start"], order_by, rows
    ).select("stream_start", "position", "cik", "stream_count", "tickers", "name")


def rank_daily_top_companies(
    alerts: DataFrame, companies: DataFrame, rows: int = REPORT_ROWS
) -> DataFrame:
    """Return each day's top listed companies by alert count. ``alerts`` must be deduplicated."""
    listings = companies.groupBy("cik").agg(
        F.min(null_if_empty("ticker")).alias("ticker")
    )
    daily_stats = alerts.groupBy(
        clock.utc_date("stream_start").alias("alert_date"), "cik"
    ).agg(count("*").alias("alerts"), F.max("stream_count").alias("peak_count"))
    order_by = [desc("alerts"), desc("peak_count"), "cik"]
    return top_n_per_group(
        daily_stats.join(listings, "cik"), ["alert_date"], order_by, rows
    ).select("alert_date", "position", "cik", "ticker", "alerts", "peak_count")


def _filter_latest_slot(alerts: DataFrame, by: str) -> DataFrame:
    return alerts.filter(
        col(LATEST_COLUMN_BY_MODE[by])
        == alerts.agg(F.max(LATEST_COLUMN_BY_MODE[by])).scalar()
    )


def _ranking_order(*listing_cols: str) -> list[Column | str]:
    """Return the sort order: ``stream_count`` descending, then tiebreakers for determinism."""
    tiebreakers = ["start_time", "end_time", "avg_cnt", "big_cnt"]
    return [
        desc("stream_count"),
        "stream_cik",
        "stream_start",
        *listing_cols,
        *tiebreakers,
    ]
