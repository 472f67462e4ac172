"""Traffic metrics per company and filing, at daily rather than window granularity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from logspike.functions import clock, fields
from logspike.operators.ordered import preceding_rows_window, top_n_per_group
from logspike.rule import WINDOW_SECONDS
from logspike.workspace import materialize


def summarize_daily_traffic(
    requests: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute volume, distinct clients and filings, and peak window count per day and company.

    Grouping sets count requests per window, per client and per filing in one pass, which reduces
    skew by spreading a hot company over many keys.
    """
    daily_keys = ["log_date", "cik"]
    dimensions = ["window_start", "ip", "accession"]
    metrics = {
        "bytes_sent": F.sum(greatest("size", lit(0))),
        "failed_requests": count_if(fields.is_failed()),
        "crawler_requests": count_if(fields.is_crawler()),
        "index_requests": count_if(col("idx") == 1),
    }
    subtotals = (
        requests.withColumn("log_date", clock.utc_date("event_time"))
        .withColumn("window_start", clock.window_start("event_time", window_seconds))
        .groupingSets(
            [[*daily_keys, dim] for dim in dimensions], *daily_keys, *dimensions
        )
        .agg(
            count("*").alias("requests"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )

    def window_metric(name: str) -> Column:
        return when(col("window_start").isNotNull(), col(name))

    return subtotals.groupBy(daily_keys).agg(
        F.sum(window_metric("requests")).alias("requests"),
        count(fields.null_if_empty("ip")).alias("clients"),
        count(fields.null_if_empty("accession")).alias("filings"),
        *(F.sum(window_metric(name)).alias(name) for name in metrics),
        F.max(window_metric("requests")).alias("peak_window_cnt"),
    )


def find_trending(daily: DataFrame, prior_days: int = 7, top_n: int = 50) -> DataFrame:
    """Return each day's top companies by gain over their daily mean for the ``prior_days``.

    Days whose lookback period starts before the first log date are skipped.
    """
    daily = materialize(daily)
    date_window = Window.partitionBy("cik").orderBy(unix_date("log_date"))
    prior_requests = zeroifnull(
        F.sum("requests").over(date_window.rangeBetween(-prior_days, -1))
    )
    gains = (
        daily.withColumn("prior_requests", prior_requests)
        .withColumn(
            "gain", (prior_days * col("requests") - col("prior_requests")) / prior_days
        )
        .filter(col("gain") > 0)
        .filter(
            date_diff("log_date", daily.agg(F.min("log_date")).scalar()) >= prior_days
        )
    )
    return top_n_per_group(gains, ["log_date"], [desc("gain"), "cik"], top_n).select(
        "log_date", "position", "cik", "requests", "prior_requests", "gain"
    )


def find_level_shifts(daily: DataFrame, min_segment_days: int = 5) -> DataFrame:
    """Find the change point that best splits each company's daily counts into two levels.

    The series is zero-filled over all log dates, and each segment has at least ``min_segment_days``
    days. With ``n`` days, a total of ``T`` and ``S`` on the first ``k`` days, a split reduces the
    squared error by ``(nS - kT)^2 / (n k (n - k))``; ``explained`` is the fraction removed. Splits
    are compared by integer quotient and remainder, so that rounding cannot break a tie.
    """
    n = col("days")
    k = col("early_days")
    total = col("total")
    prefix_sum = col("early")
    splits = _build_candidate_splits(materialize(daily)).filter(
        (k >= min_segment_days) & (n - k >= min_segment_days)
    )
    numerator = _exact_square(n * prefix_sum - k * total)
    weight = k * (n - k)
    scaled_variance = n * col("squares") - _exact_square(total)
    explained = try_divide(
        numerator.cast("double") / weight, scaled_variance.cast("double")
    )
    scored_split = struct(
        ((numerator - numerator % weight) / weight).alias("whole_part"),
        ((numerator % weight).cast("double") / weight).alias("remainder"),
        (-k).alias("earliness"),
        "shift_date",
        (prefix_sum / k).alias("mean_before"),
        ((total - prefix_sum) / (n - k)).alias("mean_after"),
        zeroifnull(explained).alias("explained"),
    )
    best = (
        splits.groupBy("cik")
        .agg(F.max(scored_split).alias("best"))
        .select("cik", "best.*")
    )
    return best.select("cik", "shift_date", "mean_before", "mean_after", "explained")


def _build_candidate_splits(daily: DataFrame) -> DataFrame:
    """Count prior days (``early_days``) and requests (``early``) per company and ``shift_date``."""
    calendar = daily.agg(sort_array(collect_set("log_date"))).scalar()
    series = daily.groupBy("cik").agg(
        map_from_entries(collect_list(struct("log_date", "requests"))).alias("counts"),
        F.sum("requests").alias("total"),
        F.sum(_exact_square(col("requests"))).alias("squares"),
    )
    prefix_sum = F.sum("requests").over(preceding_rows_window(["cik"], ["early_days"]))
    return (
        series.withColumn("calendar", calendar)
        .withColumn("days", size("calendar"))
        .select("*", posexplode("calendar").alias("early_days", "shift_date"))
        .withColumn("requests", try_element_at("counts", "shift_date"))
        .withColumn("early", zeroifnull(prefix_sum))
    )


def _exact_square(value: Column) -> Column:
    decimal_value = value.cast("decimal(18,0)")
    return decimal_value * decimal_value


def get_most_read_filings(requests: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each company's top filings by distinct clients, with first-day request counts."""
    filing_keys = ["cik", "accession"]
    filing_requests = requests.filter(col("accession") != "")
    filings = filing_requests.groupBy(filing_keys).agg(
        count_distinct(fields.null_if_empty("ip")).alias("clients"),
        count("*").alias("requests"),
        F.min("event_time").alias("first_seen"),
    )
    order = [desc("clients"), desc("requests"), "accession"]
    top_filings = top_n_per_group(filings, ["cik"], order, top_n)
    # Pre-aggregate so that a hot filing contributes at most one row per second to the join.
    per_second = filing_requests.groupBy(*filing_keys, "event_time").agg(
        count("*").alias("cnt")
    )
    return (
        top_filings.join(per_second, filing_keys)
        .filter(col("event_time") < clock.add_seconds("first_seen", clock.DAY))
        .groupBy("cik", "position", "accession", "clients", "requests", "first_seen")
        .agg(F.sum("cnt").alias("first_day_requests"))
    )
