"""Approximate aggregations using mergeable sketches whose size does not grow with traffic."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from logspike.functions import clock
from logspike.workspace import materialize

# 2^13 registers: at most about 8 KB per sketch, with a standard error of 1.2%.
_HLL_BITS = 13

# Merge map-side sketches in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch, which is nearly exact at low cardinality."""
    return hll_sketch_agg(value, _HLL_BITS)


def estimate_distinct(value: Column | str) -> Column:
    """Estimate the distinct count. Sketches of small groups use little memory."""
    return hll_sketch_estimate(distinct_sketch(value))


def build_daily_audience_sketches(requests: DataFrame) -> DataFrame:
    """Count ``requests`` with an IP address and sketch their ``clients``, per day and company."""
    return (
        requests.filter(col("ip") != "")
        .groupBy(clock.utc_date("event_time").alias("log_date"), "cik")
        .agg(count("*").alias("requests"), distinct_sketch("ip").alias("clients"))
    )


def estimate_trailing_reach(audiences: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct clients per company and date over the trailing ``days``, inclusive."""
    exploded = audiences.select(
        "*", explode(sequence(lit(0), lit(days - 1))).alias("age")
    )
    return (
        exploded.groupBy(date_add("log_date", "age").alias("log_date"), "cik")
        .agg(
            F.max(when(col("age") == 0, col("requests"))).alias("requests"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("reach"),
        )
        .filter(col("requests").isNotNull())
    )


def estimate_count_quantiles(counts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the approximate p50, p90 and p99 and exact maximum of each company's window counts."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = counts.groupBy("cik").agg(
        count("*").alias("windows"),
        percentile_approx("cnt", probabilities, math.ceil(1 / rank_error)).alias(
            "quantiles"
        ),
        F.max("cnt").alias("max_cnt"),
    )
    quantile_cols = (
        col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)
    )
    return summary.select("cik", "windows", *quantile_cols, "max_cnt")


def find_heavy_hitters(
    requests: DataFrame, dimensions: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find the values of each dimension with at least ``min_share`` of all requests, in one pass.

    Every task keeps a fixed-size frequent-items sketch. The count error is under a quarter of
    ``min_share`` of the total: an eighth from truncating each group's top-k list, and less from the
    sketches. So no heavy hitter is missed, and no value below half of ``min_share`` is reported.
    """
    top_k = math.ceil(8 / min_share)
    string_cols = (
        nullif(col(dim).cast("string"), lit("")).alias(dim) for dim in dimensions
    )
    top_k_aggs = (
        call_function("approx_top_k", col(dim), lit(top_k), lit(4 * top_k)).alias(dim)
        for dim in dimensions
    )
    groups = (
        requests.select(
            pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("group"), *string_cols
        )
        .groupBy("group")
        .agg(count("*").alias("requests"), *top_k_aggs)
    )
    summaries = materialize(groups)
    return (
        summaries.unpivot([], list(dimensions), "dimension", "top")
        .select("dimension", inline("top"))
        .filter(col("item").isNotNull())
        .groupBy("dimension", "item")
        .agg(F.sum("count").alias("requests"))
        .withColumn("total_requests", summaries.agg(F.sum("requests")).scalar())
        .filter(col("requests") >= 0.75 * min_share * col("total_requests"))
    )
