"""Distributed prefix sums over ordered data of any size.

Rows are split into contiguous blocks that are summed in parallel, so only one total per block has
to be combined across partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from logspike.operators.ordered import preceding_rows_window
from logspike.workspace import materialize


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as ``block``.

    Spark resamples the range boundaries for every plan, so the result is materialized before use.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(partitioned.withColumn("block", spark_partition_id()))


def block_offsets(
    df: DataFrame, measures: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """For each key and ``block``, sum each of the ``measures`` over that key's preceding blocks."""
    totals = df.groupBy(*keys, "block").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    window = preceding_rows_window(keys, ["block"])
    return totals.withColumns(
        {name: zeroifnull(F.sum(name).over(window)) for name in measures}
    )


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each of the ``measures``, computed per key.

    Rows are ordered by ``block``, then by ``order_by``.
    """
    block_key = struct(*keys, "block").alias("cell")
    offsets = block_offsets(df, measures, keys).select(
        block_key, struct(*measures).alias("offset")
    )
    window = preceding_rows_window(["cell"], order_by)
    prefix_sums = {
        name: col("offset")[name] + zeroifnull(F.sum(measure).over(window))
        for name, measure in measures.items()
    }
    return (
        df.select("*", block_key)
        .join(offsets, "cell")
        .withColumns(prefix_sums)
        .drop("cell", "offset")
    )
