"""Order-dependent operations that stay parallel on skewed keys.

A window function sorts all rows of a key in one task. These helpers split each key into blocks
that are contiguous in the sort order, process each block, and then merge the per-block aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    lag,
    lit,
    row_number,
    shiftright,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from logspike.functions import clock

_BLOCK_BITS = 12


def block_index(position: Column | str) -> Column:
    """Return the index of the block of 4,096 consecutive integers that contains ``position``."""
    return shiftright(position, _BLOCK_BITS)


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window spec covering all rows of a group before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark also applies a row number limit before the shuffle (for limits up to
    ``windowGroupLimitThreshold``), so each map task sends at most ``limit`` rows of a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def max_before(
    df: DataFrame, key: str, position_col: str, value_col: str, depth: int = 2
) -> DataFrame:
    """Add ``max_before``, the maximum ``value_col`` for the same key at a smaller ``position_col``.

    Positions must be distinct integers within a key. Each level of ``depth`` reduces the range of
    positions that one task has to scan for a key by a factor of 4,096.
    """
    if depth == 0:
        return df.withColumn(
            "max_before",
            F.max(value_col).over(preceding_rows_window([key], [position_col])),
        )
    block_col = f"block_{depth}"
    with_blocks = df.withColumn(block_col, block_index(position_col))
    block_maxima = with_blocks.groupBy(key, block_col).agg(
        F.max(value_col).alias(value_col)
    )
    block_prefix_max = max_before(
        block_maxima, key, block_col, value_col, depth - 1
    ).select(key, block_col, "max_before")
    return _merge_block_max(
        with_blocks, block_prefix_max, [key, block_col], position_col, value_col
    ).drop(block_col)


def with_prefix_max_by_time(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Add ``max_before``, the maximum ``value_col`` over all rows with an earlier ``time_col``.

    ``df`` must have at most one row per second, because Unix seconds are used as positions.
    """
    with_positions = df.withColumns(
        {"timeline": isnull(time_col), "second": unix_seconds(time_col)}
    )
    return max_before(with_positions, "timeline", "second", value_col, depth=1).drop(
        "timeline", "second"
    )


def _merge_block_max(
    df: DataFrame,
    block_prefix_max: DataFrame,
    block_keys: list[str],
    position_col: str,
    value_col: str,
) -> DataFrame:
    return (
        df.withColumn(
            "max_in_block",
            F.max(value_col).over(preceding_rows_window(block_keys, [position_col])),
        )
        .join(block_prefix_max, block_keys)
        .withColumn("max_before", greatest("max_before", "max_in_block"))
        .drop("max_in_block")
    )


def find_row_at_rank(
    df: DataFrame,
    ranks: DataFrame,
    keys: list[str],
    levels: Sequence[list[str]],
    weight: Column,
) -> DataFrame:
    """Find the row at an exact descending rank in each group, without sorting the whole group.

    ``ranks`` contains the ``keys``, the 1-based target ``rank``, and any pass-through columns.
    ``levels`` lists the sort columns from coarse to fine. Each level counts rows per value and
    narrows the search to the value containing the rank. Each row counts ``weight`` times.

    Returns ``ranks`` with the sort columns of the matching row in place of the target ``rank``.
    Groups with too few rows are dropped.
    """
    group_keys = list(keys)
    for level in levels:
        block_weights = (
            df.select(*group_keys, *level, weight.alias("weight"))
            .groupBy(*group_keys, *level)
            .agg(F.sum("weight").alias("weight"))
        )
        preceding_weight = F.sum("weight").over(
            preceding_rows_window(group_keys, [desc(name) for name in level])
        )
        ranks = (
            block_weights.join(ranks, group_keys)
            .withColumn("rank", col("rank") - zeroifnull(preceding_weight))
            .filter(col("rank").between(1, col("weight")))
            .drop("weight")
        )
        group_keys += level
    return ranks


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_start`` to non-overlapping time intervals (``first_time``, ``last_time``).

    A gap of more than ``gap_seconds`` starts a new session. All intervals of a key are sorted in
    one task, so they should be pre-aggregated so that the time range bounds their number.
    """
    window_spec = Window.partitionBy(*keys).orderBy("first_time")
    session_expiry = clock.add_seconds(lag("last_time").over(window_spec), gap_seconds)
    is_new_session = coalesce(col("first_time") > session_expiry, lit(True))
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_starts = intervals.withColumn(
        "session_start", when(is_new_session, col("first_time"))
    )
    return with_starts.withColumn(
        "session_start", F.max("session_start").over(running_window)
    )
