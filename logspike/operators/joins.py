"""Helpers for joins on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# A few tens of megabytes, assuming rows with a few numeric columns.
MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if ``row_count`` allows. Otherwise joins shuffle."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prefilter_by_bitmap(
    df: DataFrame, other_df: DataFrame, join_keys: list[Column], num_words: int
) -> DataFrame:
    """Keep the rows of ``df`` whose ``join_keys`` occur in ``other_df``, allowing false positives.

    Only a bitmap of key hashes (``num_words`` 64-bit words) is broadcast, regardless of the size
    of ``other_df``.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = other_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    is_set = (word_index == col("word")) & (getbit("bits", bit_index) == 1)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def skew_join_summary(
    df: DataFrame, summary: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` aggregated by ``join_key``, allowing skew join optimization.

    Spark splits skewed partitions only if both sides come directly from a shuffle, and it would
    not reshuffle the summary. Passing the summary through a generator hides its partitioning from
    the planner, which forces that shuffle.
    """
    return df.join(summary.select(inline(array(struct("*")))), join_key, how)
