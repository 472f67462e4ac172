"""Tests comparing the blockwise ordering helpers with in-memory reference results."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col

from logspike.operators.ordered import block_index, find_row_at_rank, max_before
from tests.builders import make_df
from tests.compare import assert_rows


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_prefix_max_propagates_across_blocks_and_ignores_nulls(spark, depth):
    rng = Random(depth)
    expected = []
    for key in "ab":
        seen = []
        for position in accumulate(
            rng.choices([1, 1, 4095, 2**23], k=80), initial=-(2**25)
        ):
            value = rng.choice([None, len(seen) + rng.randrange(20)])
            expected.append((key, position, value, max(seen, default=None)))
            seen += [value] * (value is not None)
    input_df = make_df(
        spark, [row[:3] for row in expected], "key string, position long, value long"
    )
    result_df = max_before(input_df, "key", "position", "value", depth)
    assert_rows(result_df.select(*input_df.columns, "max_before"), expected)


def test_find_row_at_rank_uses_descending_cumulative_weights(spark):
    weights = {-9000: 2, -1: 1, 0: 3, 4095: 1, 4096: 2, 70_000: 1}
    descending = [
        value for value in sorted(weights, reverse=True) for _ in range(weights[value])
    ]
    ranks = range(1, len(descending) + 2)
    rows = [(rank, *entry) for rank in ranks for entry in weights.items()]
    counts_df = make_df(spark, rows, "key long, value long, cnt long")
    input_df = counts_df.withColumn("block", block_index("value"))
    target_ranks_df = make_df(spark, zip(ranks, ranks), "key long, rank long")
    result_df = find_row_at_rank(
        input_df, target_ranks_df, ["key"], [["block"], ["value"]], col("cnt")
    )
    assert_rows(result_df.select("key", "value"), enumerate(descending, 1))
