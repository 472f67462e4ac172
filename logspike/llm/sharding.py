"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. Slot counts therefore differ by at most one, and adding
or removing a shard moves few rows between the other shards.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from logspike.llm.columns import unused_column_names

DEFAULT_SLOTS = 65_537
# The lookup table is broadcast, so limit its size to a few tens of megabytes.
MAX_SLOTS = 1_000_003


def shard_names(num_shards: int) -> list[str]:
    """Return ``num_shards`` shard names. Existing names stay stable as the count grows."""
    return [f"shard-{shard_id:05d}" for shard_id in range(num_shards)]


def build_lookup_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the input order."""
    names = sorted(set(shards))
    if not 1 <= len(names) <= slots <= MAX_SLOTS:
        raise ValueError(f"need 1 <= shards <= slots <= {MAX_SLOTS}")
    if slots < 2 or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    preferences = {name: _preferred_slots(name, slots) for name in names}
    shard_by_slot: dict[int, str] = {}
    for name in islice(cycle(names), slots):
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using a key hash and a broadcast join, with no shuffle.

    Assignment depends only on the key, so text may be null, empty or of any length. Rows with equal
    keys share a shard, as do all rows with a null key. Empty input gives empty output. Columns
    other than ``slot`` and ``shard`` are preserved.
    """
    slot_col, shard_col = unused_column_names(df, "place", "owner")
    shard_by_slot = from_json(
        lit(json.dumps(build_lookup_table(shards, slots))), "array<string>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot)
    )
    return (
        df.withColumn("slot", pmod(xxhash64(key), slots).cast("int"))
        .join(
            broadcast(lookup_df.toDF(slot_col, shard_col)), col("slot") == col(slot_col)
        )
        .withColumn("shard", col(shard_col))
        .drop(slot_col, shard_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows as Parquet partitioned by ``shard``. Fail if the path already exists.

    Spark splits a large shard into several files, each written by a separate task.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").mode(
        "errorifexists"
    ).parquet(path)


def _preferred_slots(name: str, slots: int) -> Iterator[int]:
    """Yield slots in preference order. The slot count is prime, so any step visits every slot."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (slot % slots for slot in count(offset, step))
