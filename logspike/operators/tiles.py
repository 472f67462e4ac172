"""Compute set overlaps without shuffling a row for every co-occurrence.

Sets are hash-partitioned into bands, and each pair of bands forms a tile, processed by one task.
Each row is shuffled once per band, regardless of its item's frequency. A task counts co-occurrences
in batches. It holds complete sets, so it emits verified pairs that need no further shuffle.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

_MIN_BANDS = 8
_BAND_ROWS = 2_000_000
_BATCH_MEETINGS = 1 << 17
_ROW_BITS = 32

_Arrays = tuple[np.ndarray, ...]


def choose_band_count(num_rows: int) -> int:
    """Choose enough bands for good parallelism and for any two to fit in one task's memory."""
    return max(_MIN_BANDS, math.ceil(num_rows / _BAND_ROWS))


def find_tiled_pairs(
    members: DataFrame, num_bands: int, threshold: Fraction, min_groups: int
) -> DataFrame:
    """Find similar pairs among the sets that match on an item, with exact overlap counts.

    ``members`` has an ``owner``, ``item`` and ``group``. Two sets match on a shared item if either
    probes for it (``searches``). Up to ``unseen`` of a set's ``size`` items may be shared without
    producing a match.

    Returns ``owner_a`` < ``owner_b``, ``size_a``, ``size_b``, ``shared_items`` and
    ``shared_groups``.
    """
    band = pmod(xxhash64("owner"), lit(num_bands))
    other_band = col("other")
    low = least(band, other_band)
    high = greatest(band, other_band)
    replicated = members.withColumn(
        "other", explode(sequence(lit(0), lit(num_bands - 1)))
    ).select(
        *("owner", "size", "unseen", "item", "group", "searches"),
        (high * (high + 1) / 2 + low).cast("int").alias("tile"),
        (band == low).alias("left"),
        (band == high).alias("right"),
    )
    count_cols = ("shared_items", "shared_groups")
    template = members.select(
        *(col(c).alias(f"{c}_{s}") for c in ("owner", "size") for s in "ab"),
        *(lit(0).cast("long").alias(name) for name in count_cols),
    )
    output_cols = template.columns
    batch_size = _BATCH_MEETINGS

    # These functions are nested so Spark pickles them by value: executors don't need this package.
    def factorize(column: pa.ChunkedArray) -> np.ndarray:
        """Encode distinct values as zero-based integers, and null as -1."""
        return (
            column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        )

    def split_runs(values: np.ndarray) -> list[np.ndarray]:
        """Return the indices of each run of equal values."""
        return np.split(np.arange(len(values)), np.flatnonzero(np.diff(values)) + 1)

    def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Concatenate the index ranges given by ``starts`` and ``lengths``."""
        return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
            lengths.sum()
        )

    def iter_matches(
        tile: pa.Table, owner: np.ndarray, item: np.ndarray
    ) -> Iterator[_Arrays]:
        """Yield sorted batches of (right owner, left row) matches, never splitting a left set."""
        is_probe = tile["searches"].to_numpy()
        item = 2 * item.astype(np.int64)
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        # Build an inverted index, with the probing owners first in each item's posting list.
        sort_key = item[right] + ~is_probe[right]
        postings = owner[right[np.argsort(sort_key)]].astype(np.int64) << _ROW_BITS
        bounds = np.r_[0, np.bincount(sort_key, minlength=item.max() + 2).cumsum()]
        starts = bounds[item[left]]
        counts = bounds[item[left] + 1 + is_probe[left]] - starts
        offsets = counts.cumsum() - counts
        for rows in split_runs(
            offsets[np.searchsorted(owner[left], owner[left])] // batch_size
        ):
            if counts[rows].any():
                packed = postings[
                    concat_ranges(starts[rows], counts[rows])
                ] | np.repeat(left[rows], counts[rows])
                packed.sort()
                yield packed >> _ROW_BITS, packed & ((1 << _ROW_BITS) - 1)

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        owner, group = factorize(tile["owner"]), factorize(tile["group"])
        order = np.argsort((owner.astype(np.int64) << _ROW_BITS) + group)
        tile, owner, group = (
            tile.drop_columns("group").take(order),
            owner[order],
            group[order],
        )
        item = factorize(tile["item"])
        lengths = np.bincount(owner)
        member_keys = np.sort(owner.astype(np.int64) << _ROW_BITS | item)
        starts = lengths.cumsum() - lengths
        sets = tile.take(starts)
        size, unprobed, is_left = (
            sets[name].to_numpy() for name in ("size", "unseen", "left")
        )

        def filter_pairs(b: np.ndarray, row: np.ndarray, exact: bool) -> _Arrays:
            """Return the owners, counts and maximum extra overlap of pairs that may qualify."""
            a, shared_group = owner[row], group[row]
            new_pair = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]), True]
            new_group = (
                new_pair[:-1] | np.r_[True, shared_group[1:] != shared_group[:-1]]
            )
            bounds = np.flatnonzero(new_pair)
            num_groups = np.diff(
                np.r_[False, new_group & (shared_group >= 0)].cumsum()[bounds]
            )
            a, b = a[bounds[:-1]], b[bounds[:-1]]
            max_extra = (
                np.zeros_like(a) if exact else np.minimum(unprobed[a], unprobed[b])
            )
            idx = np.flatnonzero(num_groups + max_extra >= min_groups)
            a = a[idx]
            b = b[idx]
            num_items = bounds[idx + 1] - bounds[idx]
            overlap = np.minimum(
                num_items + max_extra[idx], np.minimum(size[a], size[b])
            )
            union_size = size[a] + size[b] - overlap
            meets_threshold = (
                overlap * threshold.denominator >= union_size * threshold.numerator
            )
            # Drop the self-matches and mirrored duplicates that occur within a single band.
            mask = meets_threshold & ((a < b) | ~is_left[b])
            return (
                a[mask],
                b[mask],
                num_items[mask],
                num_groups[idx[mask]],
                max_extra[idx[mask]],
            )

        def verify_pairs(a: np.ndarray, b: np.ndarray) -> _Arrays:
            """Verify candidate pairs by looking up every item of one set in the other."""
            row = concat_ranges(starts[a], lengths[a])
            b = np.repeat(b, lengths[a])
            keys = b << _ROW_BITS | item[row]
            is_shared = (
                member_keys.take(np.searchsorted(member_keys, keys), mode="clip")
                == keys
            )
            return filter_pairs(b[is_shared], row[is_shared], exact=True)[:-1]

        def iter_verified_pairs() -> Iterator[_Arrays]:
            for matches in iter_matches(tile, owner, item):
                *pairs, max_extra = filter_pairs(*matches, exact=False)
                yield tuple(column[max_extra == 0] for column in pairs)
                if max_extra.any():
                    a, b = (side[max_extra > 0] for side in pairs[:2])
                    for idx in split_runs(lengths[a].cumsum() // batch_size):
                        yield verify_pairs(a[idx], b[idx])

        for a, b, *shared_counts in iter_verified_pairs():
            if len(a):
                arrays = [
                    sets[name].take(side)
                    for name in ("owner", "size")
                    for side in (a, b)
                ]
                yield from pa.table(arrays + shared_counts, output_cols).to_batches()

    tiles = replicated.repartitionById(
        num_bands * (num_bands + 1) // 2, "tile"
    ).groupBy("tile")
    a, b = (
        struct(*(col(f"{c}_{s}").alias(c) for c in ("owner", "size"))) for s in "ab"
    )
    pair_cols = (
        side[c] for c in ("owner", "size") for side in (least(a, b), greatest(a, b))
    )
    return (
        tiles.applyInArrow(process_tile, template.schema)
        .select(*pair_cols, *count_cols)
        .toDF(*output_cols)
    )
