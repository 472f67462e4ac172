"""A keyed permutation of ``range(n)`` without a lookup table (Black and Rogaway, 2002)."""

import hashlib

import numpy as np

_ROUNDS = 8
# The shifts and multipliers of the SplitMix64 finaliser, which serves as the round function.
_MIX_CONSTANTS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def permute(
    indexes: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map ``indexes`` through the permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes all integers of an even bit width. Cycle walking reapplies it to
    out-of-range results until they are below ``size``, which takes at most four steps on average.
    """
    if len(indexes) and not 0 <= indexes.min() <= indexes.max() < size:
        raise ValueError(f"indexes must lie in range({size})")
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    values = indexes.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _apply_feistel_network(
            values[pending], half_bits, round_keys[:: -1 if inverse else 1]
        )
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _apply_feistel_network(
    values: np.ndarray, half_bits: np.uint64, round_keys: np.ndarray
) -> np.ndarray:
    """Apply the rounds, then swap the halves so that reversing the keys inverts the network."""
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    left, right = values >> half_bits, values & mask
    for round_key in round_keys:
        mixed = right + round_key
        for shift, multiplier in _MIX_CONSTANTS:
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
        left, right = right, left ^ (mixed & mask)
    return (right << half_bits) | left
