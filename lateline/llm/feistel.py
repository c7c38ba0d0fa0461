"""A keyed permutation of 0..n-1 that each task can evaluate independently, without a lookup table or a sort."""

import hashlib

import numpy as np

from lateline.llm.arrays import mix64


def permute(indices: np.ndarray, n: int, key: int | str) -> np.ndarray:
    """Apply the permutation determined by ``key`` to ``indices``, which must lie in 0..n-1.

    A Feistel network permutes integers of an even bit width. A result of ``n`` or more is enciphered again
    until it falls below ``n`` (cycle-walking), which takes at most four steps on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < n:
        raise ValueError(f"indices must lie between 0 and {n - 1}")
    half_bits = max(((n - 1).bit_length() + 1) // 2, 1)
    subkeys = np.frombuffer(hashlib.sha512(str(key).encode()).digest(), "<u8")
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        values[pending] = _encipher(values[pending], half_bits, subkeys)
        pending = pending[values[pending] >= n]
    return values.astype(np.int64)


def _encipher(values: np.ndarray, half_bits: int, subkeys: np.ndarray) -> np.ndarray:
    mask = 2**half_bits - 1
    left, right = values >> half_bits, values & mask
    for subkey in subkeys:
        left, right = right, left ^ (mix64(right + subkey) & mask)
    return (left << half_bits) | right
