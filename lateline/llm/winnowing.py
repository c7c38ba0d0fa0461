"""Document fingerprinting using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of ``ngram_size`` code points is hashed, and the minimum hash in each sliding window of ``window_size``
hashes is selected along with its position. Two texts with a common substring of ``ngram_size + window_size - 1``
code points share a hash, whose positions locate the match. Matches shorter than ``ngram_size`` are never detected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    size,
    try_divide,
    zip_with,
)

from lateline.llm.arrays import list_array, map_texts, mix64, is_run_start

# The rolling hash's base. It is odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_LOW_HALF = 2**32 - 1


def fingerprint(
    text: Column | str, ngram_size: int = 25, window_size: int = 56
) -> Column:
    """Return a struct of the selected ``hashes`` and their zero-based code point ``positions``, in text order.

    The defaults detect every common substring of 80 code points. Hashes are compared by their upper 32 bits, and
    ties go to the rightmost. A text shorter than a window is treated as a single window, and a text shorter than
    an n-gram as a single n-gram. A null or empty text has an empty fingerprint.
    """
    if ngram_size < 1 or window_size < 1:
        raise ValueError("gram and window must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded_texts = [
            np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts.to_pylist()
        ]
        max_length = max(map(len, encoded_texts))
        powers, inverse_powers = (
            np.cumprod(np.full(max_length, base, np.uint64))
            for base in (BASE, _INVERSE)
        )
        hashes, positions = [], []
        for encoded in encoded_texts:
            ngram_hashes = _rolling_hashes(
                encoded, max(min(ngram_size, len(encoded)), 1), powers, inverse_powers
            )
            positions.append(
                _window_minima(ngram_hashes, min(window_size, len(ngram_hashes)))
            )
            hashes.append(ngram_hashes[positions[-1]])
        columns = [list_array(hashes, np.int64), list_array(positions, np.int32)]
        return pa.StructArray.from_arrays(columns, ["hashes", "positions"])

    return map_texts(
        text, fingerprint_batch, "struct<hashes:array<bigint>,positions:array<int>>"
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes. Two empty fingerprints score 1."""
    n_shared = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(n_shared, size(array_union(left["hashes"], right["hashes"]))),
        lit(1.0),
    )


def find_matches(left: Column, right: Column) -> Column:
    """Return the first selected position of each shared hash in the ``left`` and ``right`` texts.

    Matches are ordered by position in the left text. The intersection is sort-based, so it takes near-linear
    time even for very long texts. A null fingerprint, such as one from an outer join, produces no matches.
    """

    def match_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        shared_positions = [
            _shared_positions(*pair) for pair in zip(left_batch, right_batch)
        ]
        columns = [
            list_array(positions, np.int32) for positions in zip(*shared_positions)
        ]
        matches = pa.StructArray.from_arrays(
            [column.values for column in columns], ["left", "right"]
        )
        return pa.ListArray.from_arrays(columns[0].offsets, matches)

    return arrow_udf(match_batch, "array<struct<left:int,right:int>>")(left, right)


def format_fingerprint(column: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs, with hashes in hexadecimal."""
    pairs = zip_with(
        column["positions"],
        column["hashes"],
        lambda pos, value: concat_ws(":", pos, F.hex(value)),
    )
    return array_join(pairs, " ")


def _shared_positions(left: pa.StructScalar, right: pa.StructScalar) -> np.ndarray:
    """Return a ``(2, n)`` array of left and right positions, with one column per shared hash."""
    if not (left.is_valid and right.is_valid):
        return np.empty((2, 0), np.int32)
    _, *indices = np.intersect1d(
        left["hashes"].values, right["hashes"].values, return_indices=True
    )
    positions = np.array(
        [
            side["positions"].values.to_numpy()[idx]
            for side, idx in zip((left, right), indices)
        ]
    )
    return positions[:, np.argsort(positions[0])]


def _rolling_hashes(
    encoded: np.ndarray, ngram_size: int, powers: np.ndarray, inverse_powers: np.ndarray
) -> np.ndarray:
    """Compute each n-gram's Karp-Rabin hash as a difference of prefix sums, normalised to position 0."""
    prefix_sums = np.zeros(len(encoded) + 1, np.uint64)
    np.cumsum((encoded + 1) * powers[: len(encoded)], out=prefix_sums[1:])
    differences = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    return mix64(differences * inverse_powers[: len(differences)])


def _window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima."""
    # Store the inverted position in the lower 32 bits so that ties resolve to the rightmost hash.
    minima = (hashes | _LOW_HALF) - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span += shift
    return _LOW_HALF - (minima[is_run_start(minima)] & _LOW_HALF)
