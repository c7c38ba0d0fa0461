"""Shingle sets and their parity sketches.

A set is stored as a sorted array of 64-bit shingle hashes. Its parity sketch is a bit vector in which each shingle
flips the bit indexed by its hash. Shared shingles cancel in the XOR of two sketches, so their Hamming distance is at
most the size of the symmetric difference. The full vector is too large to store, so two compact forms are used:

- split into *blocks*, each keyed by the XOR of its set bits' hashes. Sets that differ in at most k shingles differ in
  at most k blocks, so by the pigeonhole principle any k + 1 blocks of one include a block of the other;
- *folded* by XOR to a few bits per shingle, which can only reduce the distance and so preserves the bound.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lateline.llm.arrays import lengths_to_offsets, is_run_start
from lateline.llm.words import Words, window_hashes

FOLDED_BITS_PER_SHINGLE = 4
# Give small sets nearly one block per shingle, which is cheap and makes their blocks as selective as possible.
_SPARE_BLOCKS = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle width (``shingle_words``) and minimum Jaccard similarity (``percent``) for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent between 1 and 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each ASCII-lowercased text's shingle set. Too-short texts get one shingle, or none if blank."""
        words = Words.of(pc.ascii_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        windows = window_hashes(hashes, width)
        offsets = lengths_to_offsets(words.count()).tolist()
        for start, stop in zip(offsets, offsets[1:]):
            if stop - start < width:
                yield window_hashes(hashes[start:stop], max(stop - start, 1))
            else:
                sorted_hashes = np.sort(windows[start : stop - width + 1])
                yield sorted_hashes[is_run_start(sorted_hashes)]

    def is_link(self, intersection_size: int, union_size: int) -> bool:
        return 100 * intersection_size >= self.percent * union_size

    def slack(self, size: int) -> int:
        """Return the maximum symmetric difference of a matching pair where one set has at most ``size`` shingles."""
        return size * (100 - self.percent) // self.percent

    def slack_by_band(self, size: int) -> dict[int, int]:
        """Map each size band that a set must probe to the maximum symmetric difference of a match in that band.

        Band b covers sizes with bit length b. A pair is compared in the band of its smaller set.
        """
        min_match_size = -(-size * self.percent // 100)
        bands = range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)
        return {band: self.slack(min(size, 2**band - 1)) for band in bands}

    def blocks(self, shingles: np.ndarray, band: int, granularity: float) -> np.ndarray:
        """Return the keys of a set's non-empty blocks, using ``granularity`` times the band's required block count.

        A set with too few non-empty blocks for the pigeonhole principle also gets one sentinel key for its empty ones.
        """
        n_blocks = math.ceil(granularity * self.slack(2**band)) + _SPARE_BLOCKS
        block_indices = ((shingles >> 32) * n_blocks) >> 32
        block_keys = np.bitwise_xor.reduceat(
            shingles, np.flatnonzero(is_run_start(block_indices))
        )
        if len(block_keys) <= self.slack_by_band(len(shingles))[band]:
            block_keys = np.append(block_keys, np.uint64(0))
        return block_keys + band

    def may_link(self, distances: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return a mask that is False where a lower bound on the symmetric difference rules out a match."""
        return distances * (100 + self.percent) <= summed_sizes * (100 - self.percent)


def folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return each set's folded sketch as a row of 64-bit words, with all rows sized for the largest set."""
    n_bits = 64 * (max(map(len, sets)) * FOLDED_BITS_PER_SHINGLE // 64 + 1)
    flip_counts = (
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
        for shingles in sets
    )
    return np.array([np.packbits(counts & 1).view(np.uint64) for counts in flip_counts])


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)


def intersection_and_union_sizes(
    left: np.ndarray, right: np.ndarray
) -> tuple[int, int]:
    """Return the exact intersection and union sizes of two sets."""
    union_size = int(is_run_start(np.sort(np.concatenate([left, right]))).sum())
    return len(left) + len(right) - union_size, union_size
