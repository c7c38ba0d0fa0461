"""Word tokenisation, counting and hashing. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from lateline.llm.arrays import mix64


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 if the text is null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in order. Each has a source row and a ``vocabulary`` index."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        row_indices = pc.list_parent_indices(tokens).filter(is_word)
        return cls(
            row_indices.to_numpy(),
            words.indices.to_numpy(),
            words.dictionary,
            len(texts),
        )

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.rows[selection], minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` unsigned 64-bit values."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes = mix64(hashes + values[offset : offset + n_windows])
    return hashes
