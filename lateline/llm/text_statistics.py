"""Per-text counts and the derived ratios used as features by the quality models."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lateline.llm.arrays import is_run_start, utf8_bytes
from lateline.llm.words import Words, window_hashes

Counts = dict[str, np.ndarray]

REPEAT_WINDOW = 5
SHORT_WORD = 3
# ASCII character classes to count.
_CHARACTERS = {
    "n_spaces": " \t\n\v\f\r",
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!",
    "n_stops": ".,;:?",
}
# Each ratio is (numerator, denominator, prior), where the prior is its typical value in prose. Pseudocounts smooth
# the ratios towards their priors, so that very short texts do not produce extreme values.
_PADDING = {"word_chars": 50, "n_words": 10, "n_lines": 1}
_SHARES = {
    "symbols": ("n_symbols", "word_chars", 0.0),
    "capitals": ("n_capitals", "word_chars", 0.03),
    "digits": ("n_digits", "word_chars", 0.0),
    "exclamations": ("n_exclamations", "word_chars", 0.0),
    "stops": ("n_stops", "word_chars", 0.03),
    "short_words": ("n_short_words", "n_words", 0.4),
    "letterless_words": ("n_letterless_words", "n_words", 0.0),
    "distinct_words": ("n_distinct_words", "n_words", 0.7),
    "echoed_words": ("n_echoed_words", "n_words", 0.0),
    "repeat_words": ("n_repeat_words", "n_words", 0.0),
    "dup_lines": ("n_dup_lines", "n_lines", 0.0),
}
FEATURES = (*_SHARES, "length", "word_length")


def compute_text_counts(texts: pa.Array, words: Words) -> Counts:
    """Compute character, word and line counts for each text."""
    return {**_character_counts(texts), **_word_counts(words), **_line_counts(texts)}


def feature_matrix(counts: Counts) -> np.ndarray:
    """Build a matrix with one row per text and one column per name in `FEATURES`, with values roughly in [0, 1]."""
    ratios = [
        (counts[numerator] + prior * _PADDING[denominator])
        / (counts[denominator] + _PADDING[denominator])
        for numerator, denominator, prior in _SHARES.values()
    ]
    word_length = (counts["word_chars"] + _PADDING["word_chars"]) / (
        counts["n_words"] + _PADDING["n_words"]
    )
    return np.column_stack(
        [*ratios, np.log1p(counts["n_words"]) / 10, np.log1p(word_length) / 4]
    )


def _character_counts(texts: pa.Array) -> Counts:
    data, offsets = utf8_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    counts = {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTERS.items()
    }
    return {
        **counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - counts["n_spaces"],
    }


def _word_counts(words: Words) -> Counts:
    keys = _composite_keys(words.rows, words.codes)
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= SHORT_WORD
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return {
        "n_words": words.count(),
        "n_short_words": words.count((is_short & has_letter)[words.codes]),
        "n_letterless_words": words.count(~has_letter[words.codes]),
        "n_distinct_words": _count_distinct(keys, words.n_texts),
        "n_echoed_words": words.count(~is_run_start(keys)),
        "n_repeat_words": words.count(_in_repeated_window(keys)),
    }


def _line_counts(texts: pa.Array) -> Counts:
    """Count total and duplicate lines per text, ignoring blank lines."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(rows, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct(_composite_keys(rows, codes), len(texts)),
    }


def _composite_keys(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Pack each row index and dictionary code into a 64-bit key. Keys match only for equal items in the same text."""
    return ((rows << 32) | codes).astype(np.uint64)


def _count_distinct(keys: np.ndarray, n_texts: int) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return np.bincount(
        (sorted_keys[is_run_start(sorted_keys)] >> 32).astype(np.int64),
        minlength=n_texts,
    )


def _in_repeated_window(keys: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within its text. N-grams spanning two texts never match."""
    hashes = window_hashes(keys, REPEAT_WINDOW)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~is_run_start(hashes[order]))
    repeat_starts = order[np.concatenate([duplicate_indices, duplicate_indices - 1])]
    covered = np.zeros(len(keys), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return covered
