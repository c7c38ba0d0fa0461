"""Quality filtering with two fixed rules and gradient-boosted trees over document statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lateline.llm.arrays import map_texts
from lateline.llm.boosting import BoostingSettings, Forest, fit_forest, sigmoid
from lateline.llm.text_statistics import FEATURES, compute_text_counts, feature_matrix
from lateline.llm.training_sample import MAX_LABELS, features_by_id, sample_labels
from lateline.llm.words import Words
from lateline.schemas import to_struct_ddl

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Monotonic constraints: increasing these features must never raise the quality score, regardless of the labels.
DEFECTS = dict.fromkeys(
    (
        "symbols",
        "capitals",
        "exclamations",
        "letterless_words",
        "echoed_words",
        "repeat_words",
        "dup_lines",
    ),
    -1,
)


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    monotonic: Mapping[str, int] = DEFECTS,
    max_labels: int = MAX_LABELS,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the trees on a sample of at most ``max_labels`` rows of ``labels`` (doc_id, quality).

    ``monotonic`` maps names in `FEATURES` to a constraint on the score: 1 for non-decreasing, -1 for non-increasing.
    Labels without a matching document are ignored. Without any labels, the trees reject nothing.
    """
    if unknown := set(monotonic) - set(FEATURES):
        raise ValueError(f"there are no features named {sorted(unknown)}")
    quality = sample_labels(labels, max_labels)
    vectors = features_by_id(
        documents,
        quality,
        lambda texts: feature_matrix(compute_text_counts(texts, Words.of(texts))),
    )
    matched_ids = [doc_id for doc_id in quality if doc_id in vectors]
    features, targets = (
        np.array([values[doc_id] for doc_id in matched_ids])
        for values in (vectors, quality)
    )
    return fit_forest(
        features, targets, [monotonic.get(name, 0) for name in FEATURES], settings
    )


def apply_quality_rules(
    documents: DataFrame,
    forest: Forest,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text_col: str = "text",
) -> DataFrame:
    """Evaluate every document in one pass with no shuffle, adding these columns:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``base_failed``: there are fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeats;
    - ``kept``: the base rules pass and ``keep_chance``, the predicted probability of high quality, is at least 0.5.

    A null or empty text has all counts 0 and fails the base rules.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts, Words.of(texts))
        probabilities = sigmoid(forest.margins(feature_matrix(counts)))
        return pa.StructArray.from_arrays(
            [*(counts[name] for name in REPORTED_COUNTS), probabilities], list(fields)
        )

    fields = {**dict.fromkeys(REPORTED_COUNTS, "bigint"), "keep_chance": "double"}
    stats = map_texts(text_col, compute_metrics, to_struct_ddl(fields))
    failed = (stats["n_words"] < min_words) | (
        100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
    )
    return documents.withColumns(
        {
            **{name: stats[name] for name in REPORTED_COUNTS},
            "base_failed": failed,
            "kept": ~failed & (stats["keep_chance"] >= 0.5),
            "keep_chance": stats["keep_chance"],
        }
    )
