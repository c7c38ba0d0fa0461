"""A document quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's strength is linear in its text features, and the probability that one document is preferred to another is
the sigmoid of their difference in strength. Pairwise preferences do not determine an intercept, so the decision
threshold is set at a quantile of the strengths of all documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, xxhash64

from lateline.llm.arrays import map_texts, lengths_to_offsets
from lateline.llm.boosting import sigmoid
from lateline.llm.frames import join_skewed, materialize
from lateline.llm.text_statistics import FEATURES, compute_text_counts, feature_matrix
from lateline.llm.training_sample import (
    MAX_LABELS,
    features_by_id,
    sample_labels,
    clean_labels,
)
from lateline.llm.words import Words
from lateline.sources.workspace import collect_at_most, create_dataframe

WORD_BUCKETS = 128
MAX_PAIRS = 20_000
# Strengths are clipped and binned, which bounds the histogram size regardless of the number of documents.
MAX_STRENGTH = 100
STEPS_PER_UNIT = 256

# Word features are less informative than the text statistics, so they are scaled down to regularise them more.
_WORD_SCALE = 0.2
_MAX_NEWTON_STEPS = 50


def preferences_from_labels(
    labels: DataFrame, max_labels: int = MAX_LABELS, opponents: int = 2
) -> DataFrame:
    """Build (winner_id, loser_id) pairs from a sample of at most ``max_labels`` rows of ``labels`` (doc_id, quality).

    Each majority-class document is paired with ``opponents`` documents of the other class, chosen round-robin.
    """
    quality_by_id = sample_labels(labels, max_labels)
    pos, neg = (
        [doc_id for doc_id in quality_by_id if quality_by_id[doc_id] == label]
        for label in (1, 0)
    )
    indices = range(max(len(pos), len(neg)) if pos and neg else 0)
    pairs = {
        (pos[i % len(pos)], neg[(i + offset) % len(neg)])
        for i in indices
        for offset in range(opponents)
    }
    records = (
        {"winner_id": winner, "loser_id": loser} for winner, loser in sorted(pairs)
    )
    return create_dataframe(
        labels.sparkSession, records, {"winner_id": "bigint", "loser_id": "bigint"}
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2: float = 1e-5,
) -> np.ndarray:
    """Fit feature weights that minimise logistic loss on a sample of at most ``max_pairs`` preferences.

    Pairs with a null or unknown id are ignored. If no pairs remain, all weights are zero.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna()
    pairs = pairs.orderBy(xxhash64("winner_id", "loser_id")).limit(max_pairs).collect()
    vectors = features_by_id(
        documents, {doc_id for pair in pairs for doc_id in pair}, text_features
    )
    valid_pairs = [
        (winner, loser)
        for winner, loser in pairs
        if winner in vectors and loser in vectors
    ]
    if not valid_pairs:
        return np.zeros(len(FEATURES) + WORD_BUCKETS)
    return bradley_terry_weights(
        np.array([vectors[winner] - vectors[loser] for winner, loser in valid_pairs]),
        l2,
    )


def bradley_terry_weights(differences: np.ndarray, l2: float) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-w . (winner - loser)))`` plus ``l2 / 2 * |w|^2`` with Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(_MAX_NEWTON_STEPS):
        p_misrank = sigmoid(-differences @ weights)
        gradient = l2 * weights - differences.T @ p_misrank / n_pairs
        hessian = (
            l2 * np.eye(n_features)
            + (differences.T * (p_misrank * (1 - p_misrank))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def text_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's statistics and hashed word frequencies."""
    words = Words.of(pc.ascii_lower(texts))
    counts = compute_text_counts(texts, words)
    flat_indices = words.rows * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).astype(
        np.int64
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(len(texts), WORD_BUCKETS)
    frequencies = bucket_counts / np.maximum(counts["n_words"], 1)[:, None]
    return np.hstack(
        [np.sqrt(feature_matrix(counts)), _WORD_SCALE * np.sqrt(frequencies)]
    )


def strength_score(text_col: Column | str, weights: np.ndarray) -> Column:
    """Return the Bradley-Terry strength of a text, clipped to plus or minus `MAX_STRENGTH`."""

    def compute_strengths(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.clip(
                (text_features(texts) * weights).sum(axis=1),
                -MAX_STRENGTH,
                MAX_STRENGTH,
            )
        )

    return map_texts(text_col, compute_strengths, "double")


class StrengthQuantiles:
    """A histogram of document strengths, used to choose the decision threshold."""

    def __init__(self, documents: DataFrame, weights: np.ndarray):
        strength_bin = floor(strength_score("text", weights) * STEPS_PER_UNIT).alias(
            "step"
        )
        self._documents = materialize(documents.select("doc_id", strength_bin))
        counts = self._sums_by_step(self._documents, lit(1))
        self._steps = sorted(counts)
        # Candidate threshold i rejects the first i non-empty bins.
        self._shares = lengths_to_offsets([counts[step] for step in self._steps]) / max(
            sum(counts.values()), 1
        )

    def threshold(self, reject_share: float) -> float:
        """Return the threshold that rejects as close to ``reject_share`` of the documents as ties allow."""
        if not self._steps:
            return 0.0
        edges = [
            self._steps[0] - STEPS_PER_UNIT,
            *self._steps,
            self._steps[-1] + STEPS_PER_UNIT,
        ]
        nearest = int(np.abs(self._shares - reject_share).argmin())
        return (edges[nearest] + 1 + edges[nearest + 1]) / 2 / STEPS_PER_UNIT

    def best_share(self, labels: DataFrame) -> float:
        """Return the rejection rate that minimises classification errors on all ``labels``, or 0 without labels.

        Ties are broken by the widest gap between document strengths.
        """
        labelled = join_skewed(self._documents, clean_labels(labels), "doc_id")
        net_positives = self._sums_by_step(labelled, 2 * col("quality") - 1)
        extra_errors = lengths_to_offsets(
            [net_positives.get(step, 0) for step in self._steps]
        )
        gaps = np.diff([-np.inf, *self._steps, np.inf])
        return float(
            self._shares[np.where(extra_errors == extra_errors.min(), gaps, 0).argmax()]
        )

    @staticmethod
    def _sums_by_step(df: DataFrame, value: Column) -> Mapping[int, int]:
        return dict(
            collect_at_most(
                df.groupBy("step").agg(F.sum(value)),
                2 * MAX_STRENGTH * STEPS_PER_UNIT + 1,
            )
        )


@dataclass(frozen=True)
class Classifier:
    """Feature weights and the minimum strength for a document to be classified as high quality."""

    weights: np.ndarray
    threshold: float


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labels: int = MAX_LABELS,
) -> Classifier:
    """Fit a classifier on ``documents`` (doc_id, text) and their ``labels`` (doc_id, quality).

    The threshold rejects the lowest-scoring ``reject_share`` of all documents, which defaults to the rate that best
    matches the labels. Without labels, every document is classified as high quality.
    """
    weights = fit_ranker(documents, preferences_from_labels(labels, max_labels))
    quantiles = StrengthQuantiles(documents, weights)
    share = quantiles.best_share(labels) if reject_share is None else reject_share
    return Classifier(weights, quantiles.threshold(share))


def score_quality(
    documents: DataFrame, classifier: Classifier, text_col: str = "text"
) -> DataFrame:
    """Add a quality ``score`` and a ``predicted`` label, which is 1 when the score is at least 0.5.

    The score is the probability of being preferred to a document at the threshold. It depends only on the text, so
    identical texts get identical scores. A null or empty text has no defects and scores like short, ordinary prose.
    """
    score = 1 / (
        1 + exp(classifier.threshold - strength_score(text_col, classifier.weights))
    )
    return documents.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )
