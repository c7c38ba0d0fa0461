import numpy as np
import pytest

from lateline.llm import queries
from lateline.llm.boosting import sigmoid
from lateline.llm.quality_ranker import (
    bradley_terry_weights,
    fit_classifier,
    preferences_from_labels,
    score_quality,
)
from tests.llm.brute_force import is_held_out
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    assert_columns_preserved,
    junk,
    make_labelled_corpus,
    prose,
    make_table,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    fitted_weights = bradley_terry_weights(
        np.where(first_wins[:, None], differences, -differences), l2=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_preference_pairs_scale_linearly_and_prefer_positive_label(spark):
    pairs = preferences_from_labels(
        make_table(spark, "labels", make_labelled_corpus()[1]), opponents=3
    ).collect()
    assert len(pairs) == 3 * 240 and all(
        winner % 5 and not loser % 5 for winner, loser in pairs
    )
    assert len({doc_id for pair in pairs for doc_id in pair}) == 300


def test_scores_unseen_and_edge_case_texts(spark):
    train_docs, labels = make_labelled_corpus()
    labels += [
        {"doc_id": None, "quality": 0},
        {"doc_id": 1, "quality": None},
        {"doc_id": -5, "quality": 0},
        labels[0],
    ]
    classifier = fit_classifier(
        make_table(spark, "documents", [*train_docs, {}, {}]),
        make_table(spark, "labels", labels),
    )
    clean_texts = [
        prose(seed, n_words) for seed, n_words in enumerate([3, 40, 900, 100_000], 1000)
    ]
    texts = [
        *clean_texts,
        *(junk(seed, 70) for seed in range(1000, 1004)),
        *EDGE_CASE_TEXTS,
    ]

    scored = collect_rows(
        score_quality(
            make_table(spark, "documents", make_documents(texts), "score"), classifier
        )
    )

    assert [row["predicted"] for row in scored[:8]] == [1] * 4 + [0] * 4
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    assert len({(row["text"] or "", row["score"]) for row in scored}) == len(
        {text or "" for text in texts}
    )
    assert_columns_preserved(scored)


def test_threshold_is_score_quantile_over_all_documents(spark):
    train_docs, labels = make_labelled_corpus()
    documents_df = make_table(spark, "documents", train_docs)
    classifier = fit_classifier(
        documents_df, make_table(spark, "labels", labels[:100]), reject_share=0.4
    )
    assert score_quality(documents_df, classifier).filter(
        "predicted = 0"
    ).count() == pytest.approx(120, abs=2)


@pytest.mark.parametrize(("quality", "predicted"), [(None, 1), (1, 1), (0, 0)])
def test_prediction_is_constant_with_no_labels_or_single_class(
    spark, quality, predicted
):
    documents_df = make_table(
        spark, "documents", make_documents([prose(1, 50), junk(0, 50)])
    )
    classifier = fit_classifier(
        documents_df, make_table(spark, "labels", [{"doc_id": 0, "quality": quality}])
    )
    assert [
        row.predicted for row in score_quality(documents_df, classifier).collect()
    ] == [predicted] * 2


def test_job_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    documents = read_table_rows(sample_dir, "documents")
    labels = read_table_rows(sample_dir, "labels")

    scored = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, sample_dir))
    }

    assert len(scored) == len(documents) and all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in scored.items()
    )
    for quality in (0, 1):
        held_out = [
            scored[row["doc_id"]]
            for row in labels
            if row["quality"] == quality and is_held_out(row["doc_id"])
        ]
        assert np.mean([row["predicted"] == quality for row in held_out]) > 0.9
    flipped_labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in labels
    ]
    docs_without_metadata = [
        {**row, "lang": None, "source": None} for row in documents[::-1]
    ]
    rescored_df = queries.quality_scores(
        spark,
        write_corpus(tmp_path, documents=docs_without_metadata, labels=flipped_labels),
    )
    assert_same_rows(rescored_df, scored.values())
