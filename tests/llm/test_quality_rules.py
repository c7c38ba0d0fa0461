import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lateline.llm import queries
from lateline.llm.boosting import fit_forest
from lateline.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from lateline.llm.text_statistics import compute_text_counts
from lateline.llm.words import Words
from tests.llm.brute_force import is_held_out, text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    assert_columns_preserved,
    junk,
    make_labelled_corpus,
    prose,
    make_table,
)
from tests.support import get_executed_plan, collect_rows, read_table_rows


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("ab \n", max_size=80) | st.text("aA#é \t\r\n\x1c\xa0"),
        min_size=1,
        max_size=6,
    )
)
def test_text_counts_match_brute_force(texts):
    counts = compute_text_counts(pa.array(texts), Words.of(pa.array(texts)))
    for name in REPORTED_COUNTS:
        assert counts[name].tolist() == [text_counts(text)[name] for text in texts]


@pytest.fixture(scope="module")
def wavy():
    """Return features and labels with a non-monotonic trend: upward in feature 0 and downward in feature 1."""
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + 0.3 * np.sin(15 * features).sum(axis=1)
    return features, (signal + rng.normal(0, 0.1, 3000) > 0).astype(int)


def compute_margin_deltas(forest, features, feature_index):
    """Sweep one feature from 0 to 1 for the first 100 rows and return the margin change at each step."""
    sweeps = np.repeat(features[:100, None], 50, axis=1)
    sweeps[:, :, feature_index] = np.linspace(0, 1, 50)
    return np.diff(forest.margins(sweeps.reshape(-1, 3)).reshape(100, 50))


def test_monotonic_constraints_hold_on_non_monotonic_labels(wavy):
    unconstrained = fit_forest(*wavy, [0, 0, 0])
    constrained = fit_forest(*wavy, [1, -1, 0])
    features, labels = wavy
    assert (
        compute_margin_deltas(unconstrained, features, 0).min() < -0.1
        and compute_margin_deltas(unconstrained, features, 1).max() > 0.1
    )
    assert (
        compute_margin_deltas(constrained, features, 0).min()
        >= 0
        >= compute_margin_deltas(constrained, features, 1).max()
    )
    assert (
        compute_margin_deltas(constrained, features, 2).min()
        < 0
        < compute_margin_deltas(constrained, features, 2).max()
    )
    assert ((unconstrained.margins(features) > 0) == labels).mean() > 0.88
    assert ((constrained.margins(features) > 0) == labels).mean() > 0.75


def test_vectorised_scoring_matches_recursive_tree_traversal(wavy):
    forest = fit_forest(*wavy, [1, -1, 0])

    def traverse(node_id, row):
        feature, threshold, left, right, value = forest.nodes[node_id]
        return (
            value
            if left == node_id
            else traverse(left if row[feature] <= threshold else right, row)
        )

    expected = [
        forest.base_margin + sum(traverse(root, row) for root in forest.roots)
        for row in wavy[0][:50]
    ]
    assert forest.margins(wavy[0][:50]) == pytest.approx(expected)


def test_rejects_unseen_low_quality_texts_and_keeps_clean_texts(spark):
    train_docs, labels = make_labelled_corpus()
    labels += [
        {"doc_id": None, "quality": 0},
        {"doc_id": 1, "quality": None},
        {"doc_id": -5, "quality": 0},
        labels[0],
    ]
    forest = fit_quality_rules(
        make_table(spark, "documents", train_docs * 2),
        make_table(spark, "labels", labels),
    )
    clean_texts = [
        prose(seed, n_words)
        for seed, n_words in enumerate([10, 40, 900, 100_000], 1000)
    ]
    low_quality_texts = [junk(seed, 70) for seed in range(1000, 1004)]
    documents_df = make_table(
        spark,
        "documents",
        make_documents([*clean_texts, *low_quality_texts, *EDGE_CASE_TEXTS]),
        "kept",
        "n_words",
    )

    result_df = apply_quality_rules(documents_df, forest)

    verdicts = collect_rows(result_df)
    plan = get_executed_plan(result_df)
    assert [row["kept"] for row in verdicts[:11]] == [True] * 4 + [False] * 7
    assert all(text_counts(row["text"]).items() <= row.items() for row in verdicts)
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)
    assert_columns_preserved(verdicts)
    assert "Exchange" not in plan and plan.count("by_slice(") == 1


def test_applies_only_base_rules_without_labels(spark):
    documents_df = make_table(
        spark, "documents", make_documents([junk(0, 50), "too short"])
    )
    forest = fit_quality_rules(documents_df, make_table(spark, "labels", []))
    assert [
        row.kept for row in apply_quality_rules(documents_df, forest).collect()
    ] == [True, False]


def test_job_verdicts_match_held_out_labels(spark, sample_dir):
    verdicts = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, sample_dir))
    }

    for document in read_table_rows(sample_dir, "documents"):
        assert (
            text_counts(document["text"]).items()
            <= verdicts[document["doc_id"]].items()
        )
    pairs = [
        (verdicts[row["doc_id"]], row)
        for row in read_table_rows(sample_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    assert (
        np.mean(
            [
                row["kept"] == label["quality"]
                for row, label in pairs
                if not row["base_failed"]
            ]
        )
        > 0.97
    )
