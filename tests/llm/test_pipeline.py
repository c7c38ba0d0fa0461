from collections import Counter

import pytest

import corpus_pipeline
from lateline.llm import queries
from lateline.llm.frames import materialize
from tests.brute_force import group_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    assert_columns_preserved,
    make_labelled_corpus,
    prose,
    make_table,
    write_corpus,
)
from tests.support import collect_rows

CLEAN_DOC_IDS = {doc_id for doc_id in range(300) if doc_id % 5} | {303}
COPIES, TOO_SHORT = {300, 301}, {302}
RESULT_COLUMNS = ("score", "predicted", "kept", "size", "copies", "n_tokens")


@pytest.fixture(scope="module")
def documents():
    """Return the labelled corpus plus an exact duplicate, a near duplicate, a very short text and a very long text."""
    rows = make_labelled_corpus()[0]
    return rows + make_documents(
        [rows[1]["text"], rows[89]["text"] + " fin.", prose(7, 6), prose(999, 5000)],
        300,
    )


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, documents):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=make_labelled_corpus()[1],
    )


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def word_counts_by_source(rows):
    source_groups = group_rows(rows, "source").items()
    return {
        source: [len(brute_force.split_words(row["text"])) for row in group]
        for source, group in source_groups
    }


def test_each_stage_consumes_previous_stage_output(spark, documents, corpus_dir):
    df = make_table(spark, "documents", documents, *RESULT_COLUMNS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == make_table(spark, "documents", [], *RESULT_COLUMNS).dtypes
        df = materialize(stage(spark, df, corpus_dir))
        stage_outputs.append(collect_rows(df))
    score_filtered, rule_filtered, deduplicated, mixed, encoded = stage_outputs

    assert count_doc_ids(score_filtered) == Counter(CLEAN_DOC_IDS | COPIES | TOO_SHORT)
    assert count_doc_ids(rule_filtered) == Counter(CLEAN_DOC_IDS | COPIES)
    assert count_doc_ids(deduplicated) == Counter(CLEAN_DOC_IDS)
    counts_before = word_counts_by_source(deduplicated)
    counts_after = word_counts_by_source(mixed)
    sizes = {source: sum(counts) for source, counts in counts_before.items()}
    for source, target in brute_force.compute_source_targets(
        sizes, {"books": 5, "web": 2, None: 1}
    ).items():
        assert sum(counts_after[source]) == pytest.approx(
            target, abs=max(counts_before[source]) / 2
        )
    assert_columns_preserved(mixed)
    assert all(row[name] == name for row in mixed for name in RESULT_COLUMNS)
    assert (
        count_doc_ids(encoded)
        == count_doc_ids(mixed)
        == count_doc_ids(collect_rows(corpus_pipeline.run(spark, corpus_dir)))
    )
    assert all(
        row["n_tokens"] and row["parity"] and row["round_trip"] for row in encoded
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_nulls_and_duplicate_rows(spark, corpus_dir, name, stage):
    clean_doc = {"doc_id": 99, "text": prose(99, 60)}
    df = make_table(
        spark,
        "documents",
        [*make_documents(EDGE_CASE_TEXTS[:4]), {}, clean_doc, clean_doc],
    )

    doc_id_counts = count_doc_ids(collect_rows(stage(spark, df, corpus_dir)))

    assert doc_id_counts[99] == {"near_duplicates": 1}.get(name, 2)
    assert doc_id_counts[None] == {"quality_rules": 0}.get(name, 1)


@pytest.mark.parametrize(
    "job",
    [
        queries.url_verdicts,
        queries.document_shards,
        queries.training_order,
        queries.chat_perspectives,
        queries.piece_ids,
        queries.quality_verdicts,
        queries.source_mix,
        queries.near_duplicate_groups,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
