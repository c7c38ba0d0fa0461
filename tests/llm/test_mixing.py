from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col

from lateline.llm import queries
from lateline.llm.mixing import (
    mix_sources,
    pivotal_step,
    explode_copies,
    assign_cyclic_weights,
)
from lateline.llm.words import word_count
from lateline.sources.workspace import create_dataframe
from tests.brute_force import group_rows
from tests.llm.brute_force import compute_source_targets, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    assert_columns_preserved,
    finely_cut,
    make_table,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def make_weights_df(spark, weights):
    records = [
        {"source": source, "weight": weight} for source, weight in weights.items()
    ]
    return create_dataframe(spark, records, {"source": "string", "weight": "double"})


def assert_meets_targets(rows, weights):
    rows_by_source = group_rows(rows, "source")
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in compute_source_targets(sizes, weights).items():
        group, expected_copies = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in group
        )
        assert all(
            abs(row["copies"] - expected_copies) < 1
            and row["taken"] == row["copies"] * row["size"]
            for row in group
        )
        assert (
            abs(sum(row["taken"] for row in group) - target)
            <= max(row["size"] for row in group) / 2 + 1e-6
        )


@pytest.mark.parametrize("chances", [(0.2, 0.3), (0.9, 0.6), (0.5, 0.5)])
@pytest.mark.parametrize("sizes", [(1, 1), (3, 50), (50, 3)])
def test_pivotal_step_rounds_one_probability_and_preserves_weighted_sum_and_means(
    chances, sizes
):
    draws = (np.arange(10_000) + 0.5) / 10_000
    outcomes = np.array(
        [
            pivotal_step(chances[0], sizes[0], chances[1], sizes[1], uniform)
            for uniform in draws
        ]
    )
    assert (
        (outcomes % 1 == 0).any(axis=1).all()
        and outcomes.min() >= 0
        and outcomes.max() <= 1
    )
    assert outcomes @ sizes == pytest.approx(np.dot(chances, sizes))
    assert outcomes.mean(axis=0) == pytest.approx(chances, abs=1e-3)


def test_deep_sampling_tree_meets_targets_without_size_bias(spark):
    source_expr = "CASE WHEN id < 30 THEN 'tiny' WHEN id < 700 THEN 'small' WHEN id % 3 > 0 THEN 'hot' END AS source"
    documents_df = spark.range(6000).selectExpr(
        "id AS doc_id", source_expr, "if(id % 2 = 0, 10, 300) AS size"
    )
    weights = {"tiny": 5, "small": 4, "hot": 2, None: 1}

    def run_mix(df):
        return collect_rows(
            mix_sources(df, make_weights_df(spark, weights), col("size"), fan_in=16)
        )

    rows = run_mix(documents_df)

    assert_meets_targets(rows, weights)
    assert {row["copies"] for row in rows if row["source"] in ("tiny", "small")} == {3}
    for group in group_rows(rows, "source", "size").values():
        expected_copies = group[0]["target"] / group[0]["source_size"]
        assert np.mean([row["copies"] for row in group]) == pytest.approx(
            expected_copies, abs=0.05
        )
    with finely_cut(spark):
        assert_same_rows(run_mix(documents_df.repartition(5)), rows)


def test_handles_edge_case_rows_and_unweighted_or_empty_sources(spark):
    documents = make_documents([*EDGE_CASE_TEXTS, "long " * 100_000])
    documents += [
        *documents[4:8],
        {"source": "blank"},
        {"source": "unwanted", "text": "a b"},
        {"text": "no id"},
    ]
    weights = {"web": 1, "books": 2, None: 1, "blank": 9}
    documents_df = make_table(spark, "documents", documents, "size", "copies")

    mixed_df = mix_sources(
        documents_df,
        make_weights_df(spark, {**weights, "absent": 9}),
        word_count("text"),
    )

    rows = collect_rows(mixed_df)
    assert len(rows) == len(documents) and all(
        row["size"] == len(split_words(row["text"])) for row in rows
    )
    assert_meets_targets(rows, {**weights, "unwanted": 0})
    assert_columns_preserved(rows)
    assert explode_copies(mixed_df).count() == sum(row["copies"] for row in rows)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "s10", "s2", "Ｚ", "🚌", None]
    with finely_cut(spark):
        weights_df = assign_cyclic_weights(
            make_table(spark, "documents", [{"source": name} for name in names * 2]),
            (5, 2, 1),
        )
        assert dict(weights_df.collect()) == dict(zip(names, [5, 2, 1] * 3))


def test_job_mixes_all_documents(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents")
    rows = collect_rows(queries.source_mix(spark, sample_dir))
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        (row["doc_id"], len(split_words(row["text"]))) for row in documents
    )
    assert_meets_targets(
        rows, dict(zip(sorted(group_rows(documents, "source")), cycle([5, 2, 1])))
    )
