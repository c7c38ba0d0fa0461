import random

import numpy as np
import pytest

from lateline.llm import queries
from lateline.llm.components import find_connected_components
from lateline.llm.jaccard_join import JaccardJoin
from lateline.llm.parity_sketch import (
    SimilaritySettings,
    folded_sketches,
    hamming_distances,
)
from lateline.sources.workspace import create_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    assert_columns_preserved,
    finely_cut,
    prose,
    make_table,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def make_near_duplicate_texts():
    """Generate near-duplicate clusters around the threshold, a long chain, shared boilerplate and boundary pairs."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one two three FOUR", "É É\xa0x\x1cy\x85z"]
    for cluster_id, n_words in enumerate([9, 20, 36, 68, 70, 130, 140, 260, 2000]):
        original = prose(cluster_id, n_words).split()
        for _ in range(14):
            variant = original[: n_words - rng.randrange(n_words // 8 + 1)]
            for _ in range(rng.randrange(n_words // 40 + 2)):
                variant[rng.randrange(len(variant))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(variant))
    chain_words = prose(100, 500).split()
    boilerplate = prose(101, 60)
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 390, 10)]
    texts += [
        f"{boilerplate} {prose(200 + n_words, n_words)}" for n_words in range(1, 60)
    ]
    for seed, (shorter, longer) in enumerate(
        [(4, 5), (12, 15), (52, 65), (51, 64), (800, 1000), (799, 1000)], 300
    ):
        texts += [prose(seed, shorter + 4), prose(seed, longer + 4)]
    return rng.sample(texts, len(texts))


def expected_components(texts, shingle_size=5, percent=80):
    component_ids = brute_force.components(
        texts, brute_force.find_jaccard_pairs(texts, shingle_size, percent)
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(brute_force.make_shingles(text, shingle_size)),
            "component_id": component_ids[doc_id],
        }
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_sets_share_a_block_and_differ_in_at_most_slack_blocks(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilaritySettings(percent=percent)
    for union_size in [*range(1, 300), 5000]:
        # A narrow hash range skews values into a few blocks, which is unlikely with real hashes.
        hashes = rng.integers(
            0, 2 ** rng.choice([58, 64]).item(), union_size, np.uint64
        )
        n_different = union_size * (100 - percent) // 100
        n_left_only = rng.integers(n_different + 1)
        left = np.sort(hashes[: union_size - n_different + n_left_only])
        right = np.sort(hashes[n_left_only:])
        band = min(len(left), len(right)).bit_length()
        for probe, candidate in ((left, right), (right, left)):
            probe_blocks, candidate_blocks = (
                set(similarity.blocks(side, band, 1.25)) for side in (probe, candidate)
            )
            slack = similarity.slack_by_band(len(probe))[band]
            assert (
                probe_blocks & candidate_blocks
                and len(probe_blocks - candidate_blocks) <= slack
            )
        sketches = folded_sketches([left, right])
        assert hamming_distances(sketches[0], sketches[1:])[0] <= n_different


def test_finds_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(500, 800)),
        (5, 5),
        (900, 900),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    edges_df = create_dataframe(
        spark,
        [{"left": a, "right": b} for a, b in edges],
        {"left": "bigint", "right": "bigint"},
    )
    expected = {
        node: root
        for node, root in brute_force.components(range(1000), edges).items()
        if node != root
    }
    assert sorted(find_connected_components(edges_df).collect()) == sorted(
        expected.items()
    )


def test_components_and_pairs_match_brute_force_with_tiled_cells(spark):
    texts = dict(enumerate(make_near_duplicate_texts()))
    with finely_cut(spark):
        join = JaccardJoin(
            make_table(spark, "documents", make_documents(texts.values())),
            chunk_shingles=1500,
        )
        components = collect_rows(join.components())
        classes = dict(join.classes().collect())
        pairs = join.pairs().collect()

    assert_same_rows(components, expected_components(texts))
    assert classes == brute_force.components(
        texts, brute_force.find_jaccard_pairs(texts, percent=100)
    )
    expected = brute_force.find_jaccard_pairs(
        {doc_id: texts[doc_id] for doc_id in classes.values()}
    )
    assert len(pairs) == len(expected) and {
        (a, b): value for a, b, value in pairs
    } == pytest.approx(expected)


def test_supports_custom_shingle_size_and_threshold(spark):
    texts = dict(enumerate(make_near_duplicate_texts()))
    join = JaccardJoin(
        make_table(spark, "documents", make_documents(texts.values())),
        SimilaritySettings(2, 40),
    )
    assert_same_rows(join.components(), expected_components(texts, 2, 40))


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    long_text = prose(1, 60_000)
    short_text = prose(2, 50)
    other_text = prose(3, 50)
    rows = [
        (7, long_text + " more"),
        (8, long_text),
        (None, long_text),
        (3, short_text),
        (3, short_text),
        (3, short_text + " more"),
        (3, other_text),
    ]
    rows += [
        (None, "no id at all"),
        (None, "no id at all"),
        (4, None),
        (5, None),
        (5, None),
        (6, " "),
    ]
    documents_df = make_table(
        spark, "documents", [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )

    deduplicated = collect_rows(JaccardJoin(documents_df).survivors())

    expected = [
        (7, long_text),
        (3, short_text),
        (3, other_text),
        (None, "no id at all"),
        (4, ""),
        (5, ""),
        (6, " "),
    ]
    assert len(deduplicated) == len(expected)
    assert {
        (row["doc_id"], (row["text"] or "").removesuffix(" more"))
        for row in deduplicated
    } == set(expected)
    assert_columns_preserved(deduplicated)


def test_job_assigns_every_document_to_a_component(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir), expected_components(texts)
    )
