import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from lateline.llm.arrays import mix64
from lateline.llm.winnowing import (
    BASE,
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
    find_matches,
)
from lateline.sources.workspace import create_dataframe
from tests.llm.brute_force import winnowed_positions
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, make_table
from tests.support import collect_rows


def compute_ngram_hashes(text, ngram_size):
    """Hash each n-gram independently, as a reference for the rolling hash."""
    ngrams = [
        text[start : start + ngram_size]
        for start in range(max(len(text) - ngram_size + 1, bool(text)))
    ]
    sums = [
        sum((ord(char) + 1) * pow(BASE, i, 2**64) for i, char in enumerate(ngram))
        % 2**64
        for ngram in ngrams
    ]
    return mix64(np.array(sums, np.uint64))


def make_fingerprint_pairs_df(spark, pairs):
    df = create_dataframe(
        spark, [{"a": a, "b": b} for a, b in pairs], {"a": "string", "b": "string"}
    )
    return df.withColumns({"left": fingerprint("a"), "right": fingerprint("b")})


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (2, 4), (5, 7), (25, 56)])
def test_selects_rightmost_minimum_hash_in_each_window(spark, gram, window):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 60,
        prose(1, 200),
        *(prose(2, 30)[:length] for length in (24, 25, 26, 79, 80, 81)),
    ]
    documents_df = make_table(spark, "documents", make_documents(texts))
    for row in collect_rows(
        documents_df.withColumn("kept", fingerprint("text", gram, window))
    ):
        hashes = compute_ngram_hashes(row["text"] or "", gram)
        positions = winnowed_positions((hashes >> 32).tolist(), window)
        assert row["kept"] == {
            "positions": positions,
            "hashes": hashes[positions].view(np.int64).tolist(),
        }


def test_locates_every_shared_passage_of_80_code_points(spark):
    passages = ["🚌" + prose(seed, 30)[:79] for seed in range(200)]
    pairs = [
        ("x" * i + passage + "é" * 90, prose(-i - 999, i) + passage)
        for i, passage in enumerate(passages)
    ]
    pairs.append((prose(1000, 150_000) + passages[0], passages[0] + prose(1001, 100)))
    df = make_fingerprint_pairs_df(spark, pairs)

    for row in collect_rows(
        df.select("a", "b", find_matches(df.left, df.right).alias("found"))
    ):
        assert row["found"]
        assert all(
            row["a"][match["left"] :][:25] == row["b"][match["right"] :][:25]
            for match in row["found"]
        )


def test_long_text_matches_shifted_copy_at_every_fingerprint_position(spark):
    text = prose(1, 600_000)
    df = make_fingerprint_pairs_df(
        spark, [(text, "shift" + text + text), (None, ""), (text[:500], "")]
    )
    null_fingerprint = when(F.length("a") < 0, df.left)

    rows = collect_rows(
        df.select("left", find_matches(df.left, df.right).alias("found"))
    )

    matched_row, *unmatched_rows = sorted(rows, key=lambda row: -len(row["found"]))
    assert matched_row["found"] == [
        {"left": pos, "right": pos + 5} for pos in matched_row["left"]["positions"]
    ]
    assert [row["found"] for row in unmatched_rows] == [[], []]
    assert [
        matches
        for (matches,) in df.select(find_matches(null_fingerprint, df.right)).collect()
    ] == [[]] * 3


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (prose(seed, 1000) for seed in range(3))
    df = make_fingerprint_pairs_df(
        spark,
        [
            (first, first),
            (first + second, first + third),
            (first, second),
            (None, ""),
            ("", "a"),
        ],
    )
    left, right = df.left, df.right
    rows = df.select(
        jaccard_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    ).collect()
    assert [row[0] for row in rows] == [1, pytest.approx(1 / 3, abs=0.05), 0, 1, 0]
    assert [row[1] for row in rows] == [True, False, False, True, False]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        make_table(spark, "documents", []).select(fingerprint("text")).collect() == []
    )
