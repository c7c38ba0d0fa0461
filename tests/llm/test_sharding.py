import zlib

import pytest
from pyspark.sql.functions import col, length

from lateline.llm import queries
from lateline.llm.sharding import assign_shards, write_shards
from tests.brute_force import group_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    assert_columns_preserved,
    finely_cut,
    make_table,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def assert_contiguous_slots(rows):
    for group in group_rows(rows, "shard").values():
        assert sorted(row["slot"] for row in group) == list(range(len(group)))


def assert_balanced_shards(rows, n_shards):
    shard_sizes = {
        shard: sum(row["size"] for row in group)
        for shard, group in group_rows(rows, "shard").items()
    }
    mean = sum(shard_sizes.values()) / n_shards
    max_row_size = max(row["size"] for row in rows)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(n_shards), mean), abs=0.04 * mean + max_row_size
    )


def test_splits_hot_key_and_keeps_small_groups_together(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 500, id % 2000) AS topic", "1 + id div 100 AS size"
    )
    sort_key = [col("topic"), col("id")]

    sharded = collect_rows(assign_shards(df, 7, sort_key, col("size")))

    assert_balanced_shards(sharded, 7)
    assert_contiguous_slots(sharded)
    ordered_keys = [
        (row["topic"], row["id"])
        for row in sorted(sharded, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert ordered_keys == sorted(ordered_keys)
    split_topics = [
        topic
        for topic, group in group_rows(sharded, "topic").items()
        if len(group_rows(group, "shard")) > 1
    ]
    assert split_topics == [500]
    with finely_cut(spark):
        assert_same_rows(
            assign_shards(df.repartition(5), 7, sort_key, col("size")), sharded
        )


def test_assigns_shards_to_edge_case_and_duplicate_rows(spark):
    documents = make_documents([*EDGE_CASE_TEXTS, "long " * 100_000])
    documents_df = make_table(
        spark, "documents", [*documents, *documents[:5], {}, {}], "slot"
    )

    sharded = collect_rows(
        assign_shards(documents_df, 40, [col("source"), col("doc_id")], length("text"))
    )

    assert len(sharded) == len(documents) + 7 and all(
        0 <= row["shard"] < 40 for row in sharded
    )
    assert all(
        len(group_rows(duplicates, "shard")) == 1
        for duplicates in group_rows(sharded, "doc_id").values()
    )
    assert_contiguous_slots(sharded)
    assert_columns_preserved(sharded)


def test_job_shards_all_documents_and_output_round_trips(spark, sample_dir, tmp_path):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }

    result_df = queries.document_shards(spark, sample_dir)
    write_shards(result_df, f"{tmp_path}/shards")

    rows = collect_rows(spark.read.parquet(f"{tmp_path}/shards"))
    digests = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    assert digests == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert_balanced_shards(rows, queries.N_SHARDS)
    assert_contiguous_slots(rows)
    assert len(list(tmp_path.glob("shards/shard=*"))) == queries.N_SHARDS
