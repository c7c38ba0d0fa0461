"""Test the general-purpose operators, including code paths that only run on large inputs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lag, sort_array, struct

from lateline.operators import joins
from lateline.operators.moments import compute_moments_by_key, compute_moments
from lateline.operators.ordering import (
    RangedRows,
    fold_in_order,
    consecutive_pairs,
    with_quantile_groups,
)
from lateline.sources.workspace import collect_at_most, create_dataframe
from tests.support import assert_same_rows, get_executed_plan, session_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing, which would merge these small inputs into a single partition."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 7, pmod(hash(id), 40)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_salted_join_above_broadcast_threshold(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    lookup_df = spark.range(30).selectExpr("int(id) AS key", "id * 2 AS twice")
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how)
    assert re.search(r"SortMergeJoin.*_salt", get_executed_plan(joined_df))
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_only_hot_keys_are_salted(skewed):
    assert joins.find_hot_keys(skewed, ["key"]).collect() == [(7, 3)]


@pytest.mark.parametrize("n_versions", [0, 1, 8, 100])
def test_as_of_join_selects_latest_effective_version(spark, monkeypatch, n_versions):
    monkeypatch.setattr(joins, "TIME_RANGES", 8)
    times = random.Random(2).sample(range(-200, 200), n_versions)
    versions_df = create_dataframe(
        spark,
        [{"since": ts, "value": -ts} for ts in times],
        {"since": "bigint", "value": "int"},
    )

    joined_df = joins.Timeline(versions_df, "since").in_force(
        spark.range(-250, 250), "id"
    )

    latest = {
        ts: max((since for since in times if since <= ts), default=None)
        for ts in range(-250, 250)
    }
    assert_same_rows(
        joined_df,
        [
            {"id": ts, "since": since, "value": since and -since}
            for ts, since in latest.items()
        ],
    )


@pytest.mark.parametrize("by", [[], ["half"]])
def test_running_totals_match_window_sum(skewed, by):
    df = skewed.withColumn("half", col("id") % 2)
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy(*by).orderBy(desc("key")))
    )
    assert_same_rows(
        RangedRows.of(df, [desc("key")]).running_totals({"total": "id"}, by).rows(),
        expected_df,
    )


@pytest.mark.parametrize("n_rows", [1, 7, 2999])
def test_quantile_groups_match_global_sort(skewed, n_rows):
    df = skewed.filter(col("id") < n_rows)
    expected_df = df.selectExpr(
        "*",
        f"int(10 * (row_number() OVER (ORDER BY key, id) - 1) div {n_rows}) + 1 AS decile",
    )
    assert_same_rows(with_quantile_groups(df, "key", "id", 10, "decile"), expected_df)


@pytest.mark.parametrize("period", ["id", "id div 100", "id div 5000"])
def test_consecutive_pairs_are_independent_of_period(skewed, period):
    pairs_df = consecutive_pairs(
        skewed, ["key"], expr(period), struct("id")
    ).selectExpr("key", "earlier.id AS a", "later.id")
    expected_df = skewed.withColumn(
        "a", lag("id").over(Window.partitionBy("key").orderBy("id"))
    ).dropna()
    assert_same_rows(pairs_df, expected_df)


def test_fold_processes_each_group_in_ordered_batches(spark, skewed):
    def summarise_group(key, frames):
        batches = [frame["id"].tolist() for frame in frames]
        yield {"ids": sum(batches, []), "largest_piece": max(map(len, batches))}

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        folded_df = fold_in_order(
            skewed,
            ["key"],
            "id",
            summarise_group,
            {"ids": "array<bigint>", "largest_piece": "int"},
        )
        assert folded_df.agg(F.max("largest_piece")).first()[0] == 50
        expected_df = skewed.groupBy("key").agg(
            sort_array(collect_list("id")).alias("ids")
        )
        assert_same_rows(folded_df.drop("largest_piece"), expected_df)


def test_moments_are_mergeable_and_numerically_stable_with_large_offset(spark):
    df = spark.range(1000).selectExpr(
        "id < 300 AS early", "1e12 + id % 7 AS a", "id / 4 AS b", "0.1D AS c"
    )
    expected = np.cov([np.arange(1000) % 7, np.arange(1000) / 4], bias=True)

    by_key = compute_moments_by_key(df, ["a", "b", "c"], "early")

    for moments in (compute_moments(df, ["a", "b", "c"]), by_key[True] + by_key[False]):
        assert np.diag(moments.covariance)[:2] == pytest.approx(np.diag(expected))
        assert (moments.n, moments.mean[2], moments.std[2]) == (1000, 0.1, 0)


def test_moments_are_centred_per_group_including_null_key(spark):
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 2) AS part", "id % 3 * 1e12 + id % 7 AS a"
    )

    by_key = compute_moments_by_key(df, ["a"], "part")

    expected = {
        key: np.var(np.arange(start, 900, 3) % 7)
        for start, key in enumerate([0, 1, None])
    }
    assert {
        key: moments.covariance[0, 0] for key, moments in by_key.items()
    } == pytest.approx(expected, rel=1e-12)
    assert compute_moments(df.filter("a < 0"), ["a"]) is None


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5)) == 5
    with pytest.raises(ValueError, match="at most 4"):
        collect_at_most(spark.range(5), 4)
