"""Distributed training of one or more regression trees of arbitrary size.

At five rows per leaf, a tree has about a third as many nodes as training rows, so it is kept in a DataFrame
throughout. Following PLANET (Panda et al., VLDB 2009), large nodes are split level by level using histograms
aggregated by Spark. Once a node's row count is small enough, its subtree is built in a single task.
Both strategies choose the same splits.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    get,
    greatest,
    spark_partition_id,
    when,
)

from lateline.models.tree.borders import MAX_TREES, Borders
from lateline.models.tree.settings import (
    FITTED_NODES,
    ROOT,
    MEAN_TOLERANCE,
    TreeSettings,
)
from lateline.models.tree.structure import NODE_KEY, with_single_tree_id
from lateline.models.tree.subtree import BINNED_NODES, grow_subtree
from lateline.operators.joins import join_lookup
from lateline.schemas import to_ddl
from lateline.sources.workspace import materialise

# The single-task node size limit is the number of rows per core, clamped to these bounds. Below the minimum, building
# the subtree locally is faster than another distributed split. The maximum keeps task memory near 200 MB.
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 1_000_000

_LEVELS_PER_CHECKPOINT = 4
_PARTITIONS_PER_TASK = 8
_HISTOGRAM_SCHEMA = {
    **dict.fromkeys([*NODE_KEY, "feature_index", "bin", "n"], "bigint"),
    "total": "double",
}


def grow_trees(
    records: DataFrame,
    settings: TreeSettings = TreeSettings(),
    by: str | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Fit a tree to ``records``, or one tree per value of the column ``by``, and return the `FITTED_NODES` rows.

    ``task_rows`` overrides the maximum row count for building a node's subtree in a single task.
    """
    spark = records.sparkSession
    df = (
        records.withColumn("tree_id", col(by).cast("bigint"))
        if by
        else with_single_tree_id(records)
    )
    borders = Borders.of_split_candidates(df, settings.max_bins)
    trees = borders.table(spark)
    n_rows = int(borders.n_rows.sum())
    n_cores = spark.sparkContext.defaultParallelism
    task_rows = task_rows or min(max(n_rows // n_cores, MIN_TASK_ROWS), MAX_TASK_ROWS)

    top_levels = []
    pending_df = borders.with_bins(df).selectExpr(
        "tree_id", f"{ROOT}L AS node_id", "bins", "label"
    )
    if (borders.n_rows > task_rows).any():
        with_counts = join_lookup(
            materialise(pending_df),
            trees.drop("borders"),
            ["tree_id"],
            table_rows=MAX_TREES,
        )
        top_levels, pending_df = _split_large_nodes(with_counts, settings, task_rows)

    def build_subtree(node_rows: pa.Table) -> pa.Table:
        return grow_subtree(node_rows, settings)

    # The rows are small but expensive to process. Over-partition so that large nodes rarely share a partition.
    repartitioned = pending_df.repartition(
        _PARTITIONS_PER_TASK * (n_rows // task_rows + 1), *NODE_KEY
    )
    subtrees = repartitioned.groupBy(*NODE_KEY).applyInArrow(
        build_subtree, to_ddl(BINNED_NODES)
    )
    return _with_thresholds(reduce(DataFrame.unionByName, top_levels, subtrees), trees)


def _split_large_nodes(
    df: DataFrame, settings: TreeSettings, task_rows: int
) -> tuple[list[DataFrame], DataFrame]:
    """Split nodes with more than ``task_rows`` rows. Return those nodes by level and the remaining subtrees' rows.

    Each row includes its node key and that node's ``n_rows``.
    """
    is_large = col("n_rows") > task_rows
    levels, small_node_dfs = [], []
    for depth in range(settings.max_depth + 1):
        level = materialise(
            _best_splits(
                df.where(is_large), settings, may_split=depth < settings.max_depth
            )
        )
        larger_child_rows = greatest("n_left", col("n_rows") - col("n_left"))
        n_nodes, max_child_rows = (
            level.agg(count("*"), F.max(larger_child_rows)).fillna(0).first()
        )
        levels.append(level.select(*BINNED_NODES))
        df = _move_to_children(df, level, n_nodes, is_large)
        if max_child_rows <= task_rows:
            break
        if (depth + 1) % _LEVELS_PER_CHECKPOINT == 0:
            # Repartition by node, salted into task-sized chunks, to limit the number of histograms per task.
            salt = spark_partition_id() % ceil(col("n_rows") / task_rows)
            df = materialise(
                df.withColumn("_piece", salt)
                .repartition(*NODE_KEY, "_piece")
                .drop("_piece")
            )
            small_node_dfs.append(df.where(~is_large))
            df = df.where(is_large)
    return levels, reduce(DataFrame.unionByName, small_node_dfs, df)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch into a row count and label sum per non-empty (node, feature, bin)."""
    for batch in batches:
        by_node = batch.select(NODE_KEY).to_pandas().groupby(NODE_KEY)
        group_ids, node_keys = by_node.ngroup().to_numpy(), by_node.size().index
        bins = batch["bins"].flatten().to_numpy().reshape(len(batch), -1)
        shape = (len(node_keys), bins.shape[1], int(bins.max()) + 1)
        flat_idx = np.ravel_multi_index(
            (group_ids[:, None], np.arange(shape[1]), bins), shape
        ).ravel()
        counts = np.bincount(flat_idx)
        totals = np.bincount(flat_idx, np.repeat(batch["label"].to_numpy(), shape[1]))
        nonzero = np.flatnonzero(counts)
        node_idx, *feature_bin_cols = np.unravel_index(nonzero, shape)
        key_cols = [
            node_keys.get_level_values(name).to_numpy()[node_idx] for name in NODE_KEY
        ]
        yield pa.record_batch(
            [*key_cols, *feature_bin_cols, counts[nonzero], totals[nonzero]],
            list(_HISTOGRAM_SCHEMA),
        )


def _best_splits(df: DataFrame, settings: TreeSettings, may_split: bool) -> DataFrame:
    """Find each node's best split. Return `BINNED_NODES` rows plus ``n_left``, the left child's row count."""
    partial_histograms = df.select(*NODE_KEY, "bins", "label").mapInArrow(
        _histograms, to_ddl(_HISTOGRAM_SCHEMA)
    )
    histogram = partial_histograms.groupBy(*NODE_KEY, "feature_index", "bin").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    feature_window = "PARTITION BY tree_id, node_id, feature_index"
    candidates = (
        histogram.repartition(*NODE_KEY)
        .selectExpr(
            "*",
            f"sum(n) OVER ({feature_window}) AS n_rows",
            f"sum(total) OVER ({feature_window}) AS sum_all",
            f"sum(n) OVER ({feature_window} ORDER BY bin) AS n_left",
            f"sum(total) OVER ({feature_window} ORDER BY bin) AS sum_left",
        )
        .selectExpr("*", "n_rows - n_left AS n_right", "sum_left / n_left AS mean_left")
        .selectExpr(
            "*", "abs(mean_left - try_divide(sum_all - sum_left, n_right)) AS gap"
        )
    )
    is_valid = f"{may_split} AND least(n_left, n_right) >= {settings.min_rows} AND gap > {MEAN_TOLERANCE}D * abs(mean_left)"
    # Within a node, the first field is proportional to the change in squared error, so min() picks the best split.
    split = "struct(-gap * gap * n_left * n_right, int(feature_index) AS feature_index, int(bin) AS split_bin, n_left)"
    best = candidates.groupBy(*NODE_KEY, "n_rows").agg(
        expr("max(sum_all / n_rows) AS prediction"),
        expr(f"min({split}) FILTER (WHERE {is_valid}) AS best"),
    )
    return best.selectExpr(
        *NODE_KEY,
        "n_rows",
        "prediction",
        "best.feature_index",
        "best.split_bin",
        "best.n_left",
    )


def _move_to_children(
    df: DataFrame, level: DataFrame, n_nodes: int, is_large: Column
) -> DataFrame:
    """Reassign rows in split nodes to their child nodes, keep rows in small nodes, and drop rows in final leaves."""
    joined = join_lookup(
        df, level.drop("n_rows", "prediction"), NODE_KEY, "left", table_rows=n_nodes
    )
    with_direction = joined.where(col("split_bin").isNotNull() | ~is_large).selectExpr(
        "*", "bins[feature_index] > split_bin AS goes_right"
    )
    return with_direction.selectExpr(
        "tree_id",
        "coalesce(2 * node_id + int(goes_right), node_id) AS node_id",
        "coalesce(if(goes_right, n_rows - n_left, n_left), n_rows) AS n_rows",
        "bins",
        "label",
    )


def _with_thresholds(nodes: DataFrame, trees: DataFrame) -> DataFrame:
    joined = join_lookup(nodes, trees.drop("n_rows"), ["tree_id"], table_rows=MAX_TREES)
    left_child = when(col("feature_index").isNotNull(), 2 * col("node_id"))
    threshold = get(get("borders", "feature_index"), "split_bin")
    fitted_nodes = joined.withColumns(
        {
            "left_child": left_child,
            "right_child": left_child + 1,
            "threshold": threshold,
        }
    )
    return fitted_nodes.select(*FITTED_NODES)
