"""Maintain a saved tree using new records: refresh its predictions, compute split gains and prune it.

Records are first aggregated to one row per leaf, so all later steps operate on node-level data.
"""

from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, get

from lateline.models.tree.scoring import score
from lateline.models.tree.structure import (
    BLOCK_HEIGHT,
    with_single_tree_id,
    is_internal_node,
    keep_splits,
    node_paths,
)
from lateline.operators.joins import join_lookup
from lateline.schemas import TREE_NODES
from lateline.sources.workspace import materialise


def node_statistics(records: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node with its ``path``, ``depth`` and statistics over the records that reach it.

    The statistics are ``n_records``, ``mean_label`` and ``own_error`` (the sum of squared errors of the node's
    prediction).
    """
    nodes = nodes.select(*TREE_NODES)
    paths = node_paths(with_single_tree_id(nodes)).drop("tree_id")
    leaf_stats = (
        score(records, nodes)
        .selectExpr(
            "leaf_id AS node_id",
            "prediction AS leaf_prediction",
            "label - prediction AS residual",
        )
        .groupBy("node_id", "leaf_prediction")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n",
                    "sum(residual) AS residuals",
                    "sum(residual * residual) AS squares",
                ],
            )
        )
    )
    path_stats = leaf_stats.join(paths, "node_id").withColumn(
        "node_id", explode("path")
    )
    # Shift the leaf residuals to each node's prediction. Summing squared labels instead would lose precision.
    totals = (
        join_lookup(
            path_stats,
            nodes.select("node_id", "prediction"),
            ["node_id"],
            table_rows=nodes.count(),
        )
        .withColumn("shift", col("leaf_prediction") - col("prediction"))
        .groupBy("node_id")
        .agg(
            expr("sum(n) AS n_records"),
            expr("sum(residuals + n * leaf_prediction) / sum(n) AS mean_label"),
            expr("sum(squares + shift * (2 * residuals + n * shift)) AS own_error"),
        )
    )
    node_stats = nodes.join(paths, "node_id", "left").join(totals, "node_id", "left")
    return materialise(node_stats.fillna(0, ["n_records", "own_error"]))


def refresh_predictions(node_stats: DataFrame) -> DataFrame:
    """Set each node's prediction to its records' mean label, if it has any records. Splits are unchanged."""
    return node_stats.withColumns(
        {
            "old_prediction": col("prediction"),
            "prediction": coalesce("mean_label", "prediction"),
        }
    )


def split_gains(node_stats: DataFrame) -> DataFrame:
    """Return each internal node's ``feature_index`` and ``gain`` (the reduction in squared error from its split)."""
    splits = node_stats.filter(is_internal_node()).select(
        "node_id", "feature_index", "left_child", "right_child"
    )
    for side in ("left", "right"):
        child_exprs = (
            f"node_id AS {side}_child",
            f"n_records AS n_{side}",
            f"mean_label AS mean_{side}",
        )
        splits = splits.join(node_stats.selectExpr(*child_exprs), f"{side}_child")
    gain = "pow(mean_left - mean_right, 2) * n_left * n_right / (n_left + n_right)"
    return splits.selectExpr(
        "node_id",
        "feature_index",
        f"if(n_left > 0 AND n_right > 0, {gain}, 0D) AS gain",
    )


def prune(node_stats: DataFrame) -> DataFrame:
    """Apply reduced-error pruning: working bottom-up, remove each split that does not lower its node's error.

    Returns the remaining nodes with ``is_leaf``, ``n_records`` and ``best_error``. Blocks within a layer are
    pruned in parallel, deepest layer first. The root of a pruned block then acts as a leaf of its parent block.
    """
    nodes = node_stats.dropna(subset="path").withColumns(
        {"is_leaf": ~is_internal_node(), "best_error": col("own_error")}
    )
    n_nodes, max_depth = nodes.agg(count("*"), F.max("depth")).fillna(0).first()
    pruned = nodes.select(
        *TREE_NODES, "path", "depth", "is_leaf", "n_records", "best_error"
    )
    for depth in reversed(range(0, max_depth, BLOCK_HEIGHT)):
        in_layer = col("depth").between(depth, depth + BLOCK_HEIGHT)
        layer = (
            pruned.filter(in_layer)
            .groupBy(get("path", depth))
            .applyInArrow(_prune_block, pruned.schema)
        )
        pruned = materialise(layer.unionByName(pruned.filter(~in_layer)))

    ancestors = pruned.selectExpr(
        "node_id", "explode(slice(path, 1, depth)) AS ancestor"
    )
    leaves = pruned.filter("is_leaf").selectExpr("node_id AS ancestor")
    reachable = pruned.join(
        join_lookup(ancestors, leaves, ["ancestor"], "left_semi", n_nodes),
        "node_id",
        "left_anti",
    )
    return keep_splits(reachable, ~col("is_leaf")).drop("path", "depth")


def _prune_block(block: pa.Table) -> pa.Table:
    nodes = sorted(block.to_pylist(), key=itemgetter("depth"))
    max_depth = nodes[0]["depth"] + BLOCK_HEIGHT
    errors = {}
    for node in reversed(nodes):
        if not node["is_leaf"] and node["depth"] < max_depth:
            subtree_error = errors[node["left_child"]] + errors[node["right_child"]]
            node.update(
                is_leaf=node["best_error"] <= subtree_error,
                best_error=min(node["best_error"], subtree_error),
            )
        errors[node["node_id"]] = node["best_error"]
    return pa.Table.from_pylist(nodes, block.schema)
