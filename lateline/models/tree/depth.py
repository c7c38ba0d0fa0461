"""Tree truncation and per-depth evaluation. Given the same rows and borders, truncating is equivalent to refitting."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from lateline.models.tree.structure import keep_splits


def truncate_to_depth(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Truncate a fitted tree to ``max_depth``, converting the nodes at that depth to leaves."""
    return keep_splits(
        nodes.filter(col("node_id") < 2 ** (max_depth + 1)),
        col("node_id") < 2**max_depth,
    )


def errors_by_depth(scored: DataFrame, depths: Sequence[int]) -> list[dict[str, Any]]:
    """Return the leaf count and train/test MSE of the tree truncated to each depth, in ascending depth order.

    ``scored`` contains both the tree's training records and the held-out records, distinguished by ``is_train``.
    """
    sum_exprs = {}
    for subset, in_subset in (("train", col("is_train")), ("test", ~col("is_train"))):
        y = when(in_subset, col("label")).otherwise(0.0)
        sum_exprs |= {
            f"n_{subset}": in_subset.cast("bigint"),
            f"{subset}_sum": y,
            f"{subset}_squares": y * y,
        }
    leaves = scored.dropna(subset="leaf_id").groupBy("leaf_id", "n_splits")
    leaves = leaves.agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])

    # Ancestor IDs are binary prefixes of a node's ID.
    truncated_leaves = (
        leaves.withColumn("max_depth", explode(lit(list(depths))))
        .groupBy(
            "max_depth",
            F.expr("shiftright(leaf_id, greatest(n_splits - max_depth, 0))"),
        )
        .agg(*[F.sum(name).alias(name) for name in sum_exprs])
        .withColumn("mean", col("train_sum") / col("n_train"))
    )

    def mse(subset: str) -> Column:
        squared_error = f"greatest({subset}_squares - mean * (2 * {subset}_sum - n_{subset} * mean), 0D)"
        return F.expr(
            f"try_divide(sum({squared_error}), sum(n_{subset})) AS {subset}_mse"
        )

    depth_metrics = truncated_leaves.groupBy("max_depth").agg(
        count("*").alias("n_leaves"),
        *[F.sum(name).alias(name) for name in ("n_train", "n_test")],
        mse("train"),
        mse("test"),
    )
    # Depths with the same leaf count give the same tree. Reuse one set of metrics for them so that
    # floating-point summation order cannot make their results differ.
    metrics_by_leaf_count: dict[int, dict[str, Any]] = {}
    return [
        {
            **metrics_by_leaf_count.setdefault(row.n_leaves, row.asDict()),
            "max_depth": row.max_depth,
        }
        for row in sorted(depth_metrics.collect())
    ]
