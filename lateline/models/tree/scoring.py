"""Score records against the decision trees in a node table. A record goes left when feature <= threshold."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from lateline.functions.features import TREE_FEATURES
from lateline.models.tree.structure import (
    BLOCK_HEIGHT,
    MAX_DEPTH,
    NODE_KEY,
    with_single_tree_id,
    is_internal_node,
    keep_splits,
    with_paths,
)
from lateline.operators.joins import join_lookup
from lateline.schemas import TREE_NODES, to_ddl, to_struct_ddl
from lateline.sources.workspace import materialise

# Every Python worker holds its own copy of a broadcast. At up to 25 bytes per node, that is at most 50 MB.
BROADCAST_NODES = 2_000_000

_LEAF = {"leaf_id": "bigint", "n_splits": "int", "prediction": "double"}
_RECORDS_PER_TASK = 1_000_000
_RECORDS_PER_WALK = 10_000
_NO_BLOCK = -1


def score(
    records: DataFrame,
    nodes: DataFrame,
    by: str | None = None,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Add each record's ``leaf_id``, the number of splits traversed (``n_splits``) and the leaf's ``prediction``.

    If ``by`` is set, each record is scored by the tree whose ``tree_id`` equals that column. All three columns
    are null for records with no matching tree.
    """
    rows = (
        records.withColumn("tree_id", col(by).cast("bigint"))
        if by
        else with_single_tree_id(records)
    )
    nodes = keep_splits(
        nodes if by else with_single_tree_id(nodes), is_internal_node()
    ).select("tree_id", *TREE_NODES)
    if nodes.count() <= broadcast_nodes:
        scored = _score_broadcast(rows, nodes)
    else:
        scored = _score_in_layers(rows, nodes, broadcast_nodes)
    return scored.select(*records.columns, "_leaf.*")


@dataclass(frozen=True)
class _Forest:
    """A node table stored as arrays, downcast to the smallest dtypes that fit.

    ``children`` holds array indices, and leaves have feature index -1. ``numbers`` holds the threshold for
    internal nodes and the prediction for leaves.
    """

    tree_ids: pd.Index
    roots: np.ndarray
    children: np.ndarray
    node_ids: np.ndarray
    features: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Forest":
        nodes = pd.DataFrame(
            {name: table[name].fill_null(-1) for name in table.column_names}
        ).sort_values(NODE_KEY)
        node_index = pd.MultiIndex.from_frame(nodes[NODE_KEY])
        child_keys = [
            pd.MultiIndex.from_frame(nodes[["tree_id", side]])
            for side in ("left_child", "right_child")
        ]
        children = np.column_stack(
            [node_index.get_indexer(keys) for keys in child_keys]
        )
        if (children[nodes["feature_index"] >= 0] < 0).any():
            raise ValueError("the node table names a child that it does not hold")
        tree_ids, roots = np.unique(nodes["tree_id"], return_index=True)
        downcast = [
            pd.to_numeric(nodes[name], downcast="integer").to_numpy()
            for name in ("node_id", "feature_index")
        ]
        node_values = np.where(
            nodes["feature_index"] >= 0, nodes["threshold"], nodes["prediction"]
        )
        return cls(
            pd.Index(tree_ids), roots, children.astype(np.int32), *downcast, node_values
        )

    def walk(self, tree_ids: pa.Array, features: Sequence[pa.Array]) -> pa.StructArray:
        """Return each record's leaf using a vectorised, level-by-level traversal."""
        feature_matrix = np.stack(
            [np.asarray(column, dtype=float) for column in features]
        )
        tree_idx = self.tree_ids.get_indexer(np.asarray(tree_ids))
        record_idx = np.flatnonzero(tree_idx >= 0)
        node_idx = self.roots[tree_idx[record_idx]]
        n_splits = np.zeros(len(node_idx), dtype=np.int32)
        active = np.arange(len(node_idx))
        for _ in range(MAX_DEPTH):
            active = active[self.features[node_idx[active]] >= 0]
            if not len(active):
                break
            active_nodes = node_idx[active]
            goes_left = (
                feature_matrix[self.features[active_nodes], record_idx[active]]
                <= self.numbers[active_nodes]
            )
            node_idx[active] = self.children[active_nodes, 1 - goes_left]
            n_splits[active] += 1
        else:
            raise ValueError("the node table is not a tree")
        leaf_ids = self.node_ids[node_idx].astype(np.int64)
        leaves = pa.StructArray.from_arrays(
            [leaf_ids, n_splits, self.numbers[node_idx]], list(_LEAF)
        )
        return leaves.take(pa.array(np.cumsum(tree_idx >= 0) - 1, mask=tree_idx < 0))


def _score_broadcast(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``_leaf`` without a shuffle. The caller must check that the node table is small enough to broadcast."""
    broadcast_forest = rows.sparkSession.sparkContext.broadcast(
        vars(_Forest.of(nodes.toArrow()))
    )

    @arrow_udf(to_struct_ddl(_LEAF))
    def predict_leaf(tree_ids: pa.Array, *features: pa.Array) -> pa.Array:
        return _Forest(**broadcast_forest.value).walk(tree_ids, features)

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for a filter on its result, in a second
    # worker with its own copy of the broadcast.
    return rows.withColumn(
        "_leaf", predict_leaf.asNondeterministic()("tree_id", *TREE_FEATURES)
    )


def _score_shuffled(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``_leaf`` with one shuffle, for any number of trees of bounded size.

    Each tree's records are salted into buckets based on their count, and the tree is replicated to every bucket.
    """
    rows = materialise(rows.withColumn("_position", monotonically_increasing_id()))
    salt_counts = materialise(
        rows.groupBy("tree_id").agg(
            ceil(count("*") / _RECORDS_PER_TASK).alias("_pieces")
        )
    )
    n_trees = salt_counts.count()
    salted = join_lookup(rows, salt_counts, ["tree_id"], table_rows=n_trees)
    salted = salted.withColumn("_piece", pmod(xxhash64("_position"), "_pieces")).drop(
        "_position", "_pieces"
    )
    replicated = join_lookup(nodes, salt_counts, ["tree_id"], table_rows=n_trees)
    replicated = replicated.selectExpr(
        *nodes.columns, "explode(sequence(0L, _pieces - 1)) AS _piece"
    )

    def score_group(records: pa.Table, tree: pa.Table) -> pa.Table:
        forest = _Forest.of(tree)
        chunks = [
            records.slice(start, _RECORDS_PER_WALK)
            for start in range(0, len(records) or 1, _RECORDS_PER_WALK)
        ]
        leaves = [
            forest.walk(chunk["tree_id"], [chunk[name] for name in TREE_FEATURES])
            for chunk in chunks
        ]
        return records.append_column("_leaf", pa.concat_arrays(leaves))

    cogrouped = salted.groupBy("tree_id", "_piece").cogroup(
        replicated.groupBy("tree_id", "_piece")
    )
    return cogrouped.applyInArrow(
        score_group, to_ddl({**dict(salted.dtypes), "_leaf": to_struct_ddl(_LEAF)})
    ).drop("_piece")


def _score_in_layers(
    rows: DataFrame, nodes: DataFrame, broadcast_nodes: int
) -> DataFrame:
    """Add ``_leaf`` for trees of any size by scoring one layer of blocks at a time.

    Each block is scored as an independent subtree. A tree of depth 30 has two layers, and the first is broadcast.
    """
    nodes_with_paths = with_paths(nodes).withColumnRenamed("tree_id", "_tree")
    max_depth = nodes_with_paths.agg(F.max("depth")).first()[0]
    initial_leaf = struct("node_id", lit(0), "prediction").cast(to_struct_ddl(_LEAF))
    roots = nodes_with_paths.where("depth = 0").select(
        "_tree", initial_leaf.alias("_leaf")
    )
    rows = join_lookup(
        rows.withColumnRenamed("tree_id", "_tree"), roots, ["_tree"], "left"
    )

    for depth in range(0, max_depth, BLOCK_HEIGHT):
        block_roots = nodes_with_paths.where(col("depth") == depth).selectExpr(
            "_tree", "node_id AS _top"
        )
        block_ids = materialise(
            block_roots.withColumn("tree_id", monotonically_increasing_id())
        )
        n_blocks = block_ids.count()
        layer = nodes_with_paths.where(
            col("depth").between(depth, depth + BLOCK_HEIGHT)
        ).withColumn("_top", get("path", depth))
        blocks = join_lookup(layer, block_ids, ["_tree", "_top"], table_rows=n_blocks)
        blocks = keep_splits(blocks, col("depth") < depth + BLOCK_HEIGHT).select(
            "tree_id", *TREE_NODES
        )

        inputs = rows.withColumnRenamed("_leaf", "_above").withColumn(
            "_top", col("_above.leaf_id")
        )
        inputs = join_lookup(
            inputs, block_ids, ["_tree", "_top"], "left", n_blocks
        ).fillna(_NO_BLOCK, "tree_id")
        score_fn = (
            _score_broadcast if layer.count() <= broadcast_nodes else _score_shuffled
        )
        updated_leaf = col("_leaf").withField("n_splits", col("_leaf.n_splits") + depth)
        rows = (
            score_fn(inputs, blocks)
            .withColumn("_leaf", coalesce(updated_leaf, "_above"))
            .select(*rows.columns)
        )
    return rows
