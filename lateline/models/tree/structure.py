"""Helpers for working with the structure of the trees in a node table.

A tree's root is the node with the smallest ``node_id``. A node with a null in any split column is a leaf.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    size,
    when,
)

from lateline.operators.joins import join_lookup
from lateline.sources.workspace import materialise, create_dataframe

SPLIT_COLUMNS = ("left_child", "right_child", "feature_index", "threshold")
NODE_KEY = ["tree_id", "node_id"]

# No valid tree is this deep, so a longer path indicates a cycle.
MAX_DEPTH = 64
# Large trees are processed in blocks: subtrees of this height, each with fewer than 2**17 nodes.
BLOCK_HEIGHT = 16
# Paths are computed on the driver for tables up to this size, and with joins for larger ones.
IN_MEMORY_NODES = 100_000


def is_internal_node() -> Column:
    """Return a condition that is true when all split columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in SPLIT_COLUMNS))


def keep_splits(nodes: DataFrame, condition: Column) -> DataFrame:
    """Convert nodes that don't meet ``condition`` to leaves by setting their split columns to null."""
    return nodes.withColumns(
        {name: when(condition, col(name)) for name in SPLIT_COLUMNS}
    )


def with_single_tree_id(rows: DataFrame) -> DataFrame:
    """Assign a constant ``tree_id`` to all nodes or records."""
    return rows.withColumn("tree_id", lit(0).cast("bigint"))


def with_paths(nodes: DataFrame) -> DataFrame:
    """Materialise the reachable nodes and add their ``path`` and ``depth`` (see `node_paths`).

    Fitted trees use heap numbering, so ancestor ids are binary prefixes of the node id and no join is needed.
    """
    if not _is_heap_numbered(nodes):
        return materialise(nodes.join(node_paths(nodes), NODE_KEY))
    with_depth = materialise(nodes).withColumn("depth", length(F.bin("node_id")) - 1)
    return with_depth.withColumn(
        "path", expr("transform(sequence(depth, 0), up -> shiftright(node_id, up))")
    )


def _is_heap_numbered(nodes: DataFrame) -> bool:
    """Return True if every root is 1, the children of n are 2n and 2n + 1, and there are no other nodes."""
    has_heap_children = expr(
        "left_child <=> try_multiply(node_id, 2) AND right_child <=> try_add(left_child, 1)"
    )
    is_heap = bool_and(~is_internal_node() | has_heap_children) & (
        count("*") == 2 * count_if(is_internal_node()) + 1
    )
    return (
        nodes.groupBy("tree_id")
        .agg((is_heap & (F.min("node_id") == 1)).alias("fits"))
        .filter("NOT fits")
        .isEmpty()
    )


def node_paths(nodes: DataFrame, in_memory_nodes: int = IN_MEMORY_NODES) -> DataFrame:
    """Return the ``depth`` and ``path`` (ids from the root to the node) of every reachable node."""
    children = when(is_internal_node(), array("left_child", "right_child")).alias(
        "children"
    )
    adjacency = nodes.select(*NODE_KEY, children)
    n_nodes = adjacency.count()
    paths = (
        _paths_in_memory(adjacency)
        if n_nodes <= in_memory_nodes
        else _paths_by_doubling(adjacency, n_nodes)
    )
    return paths.withColumn("depth", size("path") - 1)


def _paths_in_memory(adjacency: DataFrame) -> DataFrame:
    children_by_node = {
        (tree_id, node_id): children or ()
        for tree_id, node_id, children in adjacency.collect()
    }
    roots = dict(sorted(children_by_node, reverse=True))
    paths = [(tree_id, [root]) for tree_id, root in roots.items()]
    for tree_id, path in paths:
        if len(paths) > len(children_by_node):
            raise ValueError("the node table is not a tree")
        paths.extend(
            (tree_id, [*path, child]) for child in children_by_node[tree_id, path[-1]]
        )
    records = (
        {"tree_id": tree_id, "node_id": path[-1], "path": path}
        for tree_id, path in paths
    )
    return create_dataframe(
        adjacency.sparkSession,
        records,
        {**dict.fromkeys(NODE_KEY, "bigint"), "path": "array<bigint>"},
    )


def _paths_by_doubling(adjacency: DataFrame, n_nodes: int) -> DataFrame:
    """Compute paths by pointer doubling: start from parent-child edges and repeatedly prepend the first node's path."""
    edges = adjacency.selectExpr(
        "tree_id", "node_id AS parent", "explode(children) AS node_id"
    )
    paths = edges.selectExpr(*NODE_KEY, "array(parent, node_id) AS path")
    for _ in range((MAX_DEPTH - 1).bit_length()):
        prefixes = paths.selectExpr(
            "tree_id", "node_id AS top", "slice(path, 1, size(path) - 1) AS above"
        )
        joined = join_lookup(
            paths.selectExpr("*", "path[0] AS top"),
            prefixes,
            ["tree_id", "top"],
            "left",
            n_nodes,
        )
        paths = materialise(
            joined.selectExpr(*NODE_KEY, "coalesce(concat(above, path), path) AS path")
        )
    roots = adjacency.groupBy("tree_id").agg(F.min("node_id").alias("top"))
    reachable = join_lookup(
        paths.selectExpr("*", "path[0] AS top"), roots, ["tree_id", "top"], "left_semi"
    ).drop("top")
    return reachable.unionByName(
        roots.selectExpr("tree_id", "top AS node_id", "array(top) AS path")
    )
