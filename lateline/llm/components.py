"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
)

from lateline.llm.frames import join_skewed, materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in ``pairs_df`` (left, right) to its ``root``, the smallest node in its component.

    Roots themselves are omitted. The edge count never increases, and a long chain converges in a logarithmic number
    of iterations. Neighbourhoods are only aggregated and joined, so there is no limit on node degree.
    """
    edges_df = pairs_df.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges_df = materialize(edges_df.filter("high != low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = join_skewed(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = join_skewed(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.select(
        expr("if(low = lowest, high, low)").alias("high"), col("lowest").alias("low")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), count("*").alias("degree")
    )
    return nodes_df.filter("has_lower = 1 AND degree > 1").count() == 0
