"""Bin borders for the tree features, computed from quantile sketches over all rows."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pandas_udf, transform

from lateline.functions.features import TREE_FEATURES, feature
from lateline.operators.sketches import quantile_grids
from lateline.sources.workspace import collect_at_most, create_dataframe

# Maximum number of trees trained at once. Their borders are broadcast, which takes 14 MB at 32 bins.
MAX_TREES = 5_000

# Quantile grid size for selecting split candidates. It is fine enough to capture rare values.
_GRID = 1024


def _compute_quantiles(df: DataFrame) -> DataFrame:
    grids = quantile_grids(
        df, "tree_id", [feature(name) for name in TREE_FEATURES], _GRID
    )
    return grids.withColumnRenamed("grids", "borders")


def pick_thresholds(quantiles: np.ndarray, n_bins: int) -> np.ndarray:
    """Return up to ``n_bins - 1`` distinct thresholds, each the midpoint of two adjacent values.

    Bins have approximately equal frequency. The weight of a frequent value, such as zero rainfall, is capped at
    two bins. This allows a threshold on either side of it and leaves the remaining bins for the other values.
    """
    values, weights = np.unique(quantiles, return_counts=True)
    n_gaps = len(values) - 1
    gap_indices = np.arange(min(n_gaps, n_bins - 1))
    if n_gaps >= n_bins:
        for _ in range(n_bins):
            weights = np.minimum(weights, 2 * weights.sum() / n_bins)
        centres = np.cumsum(weights) - weights / 2
        targets = (
            np.searchsorted(centres, (gap_indices + 1) * weights.sum() / n_bins) - 1
        )
        # Resolve collisions by shifting thresholds to the next unused gap.
        gap_indices = gap_indices + np.clip(
            np.maximum.accumulate(targets - gap_indices), 0, n_gaps - len(gap_indices)
        )
    return values[gap_indices] / 2 + values[gap_indices + 1] / 2


@dataclass(frozen=True)
class Borders:
    """Bin borders per ``tree_id`` and feature, in ascending order.

    ``values`` is indexed by tree, feature and border, and is padded with infinity.
    """

    tree_ids: np.ndarray
    n_rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of_equal_bins(cls, df: DataFrame, n_bins: int) -> "Borders":
        """Compute equal-frequency bin borders. Frequent values produce duplicate borders."""
        grid_indices = lit([round(i * _GRID / n_bins) for i in range(1, n_bins)])
        borders = transform(
            "borders", lambda grid: transform(grid_indices, lambda index: grid[index])
        )
        return cls._fetch(_compute_quantiles(df).withColumn("borders", borders), n_bins)

    @classmethod
    def of_split_candidates(cls, df: DataFrame, n_bins: int) -> "Borders":
        """Compute the candidate split thresholds for each tree."""

        @pandas_udf("array<array<double>>")
        def compute_thresholds(tree_grids: pd.Series) -> pd.Series:
            return tree_grids.map(
                lambda grids: [
                    pick_thresholds(quantiles, n_bins) for quantiles in grids
                ]
            )

        return cls._fetch(
            _compute_quantiles(df).withColumn("borders", compute_thresholds("borders")),
            n_bins,
        )

    @classmethod
    def _fetch(cls, borders_df: DataFrame, n_bins: int) -> "Borders":
        trees = sorted(collect_at_most(borders_df, MAX_TREES))
        values = np.full((len(trees), len(TREE_FEATURES), n_bins - 1), np.inf)
        for padded_borders, tree in zip(values, trees):
            for feature_idx, borders in enumerate(tree.borders):
                padded_borders[feature_idx, : len(borders)] = borders
        tree_ids, n_rows = (
            np.array([tree[name] for tree in trees], dtype=np.int64)
            for name in ("tree_id", "n_rows")
        )
        return cls(tree_ids, n_rows, values)

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add ``bins``, holding each feature's bin index: the number of borders below the row's value."""
        broadcast_borders = df.sparkSession.sparkContext.broadcast(
            (self.tree_ids, self.values)
        )

        @arrow_udf("array<tinyint>")
        def assign_bins(tree_id: pa.Array, *features: pa.Array) -> pa.Array:
            tree_ids, values = broadcast_borders.value
            tree_indices = np.searchsorted(tree_ids, tree_id.to_numpy())
            columns = [column.to_numpy(zero_copy_only=False) for column in features]
            bins = np.empty((len(tree_indices), len(columns)), dtype=np.int8)
            for tree_idx, row_indices in (
                pd.Series(tree_indices).groupby(tree_indices).indices.items()
            ):
                for feature_idx, column in enumerate(columns):
                    bins[row_indices, feature_idx] = np.searchsorted(
                        values[tree_idx, feature_idx], column[row_indices]
                    )
            return pa.FixedSizeListArray.from_arrays(bins.ravel(), len(columns)).cast(
                pa.list_(pa.int8())
            )

        return df.withColumn(
            "bins", assign_bins("tree_id", *map(feature, TREE_FEATURES))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``n_rows`` and ``borders`` with one row per tree (at most `MAX_TREES`)."""
        schema = {
            "tree_id": "bigint",
            "n_rows": "bigint",
            "borders": "array<array<double>>",
        }
        trees = zip(self.tree_ids.tolist(), self.n_rows.tolist(), self.values.tolist())
        return create_dataframe(
            spark, [dict(zip(schema, tree)) for tree in trees], schema
        )
