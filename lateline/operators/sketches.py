"""Sketches that are built at full parallelism and merged in two stages.

Every partition sends one sketch per group to the merging task. To keep a skewed group in a large table from
overloading that task, sketches are first merged per *bundle* of partitions, and the partial results are then merged.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    floor,
    pandas_udf,
    percentile_approx,
    spark_partition_id,
    struct,
)

from lateline.functions.numbers import array_literal

BUNDLE_PARTITIONS = 1024


def with_merge_key(rows: DataFrame) -> DataFrame:
    """Add ``bundle``, the extra grouping key for the first merge stage."""
    return rows.withColumn("bundle", floor(spark_partition_id() / BUNDLE_PARTITIONS))


def quantile_grids(
    rows: DataFrame, by: str, values: Sequence[Column], steps: int
) -> DataFrame:
    """Return ``n_rows`` and ``grids`` per group: approximate quantiles of each of ``values`` at 0, 1/steps, ..., 1.

    Each quantile is an observed value with a rank error of at most ``2 * n_rows / steps``.
    """
    probabilities = np.arange(steps + 1) / steps

    def merge_grids(row_counts: np.ndarray, grids: Sequence[np.ndarray]) -> np.ndarray:
        if len(grids) == 1:
            return grids[0]
        return np.quantile(
            np.concatenate(grids),
            probabilities,
            weights=np.repeat(row_counts, steps + 1),
            method="inverted_cdf",
        )

    @pandas_udf("array<array<double>>")
    def merge_grids_udf(row_counts: pd.Series, partial_grids: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [merge_grids(n, grids) for grids in zip(*group)]
                for n, group in zip(row_counts, partial_grids)
            ]
        )

    grids = [
        percentile_approx(
            value, array_literal(probabilities.tolist(), "array<double>"), steps
        )
        for value in values
    ]
    summary = struct(count("*").alias("n"), array(*grids).alias("grids"))
    partial_df = (
        with_merge_key(rows).groupBy(by, "bundle").agg(summary.alias("summary"))
    )
    grouped_df = partial_df.groupBy(by).agg(
        F.sum("summary.n").alias("n_rows"), collect_list("summary").alias("summaries")
    )
    return grouped_df.select(
        by, "n_rows", merge_grids_udf("summaries.n", "summaries.grids").alias("grids")
    )
