"""Grouped counts, means and covariances.

These are the sufficient statistics for least-squares fitting. Spark uses partial aggregation to reduce any
number of rows to about a hundred values per group. Gradient steps, closed-form solutions and error metrics
then only need arithmetic on a matrix of about 10 x 10.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from lateline.functions.features import feature
from lateline.sources.workspace import collect_at_most, create_dataframe

_SUMMARY_COLUMNS = ("n", "means", "covariances", "low", "high")
_MAX_GROUPS = 100_000


def summarise(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the ``by`` columns and the statistics needed to build `Moments`.

    Runs in a single pass for any number of groups. Spark centres each covariance on its group's running means,
    so neither a large offset nor an outlier in another group causes catastrophic cancellation.
    """
    values_df, value_columns = _as_doubles(df, columns, by)
    covariances = [
        f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement(value_columns, 2)
    ]
    return _aggregate_arrays(
        values_df, by, {**_means_and_ranges(value_columns), "covariances": covariances}
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments over all rows, or return None if the input is empty."""
    return compute_moments_by_key(
        df.withColumn("_all", lit(True)), columns, "_all"
    ).get(True)


def compute_moments_by_key(
    df: DataFrame, columns: Sequence[str], key: str
) -> dict[Any, Moments]:
    """Compute the moments per value of ``key``, a low-cardinality column such as the train/test split or week.

    The first pass computes each group's means, and the second sums the deviations and their products. Plain sums
    support whole-stage code generation, whereas the running covariances in `summarise` are too wide for it.
    """
    values_df, value_columns = _as_doubles(df, columns, [key])
    stats_rows = collect_at_most(
        _aggregate_arrays(values_df, [key], _means_and_ranges(value_columns)),
        _MAX_GROUPS,
    )
    stats_by_key = {stats[key]: stats.asDict() for stats in stats_rows}
    schema = {key: dict(values_df.dtypes)[key], "means": "array<double>"}
    means_df = broadcast(
        create_dataframe(df.sparkSession, stats_by_key.values(), schema).toDF(
            "_key", "_means"
        )
    )
    deviations_df = values_df.join(
        means_df, col(key).eqNullSafe(col("_key"))
    ).selectExpr(
        key,
        *[
            f"{name} - _means[{index}] AS {name}"
            for index, name in enumerate(value_columns)
        ],
    )
    products = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(value_columns, 2)
    ]
    sums_df = _aggregate_arrays(
        deviations_df,
        [key],
        {
            "deviations": [f"sum({name})" for name in value_columns],
            "products": products,
        },
    )
    moments_by_key = {}
    for row in collect_at_most(sums_df, _MAX_GROUPS):
        stats = stats_by_key[row[key]]
        # The mean deviation is the rounding error of the first pass, so use it as a correction.
        mean_error = np.array(row.deviations) / row.n
        covariances = (
            np.array(row.products) / row.n
            - outer_products(mean_error)[np.triu_indices(len(value_columns))]
        )
        corrected_stats = {
            "means": stats["means"] + mean_error,
            "covariances": covariances,
        }
        moments_by_key[row[key]] = Moments.from_summary(stats | corrected_stats)
    return moments_by_key


def _as_doubles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    aliases = [f"_v{index}" for index in range(len(columns))]
    return (
        df.select(
            *by,
            *[feature(column).alias(name) for column, name in zip(columns, aliases)],
        ),
        aliases,
    )


def _means_and_ranges(columns: Sequence[str]) -> dict[str, list[str]]:
    functions = {"means": "avg", "low": "min", "high": "max"}
    return {
        statistic: [f"{function}({name})" for name in columns]
        for statistic, function in functions.items()
    }


def _aggregate_arrays(
    df: DataFrame, by: Sequence[str], array_exprs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each group's row count ``n`` and one array column per list of aggregate expressions."""
    aggregates = [
        expr(f"array({', '.join(exprs)})").alias(name)
        for name, exprs in array_exprs.items()
    ]
    return df.groupBy(*by).agg(count("*").alias("n"), *aggregates).where(col("n") > 0)


def outer_products(vectors: np.ndarray) -> np.ndarray:
    """Return the outer product of each vector with itself."""
    return vectors[..., :, None] * vectors[..., None, :]


def symmetric_from_upper(upper: np.ndarray, size: int) -> np.ndarray:
    """Build symmetric matrices from their upper triangles, given in row-major order."""
    indices = np.zeros((size, size), dtype=int)
    indices[np.triu_indices(size)] = np.arange(upper.shape[-1])
    return upper[..., np.maximum(indices, indices.T)]


@dataclass(frozen=True)
class Moments:
    """Row count, means, population covariances and ranges of a set of columns.

    The arrays may have a leading group axis, in which case iterating yields the moments of each group.
    """

    n: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_summary(cls, summary: Mapping[str, Any]) -> Moments:
        """Build moments from one `summarise` row. Constant columns get an exact mean and zero variance."""
        n, means, covariances, low, high = (
            np.asarray(summary[name]) for name in _SUMMARY_COLUMNS
        )
        has_variance = low < high
        covariance = np.where(
            outer_products(has_variance),
            symmetric_from_upper(covariances, means.shape[-1]),
            0.0,
        )
        return cls(n, np.where(has_variance, means, low), covariance, low, high)

    @classmethod
    def from_frame(cls, summaries: pd.DataFrame) -> Moments:
        """Build moments for multiple groups from a pandas DataFrame of `summarise` rows."""
        return cls.from_summary(
            {name: np.array(summaries[name].tolist()) for name in _SUMMARY_COLUMNS}
        )

    def __iter__(self) -> Iterator[Moments]:
        return map(Moments, self.n, self.mean, self.covariance, self.low, self.high)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two groups. Each operand must describe a single group."""
        n = self.n + other.n
        self_weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        covariance = (
            self_weight * self.covariance
            + other_weight * other.covariance
            + self_weight * other_weight * outer_products(delta)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + other_weight * delta, covariance, low, high)

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(
            np.maximum(np.diagonal(self.covariance, axis1=-2, axis2=-1), 0.0)
        )
