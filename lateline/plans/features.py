"""Feature profiling reports for the delay archive."""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from lateline.functions.features import LINEAR_FEATURES, TREE_FEATURES, feature
from lateline.models.tree.borders import Borders
from lateline.models.tree.settings import TreeSettings
from lateline.models.tree.structure import with_single_tree_id
from lateline.operators.joins import join_lookup
from lateline.operators.moments import compute_moments
from lateline.operators.ordering import RangedRows
from lateline.plans.inputs import delayed_records
from lateline.schemas import WEATHER
from lateline.sources.workspace import create_dataframe

CORRELATED_COLUMNS = (*TREE_FEATURES, "alert", "label")
DRIFTING_COLUMNS = (*WEATHER, "label")


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and population standard deviation of the linear features and the label."""

    def profile_column(name: str) -> Column:
        value = feature(name)
        return struct(
            lit(name).alias("feature"),
            count("*").alias("n_records"),
            count_if(value == 0).alias("n_zero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            when(F.min(value) == F.max(value), 0.0)
            .otherwise(stddev_pop(value))
            .alias("std_value"),
        )

    profiles = array(*map(profile_column, (*LINEAR_FEATURES, "label"))).alias(
        "profiles"
    )
    return delayed_records(spark, data_dir).agg(profiles).select(inline("profiles"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label (null if either column is constant)."""
    moments = compute_moments(delayed_records(spark, data_dir), CORRELATED_COLUMNS)

    def compute_correlation(i: int, j: int) -> float | None:
        std_product = 0.0 if moments is None else moments.std[i] * moments.std[j]
        return (
            float(np.clip(moments.covariance[i, j] / std_product, -1, 1))
            if std_product
            else None
        )

    n_records = 0 if moments is None else int(moments.n)
    pairs = [
        {
            "feature_a": feature_a,
            "feature_b": feature_b,
            "n_records": n_records,
            "correlation": compute_correlation(i, j),
        }
        for (i, feature_a), (j, feature_b) in combinations(
            enumerate(CORRELATED_COLUMNS), 2
        )
    ]
    schema = {
        "feature_a": "string",
        "feature_b": "string",
        "n_records": "bigint",
        "correlation": "double",
    }
    return create_dataframe(spark, pairs, schema)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each month and the rest, for weather and delays.

    A month's empirical CDF only increases at its own values, so the maximum difference occurs at or just below
    one of them. It does not need to be evaluated at values that only appear in other months.
    """
    unpivoted_df = delayed_records(spark, data_dir).unpivot(
        "month_no", list(DRIFTING_COLUMNS), "feature", "value"
    )
    value_counts = RangedRows.of(
        unpivoted_df.groupBy("feature", "value", "month_no").count(),
        ["feature", "value"],
    )
    sample_sizes = (
        value_counts.rows()
        .groupBy("feature", "month_no")
        .agg(F.sum("count").alias("n_month"))
    )
    sample_sizes = sample_sizes.withColumn(
        "n_rest", F.sum("n_month").over(Window.partitionBy("feature")) - col("n_month")
    )
    cumulative_counts = (
        value_counts.running_totals(
            {"month_up_to": "count"}, by=["feature", "month_no"]
        )
        .running_totals({"all_up_to": "count"}, by=["feature"])
        .rows()
        .withColumn(
            "all_at", F.sum("count").over(Window.partitionBy("feature", "value"))
        )
    )

    def compute_cdf_diff(month_count: Column, total_count: Column) -> Column:
        return F.abs(
            month_count / col("n_month")
            - try_divide(total_count - month_count, "n_rest")
        )

    diff_at_value = compute_cdf_diff(col("month_up_to"), col("all_up_to"))
    diff_below_value = compute_cdf_diff(
        col("month_up_to") - col("count"), col("all_up_to") - col("all_at")
    )
    return (
        join_lookup(cumulative_counts, sample_sizes, ["feature", "month_no"])
        .groupBy("month_no", "feature", "n_month", "n_rest")
        .agg(F.max(greatest(diff_at_value, diff_below_value)).alias("drift"))
    )


def tree_bin_borders(
    spark: SparkSession, data_dir: str, *, bins: int = TreeSettings.max_bins
) -> DataFrame:
    """Return approximate equal-frequency bin edges per tree feature, with the exact count of the bin below each."""
    records = with_single_tree_id(delayed_records(spark, data_dir))
    borders = Borders.of_equal_bins(records, bins)
    binned_df = borders.with_bins(records).select(
        posexplode("bins").alias("index", "bin")
    )
    bin_counts = binned_df.groupBy("index", "bin").agg(count("*").alias("n_records"))
    feature_borders = borders.table(spark).select(
        posexplode("borders").alias("index", "borders")
    )
    exploded_borders = feature_borders.select(
        "index", posexplode("borders").alias("bin", "border")
    )
    return exploded_borders.join(bin_counts, ["index", "bin"], "left").select(
        get(lit(list(TREE_FEATURES)), "index").alias("feature"),
        (col("bin") + 1).alias("border_no"),
        "border",
        coalesce("n_records", lit(0)).alias("n_records"),
    )
