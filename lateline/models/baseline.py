"""Baseline model that predicts the mean delay of similar visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
)

from lateline.operators.joins import join_lookup
from lateline.sources.workspace import materialise

# Grouping keys, from most to least specific. The final fallback is the global mean.
FALLBACK_LEVELS = {
    "route_stop_hour": ["route_no", "stop_no", "hour_no"],
    "route_hour": ["route_no", "hour_no"],
    "route": ["route_no"],
}


def predict_from_means(records: DataFrame) -> DataFrame:
    """Score held-out records using the most specific fallback level that has training data.

    Adds ``basis`` (the level used), ``n_basis`` (its training row count) and ``prediction`` (its mean label).
    The fallback is resolved once per route, stop and hour, so the records need only one join.
    """
    group_keys = FALLBACK_LEVELS["route_stop_hour"]
    training_label = when(col("is_train"), col("label"))
    stats = materialise(
        records.groupBy(*group_keys).agg(
            count(training_label).alias("n"), F.sum(training_label).alias("total")
        )
    )
    counts = [count_distinct(struct(*keys)) for keys in FALLBACK_LEVELS.values()]
    n_train, global_mean, *n_groups = stats.agg(
        F.sum("n"), try_divide(F.sum("total"), F.sum("n")), *counts
    ).first()

    def estimate(basis: str, n: Column, mean: Column) -> Column:
        fields = (
            lit(basis).alias("basis"),
            n.cast("bigint").alias("n_basis"),
            mean.cast("double").alias("prediction"),
        )
        return struct(*fields).alias(basis)

    exact_estimate = when(
        col("n") > 0, estimate("route_stop_hour", col("n"), try_divide("total", "n"))
    )
    candidates = stats.select(*group_keys, exact_estimate.alias("route_stop_hour"))
    for (basis, keys), n_rows in list(zip(FALLBACK_LEVELS.items(), n_groups))[1:]:
        means = (
            stats.filter("n > 0")
            .groupBy(*keys)
            .agg(estimate(basis, F.sum("n"), F.sum("total") / F.sum("n")))
        )
        candidates = join_lookup(candidates, means, keys, "left", table_rows=n_rows)
    best_estimate = coalesce(
        *FALLBACK_LEVELS, estimate("all", lit(n_train), lit(global_mean))
    )
    lookup = candidates.withColumn("chosen", best_estimate).select(
        *group_keys, "chosen.*"
    )
    return join_lookup(
        records.filter(~col("is_train")), lookup, group_keys, table_rows=n_groups[0]
    )
