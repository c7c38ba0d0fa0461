"""Scoring, evaluation and maintenance jobs for the saved linear models and the saved tree."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lateline.functions.features import LINEAR_FEATURES, TREE_FEATURES
from lateline.functions.metrics import (
    exact_match_error,
    mean_absolute_error,
    mean_squared_error,
)
from lateline.models.linear import (
    ModelHistory,
    get_latest_model,
    linear_prediction,
    with_errors,
)
from lateline.models.tree import upkeep
from lateline.models.tree.scoring import score
from lateline.operators.moments import compute_moments
from lateline.operators.ordering import RangedRows, with_quantile_groups
from lateline.plans.inputs import delayed_records
from lateline.schemas import TREE_NODES
from lateline.sources.tables import VersionedTable, read_table
from lateline.sources.workspace import (
    materialise,
    resolve_output_folder,
    create_dataframe,
)

_LEADERBOARD_SCHEMA = {
    "model_batch_id": "bigint",
    "n_records": "bigint",
    "mse": "double",
    "mean_prediction": "double",
    "place": "int",
}


def score_saved_linear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each archived record with the linear model active at its arrival time, and write the predictions."""
    models = ModelHistory(read_table(spark, data_dir, "linear_models"))
    scored = models.score(read_table(spark, data_dir, "delay_records"))
    predictions = scored.select("record_id", "label", "model_batch_id", "prediction")
    return VersionedTable(resolve_output_folder(spark, output)).replace(predictions)


def score_saved_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each archived record with the saved tree, and write its leaf ID and prediction."""
    scored = score(
        read_table(spark, data_dir, "delay_records"),
        read_table(spark, data_dir, "tree_nodes"),
    )
    predictions = scored.select(
        "record_id", "label", "leaf_id", "n_splits", "prediction"
    )
    return VersionedTable(resolve_output_folder(spark, output)).replace(predictions)


def linear_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved linear models by MSE on all delayed records, to choose one to publish.

    MSE is derived from the records' moments, which avoids a cross join of records and models.
    """
    moments = compute_moments(
        delayed_records(spark, data_dir), (*LINEAR_FEATURES, "label")
    )
    if moments is None:
        return create_dataframe(spark, [], _LEADERBOARD_SCHEMA)
    models = read_table(spark, data_dir, "linear_models").withColumnRenamed(
        "batch_id", "model_batch_id"
    )
    evaluated = RangedRows.of(
        with_errors(models, moments), ["mse", desc("model_batch_id")]
    )
    ranked = evaluated.running_totals({"place": lit(1)}).rows()
    return ranked.select(
        *[col(name).cast(dtype) for name, dtype in _LEADERBOARD_SCHEMA.items()]
    )


def model_errors_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-route error metrics for the saved tree and the latest linear model in a single pass."""
    linear = linear_prediction(
        model=get_latest_model(read_table(spark, data_dir, "linear_models"))
    )
    scored = score(
        delayed_records(spark, data_dir), read_table(spark, data_dir, "tree_nodes")
    )
    predictions = scored.select(
        "route_no", "label", col("prediction").alias("tree"), linear.alias("linear")
    )
    errors = [
        struct(
            lit(name).alias("model_name"),
            count("*").alias("n_records"),
            mean_squared_error(name).alias("mse"),
            mean_absolute_error(name).alias("mae"),
            exact_match_error(name).alias("exact_match_error"),
        )
        for name in ("linear", "tree")
    ]
    return (
        predictions.groupBy("route_no")
        .agg(array(*errors).alias("errors"))
        .select("route_no", inline("errors"))
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved tree's predictions with actual delays, by exact prediction decile."""
    scored = score(
        delayed_records(spark, data_dir), read_table(spark, data_dir, "tree_nodes")
    )
    scored = materialise(scored.select("record_id", "label", "prediction"))
    deciles = with_quantile_groups(
        scored, "prediction", tie_breaker="record_id", n_groups=10, name="decile"
    )
    return deciles.groupBy("decile").agg(
        count("*").alias("n_records"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        avg("prediction").alias("mean_prediction"),
        avg("label").alias("mean_label"),
        mean_squared_error().alias("mse"),
    )


def _compute_saved_tree_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.node_statistics(
        delayed_records(spark, data_dir), read_table(spark, data_dir, "tree_nodes")
    )


def saved_tree_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the saved tree with its splits unchanged and its predictions recomputed from the archive.

    Returns each node's old and new prediction.
    """
    refreshed = upkeep.refresh_predictions(
        _compute_saved_tree_statistics(spark, data_dir)
    )
    VersionedTable(resolve_output_folder(spark, output)).replace(
        refreshed.select(*TREE_NODES)
    )
    return refreshed.selectExpr(
        "node_id", "n_records", "old_prediction", "prediction AS new_prediction"
    )


def saved_tree_prune(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the saved tree, pruning splits that don't reduce the error on the archived records.

    Returns the remaining nodes with their errors.
    """
    pruned = materialise(upkeep.prune(_compute_saved_tree_statistics(spark, data_dir)))
    VersionedTable(resolve_output_folder(spark, output)).replace(
        pruned.select(*TREE_NODES)
    )
    return pruned.select("node_id", "is_leaf", "n_records", "best_error")


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's importance from the squared error reduction of its splits in the saved tree."""

    def build_feature_stats(index: int, name: str) -> Column:
        uses_feature = col("feature_index") == index
        gain = coalesce(F.sum(when(uses_feature, col("gain"))), lit(0.0))
        return struct(
            lit(name).alias("feature"),
            count_if(uses_feature).alias("n_splits"),
            gain.alias("gain"),
            try_divide(gain, F.sum("gain")).alias("importance"),
        )

    features = array(
        *[build_feature_stats(i, name) for i, name in enumerate(TREE_FEATURES)]
    ).alias("features")
    return (
        upkeep.split_gains(_compute_saved_tree_statistics(spark, data_dir))
        .agg(features)
        .select(inline("features"))
    )
