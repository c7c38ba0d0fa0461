"""Jobs that fit regression trees on the delay archive."""

from dataclasses import replace
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lateline.models.tree.depth import truncate_to_depth, errors_by_depth
from lateline.models.tree.growth import grow_trees
from lateline.models.tree.scoring import score
from lateline.models.tree.settings import TreeSettings
from lateline.models.tree.spark_ml import SERVING_TREE, SparkMlStore
from lateline.models.tree.store import TreeStore, held_out_errors
from lateline.models.tree.structure import SPLIT_COLUMNS
from lateline.plans.inputs import delayed_records, split_records
from lateline.sources.files import Location
from lateline.sources.tables import VersionedTable
from lateline.sources.workspace import (
    materialise,
    resolve_output_folder,
    create_dataframe,
)

CANDIDATE_DEPTHS = (5, 10, 20, 30)

_DEPTH_REPORT_SCHEMA = {
    "max_depth": "int",
    "n_train": "bigint",
    "n_test": "bigint",
    "baseline_mse": "double",
    "n_leaves": "bigint",
    "train_mse": "double",
    "test_mse": "double",
    "is_best": "boolean",
}


def _write_scores(scored: DataFrame, folder: Location) -> DataFrame:
    predictions = VersionedTable(folder / "predictions").replace(scored)
    VersionedTable(folder / "errors").replace(held_out_errors(predictions))
    return predictions


def tree_train_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    reuse: bool = False,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a tree on 70% of the delayed records, save it, and score all of them with the saved tree.

    With ``reuse``, a tree that is already saved in ``output`` is used instead of training a new one.
    """
    folder = resolve_output_folder(spark, output)
    records = split_records(spark, data_dir)
    store = TreeStore(folder / "model")
    saved_tree = store.load() if reuse else None
    if saved_tree is None:
        saved_tree = store.save(
            grow_trees(records.filter("is_train"), settings), settings
        )
    scored = score(records, saved_tree.nodes).select(
        "record_id", "label", "is_train", "leaf_id", "prediction"
    )
    return _write_scores(scored, folder)


def tree_node_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit the final tree on all delayed records, and publish it as a node table for downstream systems."""
    nodes = grow_trees(delayed_records(spark, data_dir), settings)
    saved_tree = TreeStore(resolve_output_folder(spark, output)).save(nodes, settings)
    return saved_tree.nodes.select("node_id", *SPLIT_COLUMNS, "n_rows", "prediction")


def spark_ml_tree_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    reuse: bool = False,
    settings: TreeSettings = SERVING_TREE,
) -> DataFrame:
    """Train and save a small tree as a ``pyspark.ml`` model, export its nodes, and score with the reloaded model."""
    folder = resolve_output_folder(spark, output)
    records = split_records(spark, data_dir)
    training = records.filter("is_train")
    if training.isEmpty():
        scored = records.withColumn("prediction", lit(None).cast("double"))
    else:
        store = SparkMlStore(folder / "model")
        scored = store.load_or_fit(training, settings, retrain=not reuse).transform(
            records
        )
        VersionedTable(folder / "nodes").replace(store.nodes())
    return _write_scores(
        scored.select("record_id", "label", "is_train", "prediction"), folder
    )


def tree_depth_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare candidate maximum depths by test MSE, and save the best tree.

    Each candidate is a truncation of the deepest tree, so only one tree is trained and the records are scored once.
    """
    records = split_records(spark, data_dir)
    settings = TreeSettings(max_depth=max(CANDIDATE_DEPTHS))
    nodes = materialise(grow_trees(records.filter("is_train"), settings))
    # Use depth 0 as the baseline, since it predicts the mean training label.
    trials = errors_by_depth(score(records, nodes), (0, *CANDIDATE_DEPTHS))
    if not trials or trials[0]["test_mse"] is None:
        return create_dataframe(spark, [], _DEPTH_REPORT_SCHEMA)

    baseline, *trials = trials
    best_depth = min(trials, key=itemgetter("test_mse", "max_depth"))["max_depth"]
    store = TreeStore(resolve_output_folder(spark, output))
    store.save(
        truncate_to_depth(nodes, best_depth), replace(settings, max_depth=best_depth)
    )
    for trial in trials:
        trial.update(
            baseline_mse=baseline["test_mse"], is_best=trial["max_depth"] == best_depth
        )
    return create_dataframe(spark, trials, _DEPTH_REPORT_SCHEMA)
