"""Streaming job that refines each batch of vehicle messages and fits or applies a regression tree."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from lateline.functions.delays import is_delayed
from lateline.functions.features import TREE_FEATURES
from lateline.functions.splits import is_train_by_id, is_train_by_visit
from lateline.models.tree.borders import MAX_TREES
from lateline.models.tree.growth import grow_trees
from lateline.models.tree.scoring import score
from lateline.models.tree.settings import TreeSettings
from lateline.models.tree.store import HELD_OUT_ERRORS, TreeStore, held_out_errors
from lateline.operators import decode
from lateline.schemas import REFINED, Schema
from lateline.sources.feeds import Feed, StoredFeed
from lateline.sources.files import Location
from lateline.sources.stores import AppendTable, Quarantine, Span
from lateline.sources.workspace import cached, materialise, resolve_output_folder
from lateline.streaming.batches import batchwise_job
from lateline.streaming.job import StreamJob
from lateline.streaming.refine import decode_and_check, refine_decoded

TREE_PREDICTIONS: Schema = {
    "batch_id": "bigint",
    **{name: REFINED[name] for name in (*TREE_FEATURES, "label")},
    "is_train": "boolean",
    "leaf_id": "bigint",
    "prediction": "double",
}


@dataclass(frozen=True)
class TreeOutputs:
    """The tree job's outputs. The saved tree's ``tree_id`` is the id of the batch it was fitted on."""

    folder: Location
    model: TreeStore
    predictions: AppendTable
    errors: AppendTable
    quarantine: AppendTable

    @classmethod
    def under(cls, folder: Location) -> "TreeOutputs":
        return cls(
            folder,
            model=TreeStore(folder / "model"),
            predictions=AppendTable(folder / "predictions", TREE_PREDICTIONS),
            errors=AppendTable(
                folder / "errors", {"batch_id": "bigint", **HELD_OUT_ERRORS}
            ),
            quarantine=Quarantine(folder / "quarantine"),
        )


def _score_with_shared_tree(
    records: DataFrame, store: TreeStore, settings: TreeSettings
) -> DataFrame:
    """Score records with the saved tree, fitting one on the first batch with training rows if none exists.

    Batches earlier than the one the tree was fitted on get null predictions.
    """
    model = store.load()
    if model is None:
        train_records = records.filter("is_train")
        fit_batch_id = train_records.agg(F.min("batch_id")).first()[0]
        if fit_batch_id is None:
            return records.selectExpr(
                "*", "bigint(NULL) AS leaf_id", "double(NULL) AS prediction"
            )
        first_batch = train_records.filter(col("batch_id") == fit_batch_id)
        model = store.save(grow_trees(first_batch, settings, by="batch_id"), settings)
    else:
        fit_batch_id = model.nodes.first().tree_id
    return score(
        records.withColumn("fitted_on", least("batch_id", lit(fit_batch_id))),
        model.nodes,
        by="fitted_on",
    )


def _score_with_per_batch_trees(
    records: DataFrame, store: TreeStore, settings: TreeSettings
) -> DataFrame:
    """Fit one tree per batch in parallel, save the latest, and score each batch with its own tree."""
    nodes = materialise(grow_trees(records.filter("is_train"), settings, by="batch_id"))
    latest_tree_id = nodes.agg(F.max("tree_id")).first()[0]
    if latest_tree_id is not None:
        store.save(nodes.filter(col("tree_id") == latest_tree_id), settings)
    return score(records, nodes, by="batch_id")


def tree_job(
    feed: Feed,
    outputs: TreeOutputs,
    checkpoint: Location,
    settings: TreeSettings = TreeSettings(),
    retrain: bool = False,
    preview_rows: int = 0,
    random_split: bool = False,
) -> StreamJob:
    """Build a job that scores each batch's trainable records and measures the error on a 30% held-out set.

    By default the tree is fitted once and reused. With ``retrain``, a new tree is fitted for every batch.
    ``preview_rows`` is the number of held-out predictions to print each time output is written. ``random_split``
    assigns each record to the train or test set independently, rather than by its location and time.
    """
    score_records = _score_with_per_batch_trees if retrain else _score_with_shared_tree
    is_train = is_train_by_id("record_id") if random_split else is_train_by_visit()

    def process_span(decoded: DataFrame, span: Span) -> None:
        outputs.quarantine.append(decode.filter_rejected(decoded), span)
        if not outputs.predictions.has(span):
            trainable = refine_decoded(decoded).filter(is_delayed())
            with cached(trainable.withColumn("is_train", is_train)) as records:
                outputs.predictions.append(
                    score_records(records, outputs.model, settings), span
                )
        scored = outputs.predictions.read(span)
        outputs.errors.append(held_out_errors(scored, by=["batch_id"]), span)
        if preview_rows:
            scored.filter(~col("is_train")).show(preview_rows, truncate=False)

    return batchwise_job(
        feed,
        outputs.folder,
        checkpoint,
        decode_and_check,
        process_span,
        MAX_TREES,
        correctable=False,
    )


def _score_stored_messages(
    spark: SparkSession, data_dir: str, output: str | None, retrain: bool
) -> DataFrame:
    outputs = TreeOutputs.under(resolve_output_folder(spark, output))
    feed = StoredFeed.of_table(data_dir, "observation_messages")
    tree_job(feed, outputs, outputs.folder / "checkpoint", retrain=retrain).catch_up()
    return outputs.predictions.read()


def tree_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the vehicle messages through one tree, fitted on the first batch, and return the scored records."""
    return _score_stored_messages(spark, data_dir, output, retrain=False)


def tree_stream_retrain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the vehicle messages through a tree retrained on each batch, and return the scored records."""
    return _score_stored_messages(spark, data_dir, output, retrain=True)
