"""Streaming job that predicts a delay for each incoming stop visit."""

from pyspark.sql import DataFrame, SparkSession

from lateline.models.linear import get_latest_model, linear_prediction
from lateline.operators.visits import (
    BATCH_VISIT_KEYS,
    clean_reports,
    refine,
    aggregate_visits,
)
from lateline.schemas import OBSERVATIONS, Schema
from lateline.sources.feeds import Feed, StoredFeed
from lateline.sources.files import Location
from lateline.sources.stores import AppendTable, Correction, Span
from lateline.sources.tables import read_linear_models, table_path
from lateline.sources.workspace import resolve_output_folder
from lateline.streaming.batches import batchwise_job
from lateline.streaming.job import StreamJob

VISIT_PREDICTIONS: Schema = {
    **{name: OBSERVATIONS[name] for name in BATCH_VISIT_KEYS},
    "label": "double",
    "prediction": "double",
}


def score_visits_job(
    feed: Feed, output: Location, checkpoint: Location, models_path: str
) -> StreamJob:
    """Build a job that aggregates each batch of observations into visits and writes them with predicted delays.

    The latest model is reloaded for every span, so the job picks up models published by a learning job.
    """
    predictions = AppendTable(output, VISIT_PREDICTIONS)

    def score_span(observations: DataFrame, span: Span | Correction) -> None:
        model = get_latest_model(
            read_linear_models(observations.sparkSession, models_path)
        )
        visits = refine(
            aggregate_visits(clean_reports(observations)), keep=BATCH_VISIT_KEYS
        )
        predictions.append(visits.select("*", linear_prediction(model=model)), span)

    return batchwise_job(feed, output, checkpoint, prepare=None, handle=score_span)


def stream_score_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the observations through the latest saved linear model, and return each visit's prediction."""
    folder = resolve_output_folder(spark, output)
    feed = StoredFeed.of_table(data_dir, "observations")
    models_path = table_path(data_dir, "linear_models")
    score_visits_job(
        feed, folder / "predictions", folder / "checkpoint", models_path
    ).catch_up()
    return AppendTable(folder / "predictions", VISIT_PREDICTIONS).read()
