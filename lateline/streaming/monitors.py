"""Incrementally updated tables of visits, route windows, trip positions and model error.

These tables accept arbitrarily late reports, so no watermark could bound a state store. Instead, each job
keeps mergeable partial aggregates (counts, sums, maxima) in an `UpsertTable`, which also makes the result
independent of micro-batch boundaries.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, struct

from lateline.functions.delays import is_delayed, is_plausible
from lateline.functions.metrics import squared_error
from lateline.functions.numbers import floor_div
from lateline.models.linear import ModelHistory
from lateline.operators.ordering import RangedRows
from lateline.operators.visits import VISIT_KEYS, clean_reports
from lateline.schemas import OBSERVATIONS, WEATHER, Schema
from lateline.sources.feeds import Feed, StoredFeed
from lateline.sources.files import Location
from lateline.sources.stores import UpsertTable
from lateline.sources.tables import read_linear_models, table_path
from lateline.sources.workspace import resolve_output_folder
from lateline.streaming.job import StreamJob

WINDOW_SECONDS = 3600
SLIDE_SECONDS = 1800
DAY_SECONDS = 86400


def _select_observation_schema(*col_names: str) -> Schema:
    return {name: OBSERVATIONS[name] for name in col_names}


class Monitor(ABC):
    """Base class for a keyed table in ``folder`` that is updated incrementally from a stream."""

    schema: Schema

    def __init__(self, folder: Location):
        self.table = UpsertTable(folder, self.schema, self.combine)

    @abstractmethod
    def changes(self, rows: DataFrame) -> DataFrame:
        """Map input rows to partial aggregates in the table's schema."""

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Reduce rows in the table's schema to one row per key."""

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self.table.read()

    def job(self, feed: Feed, checkpoint: Location) -> StreamJob:
        return StreamJob(
            feed, self.table.folder, checkpoint, self.changes, self.table.merge
        )


class VisitTable(Monitor):
    """One row per visit, aggregated across all batches so that late reports update the existing visit."""

    schema = {
        **_select_observation_schema(*VISIT_KEYS),
        "n_reports": "bigint",
        "first_batch_id": "bigint",
        "last_batch_id": "bigint",
        **{f"{name}_sum": "double" for name in WEATHER},
        "alert": "tinyint",
        "label": "double",
    }

    def changes(self, rows: DataFrame) -> DataFrame:
        return clean_reports(rows).selectExpr(
            *VISIT_KEYS,
            "1L AS n_reports",
            "batch_id AS first_batch_id",
            "batch_id AS last_batch_id",
            *[f"{name} AS {name}_sum" for name in WEATHER],
            "alert",
            "departure_diff AS label",
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        sum_cols = ["n_reports", *[f"{name}_sum" for name in WEATHER], "label"]
        return rows.groupBy(*VISIT_KEYS).agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            *[F.max(name).alias(name) for name in ("last_batch_id", "alert")],
            F.min("first_batch_id").alias("first_batch_id"),
        )

    def read(self) -> DataFrame:
        mean_exprs = [f"{name}_sum / n_reports AS {name}" for name in WEATHER]
        return self.table.read().selectExpr(
            *VISIT_KEYS,
            "n_reports",
            "first_batch_id",
            "last_batch_id",
            *mean_exprs,
            "alert",
            "label",
        )


class RouteWindows(Monitor):
    """Delay statistics per route over sliding event-time windows.

    Windows are computed with integer arithmetic, because some vehicles report times that overflow a timestamp.
    """

    schema = {
        "route_id": "string",
        "window_start": "bigint",
        "n_reports": "bigint",
        "n_delayed": "bigint",
        "n_alerts": "bigint",
        "total_delay": "double",
        "max_delay": "double",
    }

    def changes(self, rows: DataFrame) -> DataFrame:
        valid_df = rows.dropna(subset=["route_id", "last_update_time"]).filter(
            is_plausible("departure_diff")
        )
        slide_index = floor_div("last_update_time", SLIDE_SECONDS)
        window_starts = [
            (slide_index - offset) * SLIDE_SECONDS
            for offset in range(WINDOW_SECONDS // SLIDE_SECONDS)
        ]
        return valid_df.withColumn(
            "window_start", explode(array(*window_starts))
        ).selectExpr(
            "route_id",
            "window_start",
            "1L AS n_reports",
            "if(departure_diff > 0, 1L, 0L) AS n_delayed",
            "if(alert > 0, 1L, 0L) AS n_alerts",
            "departure_diff AS total_delay",
            "departure_diff AS max_delay",
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("route_id", "window_start").agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_reports", "n_delayed", "n_alerts", "total_delay")
            ],
            F.max("max_delay").alias("max_delay"),
        )

    def read(self) -> DataFrame:
        count_cols = ("n_reports", "n_delayed", "n_alerts")
        mean_expr = "total_delay / n_reports AS mean_delay"
        return self.table.read().selectExpr(
            "route_id", "window_start", *count_cols, mean_expr, "max_delay"
        )


class TripStatus(Monitor):
    """The latest report for each trip by event time. The remaining ``_RECENCY`` columns are tie-breakers."""

    _RECENCY = ("last_update_time", "batch_id", "departure_diff", "route_id", "stop_id")
    schema = _select_observation_schema("trip_id", *_RECENCY)

    def changes(self, rows: DataFrame) -> DataFrame:
        return rows.dropna(subset=["trip_id", "last_update_time"]).filter(
            is_plausible("departure_diff")
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        latest_df = rows.groupBy("trip_id").agg(
            F.max(struct(*self._RECENCY)).alias("latest")
        )
        return latest_df.select("trip_id", "latest.*")


class ModelError(Monitor):
    """Daily and cumulative mean squared error, scoring each record with the linear model active at the time."""

    schema = {"day_no": "bigint", "n_records": "bigint", "squared_error": "double"}

    def __init__(self, folder: Location, models_path: str):
        super().__init__(folder)
        self._models_path = models_path

    def job(self, feed: Feed, checkpoint: Location) -> StreamJob:
        """Build a job that scores records per micro-batch, so that it picks up models saved while it runs."""

        def score_and_upsert(batch_df: DataFrame, epoch_id: int) -> None:
            self.table.merge(self.changes(batch_df), epoch_id)

        return StreamJob(
            feed, self.table.folder, checkpoint, prepare=None, process=score_and_upsert
        )

    def changes(self, rows: DataFrame) -> DataFrame:
        model_history = ModelHistory(
            read_linear_models(rows.sparkSession, self._models_path)
        )
        scored_df = model_history.score(rows.filter(is_delayed())).dropna(
            subset="model_batch_id"
        )
        return scored_df.select(
            floor_div("batch_id", DAY_SECONDS).alias("day_no"),
            lit(1).cast("bigint").alias("n_records"),
            squared_error().alias("squared_error"),
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("day_no").agg(
            *[F.sum(name).alias(name) for name in ("n_records", "squared_error")]
        )

    def read(self) -> DataFrame:
        ordered_days = RangedRows.of(self.table.read(), ["day_no"])
        totals_df = ordered_days.running_totals(
            {"n_so_far": "n_records", "error_so_far": "squared_error"}
        ).rows()
        return totals_df.selectExpr(
            "day_no",
            "n_records",
            "squared_error / n_records AS mse",
            "n_so_far",
            "error_so_far / n_so_far AS mse_so_far",
        )


def _run_monitor(monitor: Monitor, data_dir: str, table_name: str) -> DataFrame:
    monitor.job(
        StoredFeed.of_table(data_dir, table_name),
        monitor.table.folder.parent / "checkpoint",
    ).catch_up()
    return monitor.read()


def stream_merge_late_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream observations into a visits table, upserting late reports into the matching visit."""
    return _run_monitor(
        VisitTable(resolve_output_folder(spark, output) / "visits"),
        data_dir,
        "observations",
    )


def stream_route_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream observations into per-route delay statistics over one-hour windows that slide every 30 minutes."""
    return _run_monitor(
        RouteWindows(resolve_output_folder(spark, output) / "windows"),
        data_dir,
        "observations",
    )


def stream_trip_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream observations into a table of each trip's latest known stop and delay."""
    return _run_monitor(
        TripStatus(resolve_output_folder(spark, output) / "trips"),
        data_dir,
        "observations",
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream delay records and compute the daily and cumulative MSE of the saved linear models."""
    monitor = ModelError(
        resolve_output_folder(spark, output) / "errors",
        table_path(data_dir, "linear_models"),
    )
    return _run_monitor(monitor, data_dir, "delay_records")
