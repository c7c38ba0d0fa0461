"""Jobs that transform archived reports into visits, refined records and training examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lateline.functions.delays import is_delayed
from lateline.functions.features import example_features
from lateline.functions.ids import route_number
from lateline.functions.splits import SEED, is_train_by_id
from lateline.operators.envelopes import empty_envelopes, flatten_envelopes
from lateline.operators.ordering import top_per_group
from lateline.operators.visits import (
    VISIT_KEYS,
    clean_reports,
    filter_trainable_batches,
    refine,
    rejected_reports,
    aggregate_visits,
)
from lateline.plans.inputs import delayed_records, reports
from lateline.schemas import (
    CALENDAR_COLUMNS,
    OBSERVATIONS,
    REFINED,
    REFINED_BATCHES,
    WEATHER,
)
from lateline.sources.files import Location
from lateline.sources.stores import ReloadableTables
from lateline.sources.tables import VersionedTable, read_table
from lateline.sources.workspace import materialise, resolve_output_folder

BACKFILL_TABLES = {
    "refined": REFINED_BATCHES,
    "quarantine": {**OBSERVATIONS, "stage": "string", "reason": "string"},
}


def rollup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's stop visits with their raw ids and all aggregates."""
    return aggregate_visits(reports(spark, data_dir))


def delayed_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that departed late, with their delay and weather conditions.

    The archive is treated as a single batch, so late-arriving reports are aggregated into their original visit.
    """
    return refine(
        aggregate_visits(reports(spark, data_dir), VISIT_KEYS), keep=()
    ).filter(is_delayed())


def gated_refined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's refined records from trainable batches, matching what the refine job would publish."""
    return filter_trainable_batches(
        materialise(refine(aggregate_visits(reports(spark, data_dir))))
    )


def backfill(observations: DataFrame, output: Location) -> ReloadableTables:
    """Load complete batches of observations into `BACKFILL_TABLES`, overwriting existing rows for those batches."""
    tables = ReloadableTables(output, BACKFILL_TABLES)
    tables.load(
        observations.select("batch_id"),
        {
            "refined": refine(aggregate_visits(clean_reports(observations))),
            "quarantine": rejected_reports(observations),
        },
    )
    return tables


def refine_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the refined table from the stored observations and return it.

    A rerun overwrites only the batches present in its input. Records are not filtered by label.
    """
    return backfill(
        read_table(spark, data_dir, "observations"),
        resolve_output_folder(spark, output),
    ).read("refined")


def arrival_delay_examples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    label: str = "arrival_diff"
) -> DataFrame:
    """Write training examples labelled with the delay column named by ``label`` (arrival delay by default)."""
    records = refine(aggregate_visits(reports(spark, data_dir)), label=label).filter(
        is_delayed()
    )
    examples = records.select("batch_id", "label", *example_features())
    return VersionedTable(resolve_output_folder(spark, output)).replace(examples)


def route_level_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weather readings and feed-reported delay per route number, month, weekday and hour."""
    keys = (*CALENDAR_COLUMNS, "route_no")
    parsed_df = (
        reports(spark, data_dir)
        .withColumn("route_no", route_number())
        .dropna(subset="route_no")
    )
    return aggregate_visits(parsed_df, keys).select(
        *keys, "n_reports", *WEATHER, "alert", "feed_value"
    )


def envelope_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the nested envelopes into a table of reports. Envelopes without a vehicle are quarantined."""
    envelopes = read_table(spark, data_dir, "vehicle_envelopes")
    output_dir = resolve_output_folder(spark, output)
    VersionedTable(output_dir / "quarantine").replace(empty_envelopes(envelopes))
    return VersionedTable(output_dir / "reports").replace(flatten_envelopes(envelopes))


def batch_preview(spark: SparkSession, data_dir: str, *, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` trainable records of each batch, by record id."""
    preview_df = top_per_group(
        delayed_records(spark, data_dir), ["batch_id"], ["record_id"], rows, rank="slot"
    )
    return preview_df.select("batch_id", "slot", "record_id", *REFINED)


def split_delay_records(
    spark: SparkSession, data_dir: str, output: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Write the delayed records as a roughly 70/30 train/test split in a single pass.

    The split depends only on the record id and the seed. Returns each record's split assignment.
    """
    split = when(is_train_by_id("record_id", seed), "train").otherwise("test")
    records = delayed_records(spark, data_dir).withColumn("side", split)
    saved_df = VersionedTable(resolve_output_folder(spark, output)).replace(
        records, split_by="side"
    )
    return saved_df.select(
        "record_id", "label", (col("side") == "train").alias("is_train")
    )
