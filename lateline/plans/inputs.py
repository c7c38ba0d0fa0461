"""Input DataFrames shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from lateline.functions.delays import is_delayed
from lateline.functions.splits import is_train_by_visit
from lateline.operators.visits import clean_reports, aggregate_visits
from lateline.sources.tables import read_table


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations, dropping rows with non-finite measures and filling numeric nulls with 0."""
    return clean_reports(read_table(spark, data_dir, "observations"))


def labelled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's visits with their raw ids, labelled with their total departure delay."""
    return aggregate_visits(reports(spark, data_dir)).withColumnRenamed(
        "departure_diff", "label"
    )


def delayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived delayed records used for model training."""
    return read_table(spark, data_dir, "delay_records").filter(is_delayed())


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delayed records with an ``is_train`` flag for the train/test split."""
    return delayed_records(spark, data_dir).withColumn("is_train", is_train_by_visit())
