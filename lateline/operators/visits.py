"""Aggregate vehicle reports into stop visits and refine them into delay records.

A vehicle sends several reports while it is at a stop. A *visit* aggregates those reports within one batch.
A *refined record* is a visit whose route and stop ids parse as numbers, labelled with its total delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when

from lateline.functions.delays import is_delayed
from lateline.functions.ids import route_number, stop_number
from lateline.functions.numbers import all_finite
from lateline.operators.columns import with_columns_evaluated_once
from lateline.operators.joins import join_lookup
from lateline.schemas import (
    CALENDAR_COLUMNS,
    REFINED,
    REPORT_DOUBLE_COLUMNS,
    REPORT_NUMERIC_COLUMNS,
    WEATHER,
)

VISIT_KEYS = (*CALENDAR_COLUMNS, "last_update_time", "route_id", "trip_id", "stop_id")
BATCH_VISIT_KEYS = ("batch_id", *VISIT_KEYS)
DELAYS = ("departure_diff", "arrival_diff")

REJECTION_REASONS = {
    "measure": "a measure is NaN or infinite",
    "route": "the route id gives no 32-bit number",
    "stop": "the stop id gives no 32-bit number",
}


def has_finite_measures() -> Column:
    """Check that no measure is NaN or infinite. Nulls are allowed."""
    return all_finite(REPORT_DOUBLE_COLUMNS)


def has_valid_ids() -> Column:
    return route_number().isNotNull() & stop_number().isNotNull()


def first_invalid_id() -> Column:
    """Return ``route`` or ``stop`` for the first id that fails to parse, or null if both are valid."""
    return when(route_number().isNull(), "route").when(stop_number().isNull(), "stop")


def rejection_reason() -> Column:
    """Look up the message in `REJECTION_REASONS` for the row's ``stage``."""
    return coalesce(
        *[
            when(col("stage") == stage, reason)
            for stage, reason in REJECTION_REASONS.items()
        ]
    )


def rejected_reports(observations: DataFrame) -> DataFrame:
    """Return the observations that fail validation, unchanged except for added ``stage`` and ``reason`` columns."""
    flagged_df = with_columns_evaluated_once(
        observations,
        {"stage": when(has_finite_measures(), first_invalid_id()).otherwise("measure")},
    )
    return flagged_df.filter(col("stage").isNotNull()).withColumn(
        "reason", rejection_reason()
    )


def clean_reports(observations: DataFrame) -> DataFrame:
    """Drop observations with non-finite measures and fill numeric nulls with 0, matching the message decoder."""
    return observations.filter(has_finite_measures()).fillna(
        0, list(REPORT_NUMERIC_COLUMNS)
    )


def aggregate_visits(
    reports: DataFrame,
    keys: Sequence[str] = BATCH_VISIT_KEYS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per visit with its raw ids, mean readings, total delays and maximum alert.

    Reports are not deduplicated. Spark prunes any aggregates that the caller does not select.
    """
    return reports.groupBy(*keys).agg(
        count("*").alias("n_reports"),
        *[avg(name).alias(name) for name in (*WEATHER, "feed_value")],
        *[F.sum(name).alias(name) for name in DELAYS],
        F.max("alert").alias("alert"),
        *extra,
    )


def refine(
    visits: DataFrame,
    keep: Sequence[str] = ("batch_id",),
    label: str = "departure_diff",
) -> DataFrame:
    """Convert visits with valid route and stop ids to refined records, retaining the ``keep`` columns.

    Ids are parsed after aggregation, so distinct ids that parse to the same number remain separate records.
    """
    if label not in DELAYS:
        raise ValueError(f"the label must be one of {DELAYS}, not {label}")
    parsed_df = with_columns_evaluated_once(
        visits, {"route_no": route_number(), "stop_no": stop_number()}
    )
    parsed_df = parsed_df.dropna(subset=["route_no", "stop_no"]).withColumn(
        "label", col(label)
    )
    return parsed_df.select(*dict.fromkeys([*keep, *REFINED]))


def filter_trainable_batches(
    refined_df: DataFrame, max_batches: int | None = None
) -> DataFrame:
    """Return all records from batches that contain at least one trainable record.

    ``max_batches`` is an upper bound on the number of batches, if known.
    """
    trainable_batches = refined_df.filter(is_delayed()).select("batch_id").distinct()
    return join_lookup(
        refined_df, trainable_batches, ["batch_id"], "left_semi", table_rows=max_batches
    )
