"""Encode refined records as JSON messages for downstream jobs and systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from lateline.functions.delays import is_delayed
from lateline.functions.features import feature_vector
from lateline.schemas import REFINED, json_name


def _encode_messages(
    records: DataFrame, id_column: str, payload: Column, *extra_columns: str
) -> DataFrame:
    return records.select(
        col(id_column).alias("message_id"),
        "batch_id",
        *extra_columns,
        to_json(payload).alias("payload")
    )


def encode_refined_messages(records: DataFrame, id_column: str) -> DataFrame:
    """Encode each record's 13 fields as a flat JSON message."""
    return _encode_messages(
        records,
        id_column,
        struct(*[col(name).alias(json_name(name)) for name in REFINED]),
    )


def example_messages(
    records: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """One message per trainable record: ``{"label": 90.0, "features": {"values": [nine numbers]}}``.

    The ``kept`` columns of a record stay beside its payload.
    """
    example = struct(
        "label", struct(feature_vector().alias("values")).alias("features")
    )
    return _encode_messages(
        records.filter(is_delayed()), id_column, example, *extra_columns
    )
