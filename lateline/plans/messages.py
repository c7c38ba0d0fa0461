"""Jobs that decode, audit and republish stored JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, map_keys, when

from lateline.functions.features import EXAMPLE_FEATURES
from lateline.functions.lenient_json import parse_json_object
from lateline.operators import decode, encode
from lateline.schemas import REPORT, json_name
from lateline.sources.feeds import KafkaTopic
from lateline.sources.tables import VersionedTable, read_messages, read_table
from lateline.sources.workspace import resolve_output_folder


def _write_decoded(decoded: DataFrame, output: str | None) -> DataFrame:
    """Write messages partitioned by outcome (accepted or quarantined), parsing each message only once."""
    outcome = when(col("stage").isNull(), "accepted").otherwise("quarantined")
    with_outcome = decode.drop_accepted_payloads(decoded).withColumn("outcome", outcome)
    return VersionedTable(resolve_output_folder(decoded.sparkSession, output)).replace(
        with_outcome, split_by="outcome"
    )


def decode_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the vehicle messages into a typed table, quarantining malformed ones. IDs are not validated."""
    stored = _write_decoded(
        decode.decode_reports(read_messages(spark, data_dir, "observation_messages")),
        output,
    )
    return stored.filter(col("outcome") == "accepted").select(
        "message_id", "batch_id", *REPORT
    )


def rejected_observations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Quarantine every vehicle message that the refine job can't use, for repair and replay.

    ``stage`` indicates whether the payload, the route ID or the stop ID is invalid. With ``strict``, any
    rejected message fails the job instead.
    """
    messages = read_messages(spark, data_dir, "observation_messages")
    rejected = decode.filter_rejected(
        decode.validate_ids(decode.decode_reports(messages))
    )
    if strict:
        decode.require_no_rejects(rejected)
    return VersionedTable(resolve_output_folder(spark, output)).replace(rejected)


def decode_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode each example message into a label and nine features, quarantining invalid messages."""
    stored = _write_decoded(
        decode.decode_example_messages(
            read_messages(spark, data_dir, "example_messages")
        ),
        output,
    )
    is_accepted = (col("outcome") == "accepted").alias("accepted")
    return stored.select(
        "message_id", "batch_id", is_accepted, "label", *EXAMPLE_FEATURES
    )


def payload_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle messages by batch and top-level JSON field, to detect fields that the decoder ignores."""
    field_names = array_distinct(
        map_keys(parse_json_object(col("payload"), "map<string, string>"))
    )
    fields = read_messages(spark, data_dir, "observation_messages").withColumn(
        "field_name", explode(field_names)
    )
    return fields.groupBy("batch_id", "field_name").agg(
        count("*").alias("n_messages"),
        col("field_name").isin(*map(json_name, REPORT)).alias("is_known"),
        F.min("message_id").alias("first_message_id"),
    )


def _publish(messages: DataFrame, output: str | None, topic: str) -> DataFrame:
    stored = VersionedTable(
        resolve_output_folder(messages.sparkSession, output)
    ).replace(messages)
    if topic:
        KafkaTopic.at(topic).append(stored)
    return stored.withColumnRenamed("message_id", "record_id")


def export_refined_messages(
    spark: SparkSession, data_dir: str, output: str | None = None, *, topic: str = ""
) -> DataFrame:
    """Republish every archived record as a refined message, regardless of its label.

    Messages are written to ``output``, and also to ``topic`` if given as ``kafka://SERVERS/TOPIC``.
    """
    return _publish(
        encode.encode_refined_messages(
            read_table(spark, data_dir, "delay_records"), "record_id"
        ),
        output,
        topic,
    )


def export_example_messages(
    spark: SparkSession, data_dir: str, output: str | None = None, *, topic: str = ""
) -> DataFrame:
    """Rebuild the example messages from the archive, so that a model can be retrained on historical data.

    The learning job can consume ``output`` as its feed, or ``topic`` if given as ``kafka://SERVERS/TOPIC``.
    """
    messages = encode.example_messages(
        read_table(spark, data_dir, "delay_records"), "record_id", "label"
    )
    return _publish(messages, output, topic)
