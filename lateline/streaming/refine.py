"""Streaming job that converts raw vehicle messages into refined records and labelled examples."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateline.functions.delays import is_delayed
from lateline.operators import decode, encode
from lateline.operators.visits import filter_trainable_batches, refine, aggregate_visits
from lateline.schemas import MESSAGES
from lateline.sources.feeds import Feed, StoredFeed
from lateline.sources.files import Location
from lateline.sources.stores import AppendTable, Correction, Quarantine, Span
from lateline.sources.workspace import cached, resolve_output_folder
from lateline.streaming.batches import MAX_BATCHES_PER_SPAN, batchwise_job
from lateline.streaming.job import StreamJob


class Sink(Protocol):
    """Output destination for a span of batches: an `AppendTable` or a `KafkaTopic`."""

    def append(self, rows: DataFrame, span: Span) -> None: ...


@dataclass(frozen=True)
class RefineOutputs:
    """The refine job's output folder and its three sinks."""

    folder: Location
    refined: Sink
    examples: Sink
    quarantine: Sink

    @classmethod
    def under(cls, folder: Location) -> "RefineOutputs":
        return cls(
            folder,
            refined=AppendTable(folder / "refined", MESSAGES),
            examples=AppendTable(folder / "examples", MESSAGES),
            quarantine=Quarantine(folder / "quarantine"),
        )


@dataclass(frozen=True)
class RefineSettings:
    """Configuration for the refine job.

    Attributes:
        label: the report field summed to produce the label, ``departure_diff`` or ``arrival_diff``.
        gate: skip publishing refined records for batches with no trainable records.
        strict: fail the job on an invalid message instead of quarantining it.
        correct: reprocess a batch when a stored message arrives late, instead of quarantining the message.
        preview_rows: number of trainable records to print each time output is published.
    """

    label: str = "departure_diff"
    gate: bool = True
    strict: bool = False
    correct: bool = True
    preview_rows: int = 0


def decode_and_check(messages: DataFrame) -> DataFrame:
    """Decode and validate each message into a typed report or a rejected row, in a form that is cheap to cache."""
    return decode.drop_accepted_payloads(
        decode.validate_ids(decode.decode_reports(messages))
    )


def refine_decoded(decoded: DataFrame, label: str = "departure_diff") -> DataFrame:
    """Aggregate each batch's valid messages into refined records, using the lowest message id as the record id."""
    visits = aggregate_visits(
        decode.filter_accepted(decoded), extra=[F.min("message_id").alias("record_id")]
    )
    return refine(visits, keep=("record_id", "batch_id"), label=label)


def refine_job(
    feed: Feed,
    outputs: RefineOutputs,
    checkpoint: Location,
    settings: RefineSettings = RefineSettings(),
    batches_per_span: int = MAX_BATCHES_PER_SPAN,
) -> StreamJob:
    """Build a job that decodes each batch and writes its rejected rows, refined records and examples, in that order.

    A stored message that arrives after its batch was written causes the batch to be reprocessed. Kafka messages
    can't be retracted, so if any sink is a topic, the late message is quarantined instead.
    """

    def publish(decoded: DataFrame, span: Span | Correction) -> None:
        if settings.strict:
            decode.require_no_rejects(decode.filter_rejected(decoded))
        outputs.quarantine.append(decode.filter_rejected(decoded), span)
        with cached(refine_decoded(decoded, settings.label)) as records:
            published = (
                filter_trainable_batches(records, MAX_BATCHES_PER_SPAN)
                if settings.gate
                else records
            )
            outputs.refined.append(
                encode.encode_refined_messages(published, "record_id"), span
            )
            outputs.examples.append(encode.example_messages(records, "record_id"), span)
            if settings.preview_rows:
                records.filter(is_delayed()).show(settings.preview_rows, truncate=False)

    all_tables = all(
        isinstance(sink, AppendTable)
        for sink in (outputs.refined, outputs.examples, outputs.quarantine)
    )
    correctable = settings.correct and all_tables
    return batchwise_job(
        feed,
        outputs.folder,
        checkpoint,
        decode_and_check,
        publish,
        batches_per_span,
        correctable,
    )


def _refine_stored_messages(
    spark: SparkSession, data_dir: str, output: str | None
) -> RefineOutputs:
    outputs = RefineOutputs.under(resolve_output_folder(spark, output))
    feed = StoredFeed.of_table(data_dir, "observation_messages")
    refine_job(feed, outputs, outputs.folder / "checkpoint").catch_up()
    return outputs


def refine_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the vehicle messages through the refine job, and return the refined records it published."""
    return decode.decode_refined_messages(
        _refine_stored_messages(spark, data_dir, output).refined.read()
    )


def refine_stream_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the vehicle messages through the refine job, and return its examples decoded for the learning job."""
    messages = _refine_stored_messages(spark, data_dir, output).examples.read()
    return decode.decode_example_messages(messages).drop(
        "message_id", "payload", "stage", "reason"
    )
