"""Streaming deduplication of reports, so that duplicates in the feed don't inflate labels."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from lateline.schemas import REPORT
from lateline.sources.feeds import Feed, StoredFeed
from lateline.sources.files import Location
from lateline.sources.stores import AppendTable, Span
from lateline.sources.workspace import resolve_output_folder
from lateline.streaming.job import StreamJob

# Duplicates can arrive arbitrarily late, so state is never evicted and has to be stored on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Each task holds its partition of a micro-batch in memory, where reports take about 70 times their Parquet size.
STORED_BYTES_PER_TASK = 4 * 2**20


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def first_copies(observations: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting only reports not seen in an earlier micro-batch.

    A streaming ``dropDuplicates`` would shuffle every duplicate of a report to one task. Partial aggregation combines
    them before the shuffle. A report is new if all its occurrences are in the same micro-batch.
    """
    grouped = observations.withColumn("seen_at", current_timestamp()).groupBy(*REPORT)
    return (
        grouped.agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class DeduplicationJob(StreamJob):
    """Writes each distinct report to ``reports`` once, deduplicating across batches.

    A stored feed is processed in micro-batches of `STORED_BYTES_PER_TASK` per state partition, so a larger
    backlog produces more micro-batches rather than larger tasks.
    """

    def __init__(self, feed: Feed, output: Location, checkpoint: Location):
        super().__init__(feed, output, checkpoint, first_copies, self._write)
        self.reports = AppendTable(output, REPORT)

    def catch_up(self, final: bool = True) -> None:
        """Process the backlog, overriding the file split size throughout, as Spark rereads it for each micro-batch."""
        with _override_settings(
            self.checkpoint.spark,
            {"spark.sql.files.maxPartitionBytes": STORED_BYTES_PER_TASK},
        ):
            super().catch_up(final)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query. It copies the session settings at startup, so the overrides are reverted right after."""
        spark = self.checkpoint.spark
        settings = {
            name: value
            for name, value in _STATE_STORE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        if isinstance(self.feed, StoredFeed):
            n_partitions = self._state_partitions(self.feed)
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(n_partitions)
            max_bytes = min(
                self.feed.bytes_per_trigger, n_partitions * STORED_BYTES_PER_TASK
            )
            self.feed = replace(self.feed, bytes_per_trigger=max_bytes)
        with _override_settings(spark, settings):
            return super()._start(**trigger)

    def _state_partitions(self, feed: StoredFeed) -> int:
        """Return the number of state partitions, which is fixed on the first start.

        Uses the session's shuffle partition count, or more if needed to split the largest file.
        """
        spark = self.checkpoint.spark
        partitions_file = self.checkpoint / "partitions.json"
        if not partitions_file.exists():
            min_partitions = feed.largest_file(spark) // STORED_BYTES_PER_TASK + 1
            partitions_file.write_json(
                max(min_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
            )
        return partitions_file.read_json()

    def _write(self, reports: DataFrame, epoch_id: int) -> None:
        span = Span(epoch_id, epoch_id)
        if self.reports.has(span):
            # State is only updated as rows are consumed, so a replayed micro-batch still has to run.
            reports.write.format("noop").mode("append").save()
        else:
            self.reports.append(reports, span)


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the observations into a table of deduplicated reports, and return it."""
    folder = resolve_output_folder(spark, output)
    job = DeduplicationJob(
        StoredFeed.of_table(data_dir, "observations"),
        folder / "reports",
        folder / "checkpoint",
    )
    job.catch_up()
    return job.reports.read()
