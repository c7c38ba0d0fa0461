"""Run a checkpointed streaming query, either indefinitely or until all available data is processed."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lateline.sources.feeds import Feed
from lateline.sources.files import Location

BATCH_INTERVAL = "1 second"

Transform = Callable[[DataFrame], DataFrame]


@dataclass
class StreamJob:
    """A streaming job, made up of an input feed, processing logic and a checkpoint.

    Attributes:
        output: the job's output directory.
        prepare: optional transformation applied to the streaming DataFrame.
        process: called with the prepared DataFrame and epoch ID of each micro-batch. A micro-batch is replayed
            after a failure, so this must be idempotent.
    """

    feed: Feed
    output: Location
    checkpoint: Location
    prepare: Transform | None
    process: Callable[[DataFrame, int], None]

    def start(self, interval: str = BATCH_INTERVAL) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval`` until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self, final: bool = True) -> None:
        """Process all available data, blocking until done.

        Pass ``final=False`` if more rows may still arrive for the latest batch. Jobs that require complete
        batches then defer that batch to a later run.
        """
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        self._claim_output()
        df = self.feed.stream(self.checkpoint.spark, self.checkpoint / "feed")
        if self.prepare:
            df = self.prepare(df)
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(self._run_micro_batch)
            .trigger(**trigger_options)
        )
        return writer.start(checkpointLocation=(self.checkpoint / "progress").path)

    def _run_micro_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Set here because the query has its own session. Lets AQE coalesce small cached micro-batches into few files.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        self.process(batch_df, epoch_id)

    def _claim_output(self) -> None:
        """Bind the output to this checkpoint, so another checkpoint's output is not mistaken for completed work."""
        job_id_file = self.checkpoint / "job.json"
        owner_file = self.output / "_job.json"
        if not job_id_file.exists():
            job_id_file.write_json({"job": uuid.uuid4().hex})
        if not owner_file.exists():
            owner_file.write_json(job_id_file.read_json())
        elif owner_file.read_json() != job_id_file.read_json():
            raise ValueError(
                f"{self.output} was written under another checkpoint than {self.checkpoint}"
            )
