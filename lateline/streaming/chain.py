"""Pipeline that chains the refine and learning jobs, coupled only through the example messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lateline.models.online import IN_SERVICE, UNTIL_DIVERGENCE, LearnerSettings
from lateline.sources.feeds import Feed, StoredFeed
from lateline.sources.files import Location
from lateline.sources.workspace import resolve_output_folder
from lateline.streaming.job import BATCH_INTERVAL
from lateline.streaming.learn import LearnOutputs, learn_job
from lateline.streaming.refine import RefineOutputs, RefineSettings, refine_job


class RefineAndLearn:
    """Two streaming queries with separate checkpoints. The learning job reads the examples the refine job writes.

    A batch cannot be corrected once the model has trained on it, so late messages from a stored feed are quarantined.
    """

    def __init__(
        self,
        feed: Feed,
        output: Location,
        checkpoint: Location,
        refine_settings: RefineSettings = RefineSettings(),
        learner_settings: LearnerSettings = IN_SERVICE,
    ):
        self.refined = RefineOutputs.under(output / "refine")
        self.learned = LearnOutputs.under(output / "learn")
        examples_feed = StoredFeed(
            self.refined.examples.folder.path, whole_batches=True
        )
        self._refine = refine_job(
            feed,
            self.refined,
            checkpoint / "refine",
            replace(refine_settings, correct=False),
        )
        self._learn = learn_job(
            examples_feed, self.learned, checkpoint / "learn", learner_settings
        )

    def start(
        self, interval: str = BATCH_INTERVAL
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start both jobs, which run concurrently until stopped."""
        return self._refine.start(interval), self._learn.start(interval)

    def catch_up(self, final: bool = True) -> None:
        """Refine all available input, then train on the result."""
        self._refine.catch_up(final)
        self._learn.catch_up()


def refine_and_learn_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the vehicle messages through both jobs, and return each batch's weights and test error."""
    output_dir = resolve_output_folder(spark, output)
    feed = StoredFeed.of_table(data_dir, "observation_messages")
    pipeline = RefineAndLearn(
        feed, output_dir, output_dir / "checkpoint", learner_settings=UNTIL_DIVERGENCE
    )
    pipeline.catch_up()
    return pipeline.learned.learning_curve()
