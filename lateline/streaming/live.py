"""Production entry points that run the refine, learning and tree jobs on live topics with a one-second trigger."""

from dataclasses import replace

from pyspark.sql.streaming import StreamingQuery

from lateline.models.online import IN_SERVICE, LearnerSettings
from lateline.models.tree.settings import TreeSettings
from lateline.sources.feeds import KafkaTopic, LiveFolder
from lateline.sources.files import Location
from lateline.streaming.learn import LearnOutputs, learn_job
from lateline.streaming.refine import RefineOutputs, RefineSettings, refine_job
from lateline.streaming.trees import TreeOutputs, tree_job


def start_refining(
    topic: KafkaTopic | LiveFolder,
    outputs: RefineOutputs,
    checkpoint: Location,
    settings: RefineSettings = RefineSettings(),
) -> StreamingQuery:
    """Start refining new messages from ``topic``. Messages that arrive in the same second form one batch."""
    return refine_job(topic, outputs, checkpoint, settings).start()


def start_learning(
    topic: KafkaTopic | LiveFolder,
    outputs: LearnOutputs,
    checkpoint: Location,
    settings: LearnerSettings = IN_SERVICE,
) -> StreamingQuery:
    """Start training on new examples from ``topic``, using a random train/test split.

    No examples are skipped: if the weights diverge, the job fails before committing that batch.
    """
    return learn_job(
        topic,
        outputs,
        checkpoint,
        replace(settings, random_split=True, fail_on_divergence=True),
    ).start()


def start_tree_scoring(
    topic: KafkaTopic | LiveFolder,
    outputs: TreeOutputs,
    checkpoint: Location,
    settings: TreeSettings = TreeSettings(),
) -> StreamingQuery:
    """Start refining new messages from ``topic`` and scoring the records, using a random train/test split.

    Uses the tree saved in ``outputs`` if there is one, otherwise fits one on the first batch with training records.
    """
    return tree_job(topic, outputs, checkpoint, settings, random_split=True).start()
