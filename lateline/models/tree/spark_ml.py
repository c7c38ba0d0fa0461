"""A ``pyspark.ml`` version of the decision tree, for serving systems that require a ``PipelineModel``.

The model is held in a single process's memory and shipped to every task, so its depth is capped.
The other jobs use `lateline.models.tree.growth`, which has no such limit.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from lateline.functions.features import TREE_FEATURES
from lateline.models.tree.settings import TreeSettings
from lateline.sources.files import Location
from lateline.sources.tables import VersionedTable

# A tree of this depth has at most 8,191 nodes, regardless of the training set size.
MAX_DEPTH = 12
SERVING_TREE = TreeSettings(max_depth=MAX_DEPTH)


def build_estimator(settings: TreeSettings = SERVING_TREE) -> Pipeline:
    """Build a pipeline that assembles the eleven features, all treated as continuous, and fits a tree regressor."""
    regressor = DecisionTreeRegressor(
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_rows,
        seed=0,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(TREE_FEATURES), outputCol="features"),
            regressor,
        ]
    )


class SparkMlStore:
    """Versioned storage for the fitted ``model`` and the ``estimator`` that produced it."""

    def __init__(self, folder: Location):
        self._versions = VersionedTable(folder)

    def load_or_fit(
        self, train_df: DataFrame, settings: TreeSettings, retrain: bool = False
    ) -> PipelineModel:
        """Load the latest model, fitting and saving one first if none exists or ``retrain`` is set."""
        if retrain or self._versions.newest() is None:
            if settings.max_depth > MAX_DEPTH:
                raise ValueError(
                    f"a pyspark.ml tree may be at most {MAX_DEPTH} deep; tree_train_and_score goes deeper"
                )
            pipeline = build_estimator(settings)
            with self._versions.next_version() as staging:
                pipeline.save((staging / "estimator").path)
                pipeline.fit(train_df).save((staging / "model").path)
        return PipelineModel.load((self._versions.newest() / "model").path)

    def nodes(self) -> DataFrame:
        """Read the saved model as a node table, including each node's ``n_rows``."""
        version = self._versions.newest()
        model_data = version.spark.read.parquet(f"{version}/model/stages/1_*/data")
        is_split = col("leftChild") >= 0
        return model_data.select(
            col("id").cast("bigint").alias("node_id"),
            when(is_split, col("leftChild")).cast("bigint").alias("left_child"),
            when(is_split, col("rightChild")).cast("bigint").alias("right_child"),
            when(is_split, col("split.featureIndex")).alias("feature_index"),
            when(is_split, get("split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            col("rawCount").alias("n_rows"),
            "prediction",
        )
