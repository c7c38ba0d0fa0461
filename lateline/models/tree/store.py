"""Persist a fitted tree with its settings, and compute its evaluation metrics."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lateline.functions.features import TREE_FEATURES
from lateline.functions.metrics import exact_match_error, mean_squared_error
from lateline.models.tree.settings import FITTED_NODES, TreeSettings
from lateline.schemas import Schema
from lateline.sources.files import Location
from lateline.sources.tables import VersionedTable

HELD_OUT_ERRORS: Schema = {
    "n_test": "bigint",
    "exact_match_error": "double",
    "mse": "double",
}


@dataclass(frozen=True)
class SavedTree:
    nodes: DataFrame
    settings: TreeSettings


class TreeStore:
    """Versioned tree storage: a ``nodes`` Parquet table that any system can score with, plus ``settings.json``."""

    def __init__(self, folder: Location):
        self._versions = VersionedTable(folder)

    def save(self, nodes: DataFrame, settings: TreeSettings) -> SavedTree:
        """Save the tree as the latest version and return it reloaded from storage."""
        with self._versions.next_version() as staging:
            nodes.select(*FITTED_NODES).write.parquet((staging / "nodes").path)
            (staging / "settings.json").write_json(
                {"features": TREE_FEATURES, "growth": asdict(settings)}
            )
        return self.load()

    def load(self) -> SavedTree | None:
        version = self._versions.newest()
        if version is None:
            return None
        metadata = (version / "settings.json").read_json()
        if tuple(metadata["features"]) != TREE_FEATURES:
            raise ValueError(
                f"the tree in {version} was fitted on other features: {metadata['features']}"
            )
        return SavedTree(
            (version / "nodes").read_rows(FITTED_NODES),
            TreeSettings(**metadata["growth"]),
        )


def held_out_errors(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `HELD_OUT_ERRORS` metrics over the test rows that have a prediction."""
    test_df = scored.filter(~col("is_train") & col("prediction").isNotNull())
    return test_df.groupBy(*by).agg(
        count("*").alias("n_test"),
        exact_match_error().alias("exact_match_error"),
        mean_squared_error().alias("mse"),
    )
