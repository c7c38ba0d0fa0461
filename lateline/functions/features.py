"""Input features of each model, in the order that its weights or splits index them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col

LINEAR_FEATURES = (
    "route_no",
    "stop_no",
    "month_no",
    "day_of_week",
    "hour_no",
    "alert",
    "temperature",
    "precipitation",
    "visibility",
)

# Per-route models do not need the route and stop numbers.
ROUTE_FEATURES = LINEAR_FEATURES[2:]

TREE_FEATURES = (
    "route_no",
    "stop_no",
    "month_no",
    "day_of_week",
    "hour_no",
    "temperature",
    "humidity",
    "pressure",
    "rain",
    "snow",
    "visibility",
)

# Column names for the linear features of a training example, where features are identified only by position.
EXAMPLE_FEATURES = tuple(f"f{position}" for position in range(len(LINEAR_FEATURES)))


def feature(name: str) -> Column:
    """Return a column of a refined record as a double; ``precipitation`` is rain plus snow."""
    if name == "precipitation":
        return col("rain") + col("snow")
    return col(name).cast("double")


def feature_vector(names: Sequence[str] = LINEAR_FEATURES) -> Column:
    return array(*map(feature, names))


def example_features() -> list[Column]:
    """Return the linear features of a refined record, aliased as ``f0`` to ``f8``."""
    return [
        feature(name).alias(alias)
        for name, alias in zip(LINEAR_FEATURES, EXAMPLE_FEATURES)
    ]
