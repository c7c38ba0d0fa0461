"""Range checks for plausible delays and valid training labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Exclusive bounds of a training label, in seconds. Larger values are caused by a missing timestamp.
MIN_DELAY = 0
MAX_DELAY = 1_500_000


def is_delayed(column: str = "label") -> Column:
    """Check that the delay is positive and below `MAX_DELAY`. False for early, on-time and NaN values."""
    return (col(column) > MIN_DELAY) & (col(column) < MAX_DELAY)


def is_plausible(column: str = "label") -> Column:
    """Check that the absolute delay is below `MAX_DELAY`, whether early, on time or late."""
    return (col(column) > -MAX_DELAY) & (col(column) < MAX_DELAY)
