"""Error metrics, as aggregates over a ``label`` column and a prediction column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col


def squared_error(prediction_col: str = "prediction") -> Column:
    error = col("label") - col(prediction_col)
    return error * error


def mean_squared_error(prediction_col: str = "prediction") -> Column:
    return avg(squared_error(prediction_col))


def mean_absolute_error(prediction_col: str = "prediction") -> Column:
    return avg(F.abs(col("label") - col(prediction_col)))


def exact_match_error(prediction_col: str = "prediction") -> Column:
    """Return the fraction of predictions that differ from the label (one minus accuracy)."""
    return avg((col("label") != col(prediction_col)).cast("int"))
