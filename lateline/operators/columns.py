"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns whose expressions are evaluated only once per row.

    Predicate pushdown inlines a column's expression into any filter on that column, which would repeat a JSON
    parse or regex match. Wrapping the expressions in a single-row generator blocks the pushdown.
    """
    fields = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(fields)))
