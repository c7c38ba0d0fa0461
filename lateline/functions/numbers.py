"""Arithmetic that stays exact and does not throw, whether or not the session is in ANSI mode."""

import json
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, from_json, greatest, lit, zip_with


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; null for null. Spark orders NaN above every number."""
    return F.abs(value) <= sys.float_info.max


def all_finite(values: Sequence[Column | str]) -> Column:
    """Check that no value is NaN or infinite. Nulls are ignored."""
    return is_finite(greatest(lit(0.0), *map(F.abs, values)))


def floor_div(column: str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    return expr(f"{column} div {divisor} - if({column} % {divisor} < 0, 1, 0)")


def array_literal(values: Sequence, data_type: str) -> Column:
    """Encode a long or nested list as one literal of SQL type ``data_type``, avoiding an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
