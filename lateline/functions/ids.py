"""Parsing of route and stop ids into numeric model features."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

# The number is the second "_"-separated token. For stops, its first character is dropped, even if it is a digit.
_ROUTE_NUMBER = r"\A[^_]*_([+-]?[0-9]+)(?:_|\z)"
_STOP_NUMBER = r"\A[^_]*_[^_]([+-]?[0-9]+)(?:_|\z)"


def _extract_number(raw_id: Column | str, pattern: str) -> Column:
    return regexp_extract(raw_id, pattern, 1).try_cast("int")


def route_number(route_id: Column | str = "route_id") -> Column:
    """Parse a route id, e.g. ``OP_0050`` as 50. Null unless the token is optionally signed ASCII digits within int32."""
    return _extract_number(route_id, _ROUTE_NUMBER)


def stop_number(stop_id: Column | str = "stop_id") -> Column:
    """Parse a stop id, e.g. ``OP_F01234`` or ``OP_101234`` as 1234. Null if invalid, as in `route_number`."""
    return _extract_number(stop_id, _STOP_NUMBER)
