"""Binning of values by sorted bin edges."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def bin_index(
    value: Column, edges: Column, max_edges: int, ties_above: bool = False
) -> Column:
    """Return the number of ascending ``edges`` below ``value``, using binary search.

    A value equal to an edge goes into the lower bin, or into the upper bin if ``ties_above`` is set.
    """

    def search_step(index: Column, stride: Column) -> Column:
        edge = get(edges, index + stride - 1)
        return when(
            value >= edge if ties_above else value > edge, index + stride
        ).otherwise(index)

    strides = [2**power for power in reversed(range(max(max_edges, 1).bit_length()))]
    return aggregate(lit(strides), lit(0), search_step)
