"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
)

from lateline.functions.bins import bin_index
from lateline.functions.numbers import array_literal
from lateline.sources.workspace import materialise

# The lookup tables contain only numeric data, at most a few hundred bytes per row.
BROADCAST_ROWS = 500_000
TIME_RANGES = 4096


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` with ``lookup``, using a broadcast join if the lookup table is small enough.

    ``table_rows`` must be a guaranteed upper bound on the lookup table's row count; if omitted, the table is
    materialised and counted. Larger tables use a sort-merge join. In that case the join keys in ``rows`` are
    counted first, and only hot keys are salted across multiple partitions.
    """
    if table_rows is None:
        lookup = materialise(lookup)
        table_rows = lookup.count()
    if table_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(join_keys), how)
    hot_keys = broadcast(find_hot_keys(rows, join_keys))
    n_salts = coalesce("_salt", lit(1))
    salted = rows.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", spark_partition_id() % n_salts
    )
    replicated = lookup.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def find_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than the average shuffle partition.

    There are always fewer hot keys than partitions. ``_salt`` is the number of salt buckets each key needs.
    """
    key_counts = materialise(rows.groupBy(*join_keys).agg(count("*").alias("_n")))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_rows = (key_counts.agg(F.sum("_n")).first()[0] or 1) / n_partitions
    return key_counts.filter(col("_n") > avg_rows).select(
        *join_keys, ceil(col("_n") / avg_rows).alias("_salt")
    )


class Timeline:
    """A temporal table in which each version is valid from its unique integer timestamp until the next version's."""

    def __init__(self, versions: DataFrame, since: str):
        self._versions = versions
        self._since = since
        start_times = [
            row[0] for row in versions.select(since).limit(TIME_RANGES + 1).collect()
        ]
        self._size = len(start_times)
        if self._size > TIME_RANGES:
            self._size = versions.count()
            quantiles = array_literal(
                [index / TIME_RANGES for index in range(TIME_RANGES)], "array<double>"
            )
            start_times = versions.agg(
                percentile_approx(since, quantiles, 4 * TIME_RANGES)
            ).first()[0]
        # Every range starts at a version's timestamp, so any time and its as-of version fall in the same range.
        self._range_starts = sorted(set(start_times))

    def in_force(self, rows: DataFrame, time_col: str) -> DataFrame:
        """As-of join each row to the version valid at ``time_col``. Rows before the first version get nulls."""
        if self._size == len(self._range_starts):
            matched = rows.withColumn(self._since, self._range_start(time_col))
        else:
            matched = join_lookup(
                rows,
                self._carried_forward(rows.select(time_col), time_col),
                [time_col],
                "left",
            )
        return join_lookup(
            matched, self._versions, [self._since], "left", table_rows=self._size
        )

    def _range_start(self, time_col: str) -> Column:
        starts = array_literal(self._range_starts, "array<bigint>")
        return get(
            starts,
            bin_index(col(time_col), starts, len(self._range_starts), ties_above=True)
            - 1,
        )

    def _carried_forward(self, times: DataFrame, time_col: str) -> DataFrame:
        """Forward-fill the latest version timestamp at or before each distinct time, partitioning by time range."""
        since = self._since
        version_times = self._versions.select(since, col(since).alias(time_col))
        all_times = (
            times.unionByName(version_times, allowMissingColumns=True)
            .groupBy(time_col)
            .agg(F.max(since).alias(since))
        )
        range_window = Window.partitionBy(self._range_start(time_col)).orderBy(time_col)
        return all_times.select(time_col, F.max(since).over(range_window).alias(since))
