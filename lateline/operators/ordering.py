"""Order-dependent operators that avoid sorting a whole table or a skewed key in a single task."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from lateline.operators.joins import join_lookup
from lateline.schemas import Schema, to_ddl
from lateline.sources.workspace import materialise, create_dataframe

Fold = Callable[[dict[str, Any], Iterator[pd.DataFrame]], Iterable[Mapping[str, Any]]]


@dataclass(frozen=True)
class RangedRows:
    """Range-partitioned rows that support running totals without a global window.

    Running totals are computed within each partition, then offset by the totals of the preceding partitions.
    """

    _order: Sequence[Column | str]
    _stored: DataFrame
    _rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[Column | str]) -> "RangedRows":
        """Range-partition ``df`` and materialise it, since Spark resamples the range boundaries on every action."""
        partitioned_df = materialise(
            df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
        )
        return cls(order, partitioned_df, partitioned_df)

    def running_totals(
        self, totals: Mapping[str, Column | str], by: Sequence[str] = ()
    ) -> "RangedRows":
        """Add a cumulative sum column for each ``name: value``, including the current row and its ties.

        If ``by`` is given, sums are computed per group. None of the columns may be null.
        """
        running_window = Window.partitionBy("_range", *by).orderBy(*self._order)
        local_totals = {
            f"_{name}": F.sum(value).over(running_window)
            for name, value in totals.items()
        }
        joined_df = self._rows.withColumns(local_totals).join(
            self._totals_before(totals, by), ["_range", *by]
        )
        totals_df = joined_df.withColumns(
            {name: col(name) + col(f"_{name}") for name in totals}
        )
        return replace(self, _rows=totals_df.drop(*local_totals))

    def rows(self) -> DataFrame:
        return self._rows.drop("_range")

    def _totals_before(
        self, totals: Mapping[str, Column | str], by: Sequence[str]
    ) -> DataFrame:
        """Return the offsets for each partition and group: the sums over all preceding partitions."""
        sums_df = self._stored.groupBy("_range", *by).agg(
            *[F.sum(value).alias(name) for name, value in totals.items()]
        )
        if by:
            preceding_window = (
                Window.partitionBy(*by)
                .orderBy("_range")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return sums_df.withColumns(
                {
                    name: coalesce(F.sum(name).over(preceding_window), lit(0))
                    for name in totals
                }
            )
        # Safe to collect: without grouping keys there is at most one row per shuffle partition.
        offsets, running_sums = [], dict.fromkeys(totals, 0)
        for row in sorted(sums_df.collect()):
            offsets.append({"_range": row["_range"], **running_sums})
            running_sums = {name: running_sums[name] + row[name] for name in totals}
        return create_dataframe(sums_df.sparkSession, offsets, dict(sums_df.dtypes))


def with_quantile_groups(
    df: DataFrame, value_column: str, tie_breaker: str, n_groups: int, name: str
) -> DataFrame:
    """Assign rows to ``n_groups`` equal-sized buckets, ordered by ``value_column`` and a unique tie breaker.

    Buckets are numbered from 1: the row at position p of n goes to bucket ``n_groups * p // n + 1``. Row counts
    per value determine the bucket unless a value spans a boundary, so only the rows of those few values are sorted.
    """
    value_counts = RangedRows.of(
        df.groupBy(value_column).agg(count("*").alias("_n")), [value_column]
    )
    n_values, n_rows = value_counts.rows().agg(count("*"), F.sum("_n")).first()

    def get_bucket(position: str) -> Column:
        return expr(f"int({n_groups} * ({position}) div {n_rows or 1}) + 1")

    lookup_df = (
        value_counts.running_totals({"_up_to": "_n"})
        .rows()
        .withColumn("_before", col("_up_to") - col("_n"))
    )
    lookup_df = lookup_df.select(
        value_column,
        "_before",
        (get_bucket("_before") == get_bucket("_up_to - 1")).alias("_settled"),
    )
    joined_df = join_lookup(
        df, materialise(lookup_df), [value_column], table_rows=n_values
    )
    boundary_rows = RangedRows.of(
        joined_df.where(~col("_settled")), [value_column, tie_breaker]
    )
    ranked_df = boundary_rows.running_totals(
        {"_rank": lit(1)}, by=[value_column]
    ).rows()
    non_boundary_df = joined_df.where("_settled").select(
        *df.columns, get_bucket("_before").alias(name)
    )
    return non_boundary_df.unionByName(
        ranked_df.select(*df.columns, get_bucket("_before + _rank - 1").alias(name))
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int, rank: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in the ``rank`` column.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    return df.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).where(col(rank) <= n)


def consecutive_pairs(
    df: DataFrame, by: Sequence[str], period: Column, item: Column
) -> DataFrame:
    """Return the ``by`` columns and each pair of consecutive items in a group, as ``earlier`` and ``later``.

    ``item`` is a struct whose fields define the sort order, and ``period`` must be non-decreasing in that order.
    Items are paired within each period; only its first and last items are reshuffled to pair across periods.
    """
    period_window = Window.partitionBy(*by, "_period").orderBy("later")
    pairs_df = df.select(*by, period.alias("_period"), item.alias("later")).withColumns(
        {
            "earlier": lag("later").over(period_window),
            "_is_last": lead("_period").over(period_window).isNull(),
        }
    )
    is_first = col("earlier").isNull()
    boundary_df = pairs_df.where(is_first | col("_is_last"))
    boundary_df = boundary_df.withColumn(
        "_before", lag("later").over(Window.partitionBy(*by).orderBy("later"))
    )
    cross_period_df = boundary_df.where(is_first).select(
        *by, col("_before").alias("earlier"), "later"
    )
    return (
        pairs_df.select(*by, "earlier", "later")
        .unionByName(cross_period_df)
        .where(col("earlier").isNotNull())
    )


def fold_in_order(
    df: DataFrame, by: Sequence[str], order: Column | str, fold: Fold, schema: Schema
) -> DataFrame:
    """Apply ``fold`` to each group's rows in sort order. The ``by`` columns must not be null.

    ``fold`` receives the group key and the rows one Arrow batch at a time, so a large group is never fully loaded
    into memory. The result has the key columns followed by the fields of the yielded records, typed by ``schema``.
    """
    output_schema = {**dict(df.select(*by).dtypes), **schema}

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (
            chunk for batch in batches for chunk in batch.groupby(list(by), sort=False)
        )
        for key_values, group in groupby(chunks, key=itemgetter(0)):
            key = dict(zip(by, key_values))
            records = [
                {**key, **record} for record in fold(key, map(itemgetter(1), group))
            ]
            if records:
                yield pd.DataFrame(
                    {
                        name: [record.get(name) for record in records]
                        for name in output_schema
                    }
                )

    return (
        df.repartition(*by)
        .sortWithinPartitions(*by, order)
        .mapInPandas(fold_partition, to_ddl(output_schema))
    )
