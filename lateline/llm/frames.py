"""DataFrame helpers for materialising intermediate results, skewed joins and pass-through columns."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct

from lateline.sources.workspace import resolve_output_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in the block finishes, instead of at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back.

    This truncates lineage like a checkpoint, but the data is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = resolve_output_folder(spark, None).path
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def join_skewed(
    left_df: DataFrame, right_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be heavily skewed in ``left_df``.

    Adaptive query execution splits a skewed partition only if no other operator shares the join's shuffles. Exploding
    the join key from a one-element array ensures this by hiding its partitioning from upstream and downstream operators.
    """

    def hide_partitioning(df: DataFrame) -> DataFrame:
        return df.withColumn(on, explode(array(on)))

    return hide_partitioning(
        hide_partitioning(left_df).join(hide_partitioning(right_df), on, how)
    )


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``columns`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()]
    )


def unnest_row(df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    """Restore the columns nested by `nest_row` and append ``added_cols``, which replace any of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *added_cols
    )
