"""Shared storage that survives executor loss, and helpers for safely materialising intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lateline.schemas import Schema, to_ddl
from lateline.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="lateline-")
    current_checkpoint_dir = sc.getCheckpointDir()
    if (
        current_checkpoint_dir is None
        or urlsplit(folder).path.rstrip("/") not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return a job's output location: ``output`` if given, otherwise a unique path under the shared directory."""
    return Location(
        spark, output or f"{get_shared_folder(spark)}/lateline-{uuid.uuid4().hex}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} rows of {rows.columns}")
    return collected


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from driver-side records, such as model parameters. Missing fields become null."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
