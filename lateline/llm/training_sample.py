"""Bounded samples of labelled documents for training the quality models."""

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from lateline.llm.arrays import list_array, map_texts
from lateline.sources.workspace import create_dataframe

MAX_LABELS = 10_000


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return true for the third of all ids that are held out for model evaluation."""
    return crc32(col(id_col).cast("string")) % 3 == 1


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 ``quality`` per ``doc_id``. Nulls and other values are dropped; conflicts resolve to 0."""
    valid = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def sample_labels(labels: DataFrame, max_labels: int) -> dict[int, int]:
    """Return quality labels by id for up to ``max_labels`` documents, sampled and ordered by id hash."""
    return dict(
        clean_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
        .collect()
    )


def features_by_id(
    documents: DataFrame,
    doc_ids: Collection[int],
    feature_fn: Callable[[pa.Array], np.ndarray],
) -> dict[int, np.ndarray]:
    """Collect a feature vector for each of ``doc_ids`` found in ``documents``. Duplicate ids use ``max(text)``."""
    ids_df = create_dataframe(
        documents.sparkSession,
        ({"doc_id": doc_id} for doc_id in doc_ids),
        {"doc_id": "bigint"},
    )
    texts = documents.select("doc_id", "text").join(broadcast(ids_df), "doc_id", "semi")
    vectors = map_texts(
        "text", lambda batch: list_array(feature_fn(batch), np.float64), "array<double>"
    )
    table = (
        texts.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .select("doc_id", vectors.alias("vector"))
        .toArrow()
    )
    return dict(zip(table["doc_id"].to_pylist(), table["vector"].to_numpy()))
