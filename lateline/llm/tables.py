"""Input tables for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from lateline.schemas import Schema
from lateline.sources.files import Location
from lateline.sources.tables import resolve_latest_version, table_path

CORPUS_TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return resolve_latest_version(
        Location(spark, table_path(data_dir, name))
    ).read_rows(CORPUS_TABLES[name])
