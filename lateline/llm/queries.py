"""Corpus jobs with default settings. Each takes ``(spark, data_dir)`` and processes a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, xxhash64

from lateline.llm.chat import rotate_perspectives
from lateline.llm.frames import materialize
from lateline.llm.jaccard_join import JaccardJoin
from lateline.llm.mixing import mix_sources, assign_cyclic_weights
from lateline.llm.piece_codec import encode_documents, load_codec
from lateline.llm.quality_ranker import fit_classifier, score_quality
from lateline.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from lateline.llm.sharding import assign_shards
from lateline.llm.tables import read_corpus_table
from lateline.llm.token_shards import write_token_shards
from lateline.llm.training_sample import is_held_out
from lateline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from lateline.llm.winnowing import fingerprint
from lateline.llm.words import word_count
from lateline.sources.workspace import create_dataframe

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the held-out third."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`. Pages that match no rule are allowed."""
    records = (
        {"rule": rule, "verdict": verdict} for rule, verdict in URL_RULES.items()
    )
    rules = create_dataframe(spark, records, {"rule": "string", "verdict": "string"})
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of `N_SHARDS` shards of similar byte size. Identical texts are adjacent."""
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(digests), N_SHARDS, [col("text_hash"), col("doc_id")], col("size")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def training_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary token shards, and return the sequence index."""
    return write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), load_codec(), output
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a masked chat sample from each participant's perspective for every conversation."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with reference-library parity and round-trip checks."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), load_codec()
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    documents = read_corpus_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        documents, fit_quality_rules(documents, training_labels(spark, data_dir))
    )
    return evaluated.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "keep_chance"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), col("size")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, using a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the pairwise ranker, and flag those held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, fit_classifier(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", fingerprint("text").alias("kept")).select(
        "doc_id", "kept.*"
    )
