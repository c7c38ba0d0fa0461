"""Corpus pipeline: filter raw documents in two passes, remove near duplicates, mix sources and tokenise.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of the input tables. All stages but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from lateline.llm.frames import nest_row, materialize, unnest_row
from lateline.llm.jaccard_join import JaccardJoin
from lateline.llm.mixing import mix_sources, explode_copies, assign_cyclic_weights
from lateline.llm.piece_codec import encode_documents, load_codec
from lateline.llm.quality_ranker import fit_classifier, score_quality
from lateline.llm.quality_rules import apply_quality_rules, fit_quality_rules
from lateline.llm.queries import SOURCE_WEIGHTS, training_labels
from lateline.llm.tables import read_corpus_table
from lateline.llm.words import word_count


def keep_ranked_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the documents and labels in ``sf_dir``.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    classifier = fit_classifier(
        read_corpus_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return unnest_row(
        score_quality(nest_row(docs, text=docs["text"]), classifier).filter(
            "predicted = 1"
        ),
        [],
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The trees are fitted on the documents in ``sf_dir``, since ``docs`` has few negative examples left.
    """
    forest = fit_quality_rules(
        read_corpus_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return unnest_row(
        apply_quality_rules(nest_row(docs, text=docs["text"]), forest).filter("kept"),
        [],
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per group of exact and near duplicates. Texts without words are all kept."""
    return JaccardJoin(docs).survivors()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, up to three times, so each source's share of words matches its weight.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    nested_df = nest_row(docs, doc_id=docs["doc_id"], source=docs["source"])
    mixed_df = mix_sources(
        nested_df, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count("row.text")
    )
    return unnest_row(explode_copies(mixed_df), [])


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as verified SentencePiece ids. Null or empty text yields no ids."""
    encoded_df = encode_documents(docs, load_codec())
    return encoded_df.select(
        "doc_id", "source", "n_tokens", "token_ids", "parity", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_ranked_good),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
