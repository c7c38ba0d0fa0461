"""Conversion of multi-party conversations into one chat sample per participant, using only built-in functions.

In each sample, one participant has the assistant role and the others are named users. Samples are ChatML text::

    <|im_start|>user name=ada
    Is the 50 running?<|im_end|>
    <|im_start|>assistant
    Ten minutes late.<|im_end|>
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lateline.functions.numbers import floor_div
from lateline.operators.joins import join_lookup
from lateline.sources.workspace import materialise

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
MAX_TIED_TURNS = 64

_COPIES_PER_BUNDLE = 2**14


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", turns_per_part: int = 1024
) -> DataFrame:
    """Build one sample per participant of each conversation in ``turns_df`` (conv_id, turn, ``speaker_col``, text).

    Returns ``conv_id``, ``part``, ``overflow``, ``perspective``, ``n_turns``, ``text`` and ``mask``. The loss mask lists
    the spans to train on, as zero-based, end-exclusive code-point offsets: each of the participant's turns with its
    end marker. The ``system`` speaker keeps its role and is not a participant, so system turns alone yield no sample.

    Sample size is bounded without truncating any turn. A conversation starts a new ``part`` every
    ``turns_per_part`` turn numbers. If more than `MAX_TIED_TURNS` rows share a turn number, they are distributed across
    ``overflow`` samples, even if they are all duplicates. Both columns are 0 for a typical conversation.

    Ties on turn number are broken by speaker and text, and null turn numbers sort last in part 0. Rows with a null
    ``conv_id`` form one conversation. A null or empty speaker becomes ``unknown``. To prevent turn injection, turn
    markers in the text get a space after the ``<``, and whitespace and ``<`` in names are replaced with ``_``.
    """
    message = struct(
        col("turn").isNull().alias("is_unnumbered"), "turn", "speaker", "content"
    )
    conversations_df = (
        _with_overflow(_clean_turns(turns_df, speaker_col))
        .groupBy(
            "conv_id",
            coalesce(floor_div("turn", turns_per_part), lit(0)).alias("part"),
            "overflow",
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
    )
    participants = array_remove(array_distinct("messages.speaker"), SYSTEM)
    samples_df = conversations_df.withColumn("perspective", explode(participants))
    samples_df = samples_df.withColumn(
        "rendered", transform("messages", _render_message)
    )
    return samples_df.select(
        "conv_id",
        "part",
        "overflow",
        "perspective",
        size("rendered").alias("n_turns"),
        array_join(
            transform("rendered", lambda turn: concat(turn["header"], turn["body"])),
            "\n",
        ).alias("text"),
        _loss_mask_spans(col("rendered")).alias("mask"),
    )


def _clean_turns(turns_df: DataFrame, speaker_col: str) -> DataFrame:
    content = coalesce("text", lit(""))
    for marker in (TURN_START, TURN_END):
        content = replace(content, lit(marker), lit(f"< {marker[1:]}"))
    name = coalesce(nullif(speaker_col, lit("")), lit(UNKNOWN_SPEAKER))
    return turns_df.select(
        "conv_id", "turn", name.alias("speaker"), content.alias("content")
    )


def _with_overflow(turns_df: DataFrame) -> DataFrame:
    """Add ``overflow``, which salts hot (conv_id, turn) keys by hash and spreads duplicate rows round-robin."""
    keyed_df = turns_df.withColumn("place", struct("conv_id", "turn"))
    hot_keys_df = keyed_df.groupBy("place").agg(
        ceil(count("*") / MAX_TIED_TURNS).alias("n_samples")
    )
    hot_keys_df = materialise(hot_keys_df.filter("n_samples > 1"))
    n_hot_keys = hot_keys_df.count()
    if not n_hot_keys:
        return turns_df.withColumn("overflow", lit(0).cast("bigint"))
    regular_df, hot_df = (
        join_lookup(keyed_df, hot_keys_df, ["place"], how, n_hot_keys).drop("place")
        for how in ("anti", "inner")
    )
    first_sample = pmod(xxhash64("speaker", "content"), col("n_samples"))
    overflow = ((first_sample + col("copy_no")) % col("n_samples")).alias("overflow")
    return regular_df.withColumn("overflow", lit(0)).unionByName(
        _with_copy_numbers(hot_df).select(*turns_df.columns, overflow)
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number duplicates from 0 in ``copy_no``. They are counted, then exploded in chunks so no task gets them all."""
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("n_copies"))
    last_copy_no = col("n_copies") - 1
    chunks_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), last_copy_no, lit(_COPIES_PER_BUNDLE)))
    )
    # Chunks are tiny until exploded. An explicit partition count stops Spark from coalescing their partitions.
    chunks_df = chunks_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *chunks_df.columns,
    )
    copy_numbers = sequence(
        "first", least(col("first") + _COPIES_PER_BUNDLE - 1, last_copy_no)
    )
    return chunks_df.select(*df.columns, explode(copy_numbers).alias("copy_no"))


def _render_message(message: Column) -> Column:
    is_assistant = message["speaker"] == col("perspective")
    named_user = concat(
        lit("user name="), regexp_replace(message["speaker"], r"[\s<]", "_")
    )
    role = (
        when(is_assistant, "assistant")
        .when(message["speaker"] == SYSTEM, SYSTEM)
        .otherwise(named_user)
    )
    return struct(
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        concat(message["content"], lit(TURN_END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _loss_mask_spans(rendered: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("found"))

    def update_state(acc: Column, turn: Column) -> Column:
        start = acc["position"] + length(turn["header"])
        end = start + length(turn["body"])
        updated_spans = array_append(
            acc["found"], struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + 1, when(turn["is_own"], updated_spans).otherwise(acc["found"])
        )

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    return aggregate(
        rendered,
        make_state(lit(0), empty_spans),
        update_state,
        lambda acc: acc["found"],
    )
