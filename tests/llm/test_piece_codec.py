import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lateline.llm import queries
from lateline.llm.piece_codec import (
    DEFAULT_MODEL,
    decode_tokens,
    encode_documents,
    load_codec,
)
from lateline.sources.workspace import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    assert_columns_preserved,
    prose,
    make_table,
)
from tests.support import collect_rows, read_table_rows


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def original(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def codec():
    return load_codec()


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\0ab1é"), min_size=1, max_size=8))
def test_encoding_matches_sentencepiece_and_round_trips(codec, original, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == original.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def as_unigram(model):
    """Convert the model to unigram in place, keeping its vocabulary and assigning random log-probabilities."""
    rng = random.Random(1)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.uniform(4, 12) if piece.type == piece.NORMAL else 0


def with_nfkc(model):
    model.normalizer_spec.ParseFromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    )
    spec = model.normalizer_spec
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        True
    )


def without_prefix(model):
    model.normalizer_spec.add_dummy_prefix = False


def without_bytes(model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]


@pytest.mark.parametrize(
    "changes",
    [
        [as_unigram],
        [as_unigram, with_nfkc, without_bytes],
        [without_prefix],
        [without_bytes, with_nfkc],
    ],
)
def test_model_variants_match_sentencepiece(model_path, tmp_path, changes):
    model = ModelProto.FromString(model_path.read_bytes())
    for apply_change in changes:
        apply_change(model)
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    texts = [text for text in EDGE_CASE_TEXTS if text is not None and len(text) < 100]
    texts += [prose(seed, 50) for seed in range(20)]

    ids, parity = load_codec(f"{tmp_path}/changed.model").encode_checked(
        pa.array(texts)
    )

    assert ids.to_pylist() == SentencePieceProcessor(
        model_proto=model.SerializeToString()
    ).encode(texts)
    assert all(parity)


def test_rejects_model_with_user_defined_pieces(model_path, tmp_path):
    model = ModelProto.FromString(model_path.read_bytes())
    model.pieces[300].type = model.pieces[300].USER_DEFINED
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        load_codec(f"{tmp_path}/changed.model")


@pytest.mark.parametrize("verify", [True, False])
def test_encodes_edge_case_and_long_texts(spark, codec, original, verify):
    documents = make_documents([*EDGE_CASE_TEXTS, prose(1, 60_000), "a▁b"])
    documents_df = make_table(
        spark, "documents", [*documents, documents[4]], "n_tokens", "token_ids"
    )

    encoded = collect_rows(encode_documents(documents_df, codec, verify))

    assert len(encoded) == len(documents) + 1
    for row in encoded:
        assert row["token_ids"] == original.encode(row["text"] or "") and row[
            "n_tokens"
        ] == len(row["token_ids"])
        assert not verify or (row["parity"], row["round_trip"]) == (
            True,
            row["text"] != "a▁b",
        )
    assert_columns_preserved(encoded)


def test_decoding_skips_control_null_and_out_of_range_ids(spark, codec, original):
    ids = original.encode("late 🚌")
    rows = [
        {"ids": value}
        for value in (ids, [1, *ids, 2], [None, -1, *ids, 10**6], [], None)
    ]
    decoded_df = create_dataframe(spark, rows, {"ids": "array<int>"}).select(
        decode_tokens("ids", codec)
    )
    assert [text for (text,) in decoded_df.collect()] == ["late 🚌"] * 3 + [""] * 2


def test_job_encodes_all_documents(spark, sample_dir, original):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    encoded = collect_rows(queries.piece_ids(spark, sample_dir))
    assert {row["doc_id"]: row["token_ids"] for row in encoded} == dict(
        zip(texts, original.encode([*texts.values()]))
    )
    assert all(row["parity"] and row["round_trip"] for row in encoded)
