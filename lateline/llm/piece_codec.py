"""SentencePiece encoding and decoding of text columns, backed by the ``tokenizers`` library."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from lateline.llm import piece_model
from lateline.llm.arrays import (
    list_array,
    map_texts,
    lengths_to_offsets,
    chunk_slices,
    strings_from_utf8_bytes,
    utf8_bytes,
)
from lateline.llm.piece_model import METASPACE

Backend = Callable[[list[str]], Sequence[Sequence[int]]]

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger slices deduplicate more words, but processing a slice takes about ten times its size in memory.
ENCODE_SLICE_BYTES = 2**22
# The library uses about 100 bytes per token id in a batch.
_BATCH_BYTES, _BATCH_IDS = 2**17, 2**16
_WORDS_PER_LINE = 256
# Edge cases where a rebuilt tokenizer is most likely to differ from the original.
_PROBES = [
    "",
    " ",
    "  a  b ",
    "a\tb\nc",
    "<s>x</s> <unk> <0x41>",
    "ﬁn Ａ é 漢字 🚌",
    "a▁ b",
    " " * 40 + "1",
]


@dataclass(frozen=True)
class PieceCodec:
    """Encoder and decoder for a rebuilt model, created by `load_codec`. Each task loads the tokenizers lazily."""

    model_file: bytes
    definition: str
    byte_lengths: np.ndarray
    control_ids: list[int]
    end_id: int
    by_word: bool
    threads: int

    @property
    def n_ids(self) -> int:
        return len(self.byte_lengths)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids without adding BOS or EOS. Control token strings are treated as plain text."""
        return self._encode_with(texts, [self._rebuilt_ids])[0]

    def encode_checked(self, texts: pa.Array) -> tuple[pa.ListArray, list[bool]]:
        """Return each text's token ids and whether ``sentencepiece`` produces the same ids for all its words."""
        ids, expected_ids = self._encode_with(
            texts, [self._rebuilt_ids, self._original_ids]
        )
        return ids, [
            actual.equals(expected) for actual, expected in zip(ids, expected_ids)
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list, skipping null, control and out-of-range ids. A null list decodes to an empty string."""
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        batches = [
            self._decode_batch(ids[rows], offsets[rows])
            for rows in chunk_slices(offsets, _BATCH_IDS)
        ]
        return pa.chunked_array(batches, pa.string()).combine_chunks()

    @cached_property
    def _rebuilt(self) -> Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_file)

    def _rebuilt_ids(self, lines: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._rebuilt.encode_batch_fast(
                lines, add_special_tokens=False
            )
        ]

    def _original_ids(self, lines: list[str]) -> list[list[int]]:
        return self._original.encode(lines, num_threads=self.threads)

    def _decode_batch(self, ids: pa.Array, offsets: np.ndarray) -> pa.Array:
        values = ids.flatten().fill_null(-1).to_numpy()
        is_decodable = (
            (values >= 0) & (values < self.n_ids) & ~np.isin(values, self.control_ids)
        )
        rows = np.split(
            values[is_decodable],
            lengths_to_offsets(is_decodable)[offsets[1:] - offsets[0]],
        )
        return pa.array(
            self._rebuilt.decode_batch(
                [row.tolist() for row in rows], skip_special_tokens=False
            )
        )

    def _encode_with(
        self, texts: pa.Array, backends: Sequence[Backend]
    ) -> list[pa.ListArray]:
        """Encode texts with each backend. If the model allows, encode each distinct word once and reuse its ids."""
        if not self.by_word:
            return [_encode_lines(texts, backend) for backend in backends]
        words, text_offsets = _split_before_spaces(texts)
        results = []
        for backend in backends:
            pa.default_memory_pool().release_unused()
            ids = self._encode_words(words.dictionary, backend).take(words.indices)
            results.append(
                pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
            )
        return results

    def _encode_words(self, words: pa.Array, backend: Backend) -> pa.ListArray:
        """Pack words into lines for encoding, then split the ids back into words using token byte lengths."""
        # NUL is in no piece, so this separator stops a text's trailing spaces from merging with the next word's.
        delimited = pc.if_else(
            pc.ends_with(words, " "),
            pc.binary_join_element_wise(words, "\0", ""),
            words,
        )
        data, offsets = utf8_bytes(delimited)
        lines = strings_from_utf8_bytes(
            data, np.append(offsets[:-1:_WORDS_PER_LINE], len(data))
        )
        # Strip each line's leading space, since the model adds it back as the dummy prefix.
        ids = _encode_lines(pc.utf8_slice_codeunits(lines, 1), backend).values
        bounds = np.column_stack(
            [offsets[:-1], offsets[:-1] + pc.binary_length(words).to_numpy()]
        )
        id_offsets = lengths_to_offsets(self.byte_lengths[ids.to_numpy()])
        words_and_separators = pa.ListArray.from_arrays(
            np.searchsorted(id_offsets, np.append(bounds, len(data))), ids
        )
        return words_and_separators.take(np.arange(len(words)) * 2)


def load_codec(model_path: str | None = None, threads: int = 2) -> PieceCodec:
    """Load a codec from a ``.model`` file, defaulting to `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

    Only the driver reads the file. Each task encodes with ``threads`` threads. Raises ``ValueError`` if the
    rebuilt tokenizer differs from the ``sentencepiece`` library on a set of edge-case inputs.
    """
    model_bytes = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = ModelProto.FromString(model_bytes)
    settings = {
        "model_file": model_bytes,
        "definition": piece_model.rebuild_tokenizer(model).to_str(),
        "byte_lengths": np.array(piece_model.piece_byte_lengths(model), np.int32),
        "control_ids": piece_model.control_ids(model),
        "end_id": model.trainer_spec.eos_id,
        "by_word": piece_model.encodes_word_by_word(model),
        "threads": threads,
    }
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(
        _PROBES, num_threads=1
    )
    if PieceCodec(**settings).encode(pa.array(_PROBES)).to_pylist() != expected:
        raise ValueError("the rebuilt tokenizer does not encode like the model file")
    return PieceCodec(**settings)


def encode_documents(
    documents: DataFrame, codec: PieceCodec, verify: bool = True, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text produces no tokens.

    With ``verify``, also add ``parity`` (the ``sentencepiece`` library produces the same ids) and ``round_trip``
    (the ids decode to exactly the original text). The model itself treats U+2581 as a space, so text containing it
    passes the parity check but fails the round trip.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids, parity = codec.encode_checked(texts)
        columns = [ids, pa.array(parity), pc.equal(codec.decode(ids), texts)]
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "parity", "round_trip"]
        )

    if verify:
        return_type = "struct<token_ids:array<int>,parity:boolean,round_trip:boolean>"
        result = map_texts(text_col, encode_and_verify, return_type, ENCODE_SLICE_BYTES)
        new_columns = {
            name: result[name] for name in ("token_ids", "parity", "round_trip")
        }
    else:
        new_columns = {
            "token_ids": map_texts(
                text_col, codec.encode, "array<int>", ENCODE_SLICE_BYTES
            )
        }
    return documents.withColumns(new_columns).withColumn("n_tokens", size("token_ids"))


def decode_tokens(token_ids: Column | str, codec: PieceCodec) -> Column:
    """Decode a column of token id arrays to text using `PieceCodec.decode`."""

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return arrow_udf(decode, "string")(token_ids)


def _encode_lines(lines: pa.Array, backend: Backend) -> pa.ListArray:
    batches = (
        backend(lines[chunk].to_pylist())
        for chunk in chunk_slices(utf8_bytes(lines)[1], _BATCH_BYTES)
    )
    return list_array(
        [np.array(ids, np.int32) for batch in batches for ids in batch], np.int32
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, including leading spaces, and each text's offset into that array."""
    plain = pc.replace_substring(texts.cast(pa.string()), METASPACE, " ")
    data, text_offsets = utf8_bytes(
        pc.if_else(
            pc.equal(plain, ""), plain, pc.binary_join_element_wise(" ", plain, "")
        )
    )
    is_space = data == ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return strings_from_utf8_bytes(
        data, word_offsets
    ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)
