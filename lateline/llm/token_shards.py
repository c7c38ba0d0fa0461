"""Write and read binary token shards stored in training order.

Documents are packed into fixed-length sequences, a keyed Feistel permutation assigns each sequence a global slot,
and each range of slots becomes a shard file of little-endian token ids at a fixed stride. A trainer reads the files
sequentially and only needs the number of sequences consumed in order to resume.

A complete output folder contains ``shard-N.bin``, a Parquet sequence ``index``, and ``manifest.json``, written last.
"""

import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, crc32, expr, get, lit, pmod, xxhash64

from lateline.functions.numbers import array_literal
from lateline.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    utf8_bytes,
    sanitize_text,
)
from lateline.llm.feistel import permute
from lateline.llm.frames import releasing_shuffles, materialize
from lateline.llm.piece_codec import ENCODE_SLICE_BYTES, PieceCodec
from lateline.schemas import Schema, to_ddl
from lateline.sources.workspace import collect_at_most, resolve_output_folder

INDEX: Schema = {
    "slot": "bigint",
    "shard": "bigint",
    "byte_offset": "bigint",
    "sequence_no": "bigint",
    "n_tokens": "int",
    "doc_ids": "array<bigint>",
    "crc32": "bigint",
}
DOCUMENTS_PER_LANE = 512
MAX_LANES = 2**18

_SEQUENCES: Schema = {
    "lane": "int",
    "position": "int",
    "n_tokens": "int",
    "doc_ids": "array<bigint>",
    "ids": "binary",
}
_SEQUENCE_TYPES = [
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.list_(pa.int64()),
    pa.binary(),
]
_TOKENS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Manifest:
    """Metadata describing the layout of sequences in the shard files."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: int | str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_sequences / self.sequences_per_shard)


def write_token_shards(
    documents: DataFrame,
    codec: PieceCodec,
    output: str | None = None,
    key: int | str = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 2,
) -> DataFrame:
    """Write ``documents`` (doc_id, text) to the new folder ``output`` and return the index, one row per sequence.

    Documents are hashed into buckets (the ``lane`` column). Within a bucket they are concatenated, each followed by
    the codec's EOS token, and split into sequences. The last sequence is padded with EOS beyond its ``n_tokens``.
    ``sequence_no`` is the packing order and ``slot`` the training order. ``doc_ids`` lists the documents that
    contribute to a sequence.

    A null or empty text produces only EOS, a long text spans several sequences, and a null ``doc_id`` is listed as
    null. The files depend only on the rows and the key, not on partitioning or retries. ``waves`` is the number of
    write passes. Each pass shuffles only its own slots, so more passes need less scratch disk.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1 or codec.end_id < 0:
        raise ValueError(
            "lengths and counts must be at least 1, and the codec needs an end id"
        )
    spark = documents.sparkSession
    folder = resolve_output_folder(spark, output)
    if folder.names("*"):
        raise FileExistsError(f"{folder} is not empty")
    dtype = "<u2" if codec.n_ids <= 2**16 else "<u4"
    sequences, n_sequences = _pack_sequences(documents, codec, sequence_length, dtype)
    manifest = Manifest(
        n_sequences, sequence_length, sequences_per_shard, dtype, codec.end_id, key
    )
    with_slots = _with_slots(sequences, manifest)

    index_dir = (folder / "index").make_folder()
    write_files = partial(_write_files, folder=index_dir.parent.path)
    shards_per_wave = max(math.ceil(manifest.n_shards / waves), 1)
    n_tasks = min(shards_per_wave, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for start in range(0, manifest.n_shards, shards_per_wave):
        wave = with_slots.filter(
            col("shard").between(start, start + shards_per_wave - 1)
        )
        partitioned = wave.repartitionById(
            n_tasks, expr(f"int((shard - {start}) * {n_tasks} div {shards_per_wave})")
        )
        index_rows = partitioned.sortWithinPartitions("slot").mapInArrow(
            write_files, to_ddl(INDEX)
        )
        with releasing_shuffles(spark):
            (index_dir / f"from-shard-{start:08d}").write_rows(index_rows)
    (folder / "manifest.json").write_json(asdict(manifest))
    return index_dir.read_rows(INDEX)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences of a complete output folder in training order, starting at ``first_slot``."""
    fs, root = _resolve_file_system(folder)
    with fs.open_input_stream(f"{root}/manifest.json") as stream:
        manifest = Manifest(**json.load(stream))
    slots = range(first_slot, manifest.n_sequences)
    for shard, positions in groupby(
        (divmod(slot, manifest.sequences_per_shard) for slot in slots),
        key=itemgetter(0),
    ):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as stream:
            for _, row in positions:
                yield np.frombuffer(
                    stream.read_at(manifest.stride, row * manifest.stride),
                    manifest.dtype,
                )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``folder``. Spark URIs are unescaped, so percent-encode them first."""
    return FileSystem.from_uri(
        quote(folder, safe=":/@")
        if urlsplit(folder).scheme
        else os.path.abspath(folder)
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _pack_sequences(
    documents: DataFrame, codec: PieceCodec, length: int, dtype: str
) -> tuple[DataFrame, int]:
    """Return the materialized sequences, numbered consecutively in ``sequence_no``, and their count."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (bucket, position, *sequence)
            for bucket, docs in groupby(
                _tokenise_batches(batches, codec), key=itemgetter(0)
            )
            for position, sequence in enumerate(
                _split_into_sequences(docs, length, codec.end_id, dtype)
            )
        )
        while chunk := list(islice(rows, max(_TOKENS_PER_BATCH // length, 1))):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), _SEQUENCE_TYPES)), list(_SEQUENCES)
            )

    n_buckets = min(documents.count() // DOCUMENTS_PER_LANE + 1, MAX_LANES)
    texts = documents.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        xxhash64("doc_id", "text").alias("draw"),
    )
    bucketed = texts.withColumn("lane", pmod("draw", lit(n_buckets))).repartition(
        "lane"
    )
    sequences = materialize(
        bucketed.sortWithinPartitions("lane", "draw", "doc_id").mapInArrow(
            pack_partition, to_ddl(_SEQUENCES)
        )
    )
    counts = dict(collect_at_most(sequences.groupBy("lane").count(), n_buckets))
    offsets = lengths_to_offsets(
        [counts.get(bucket, 0) for bucket in range(n_buckets)]
    ).tolist()
    sequence_no = get(array_literal(offsets, "array<bigint>"), col("lane")) + col(
        "position"
    )
    return sequences.withColumn("sequence_no", sequence_no), offsets[-1]


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], codec: PieceCodec
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for row_slice in chunk_slices(utf8_bytes(batch["text"])[1], ENCODE_SLICE_BYTES):
            chunk = batch[row_slice]
            ids_with_eos = (
                np.append(ids.values.to_numpy(), codec.end_id)
                for ids in codec.encode(chunk["text"])
            )
            yield from zip(
                chunk["lane"].to_pylist(), chunk["doc_id"].to_pylist(), ids_with_eos
            )


def _split_into_sequences(
    docs: Iterable[tuple], length: int, pad_id: int, dtype: str
) -> Iterator[tuple[int, list[int], bytes]]:
    """Pack one bucket's documents into sequences, yielding (unpadded token count, document ids, token bytes)."""
    sequence = np.empty(length, dtype)
    n_tokens = 0
    doc_ids = []
    for _, doc_id, ids in docs:
        while len(ids):
            chunk = ids[: length - n_tokens]
            ids = ids[length - n_tokens :]
            sequence[n_tokens : n_tokens + len(chunk)] = chunk
            n_tokens += len(chunk)
            doc_ids.append(doc_id)
            if n_tokens == length:
                yield n_tokens, doc_ids, sequence.tobytes()
                n_tokens, doc_ids = 0, []
    if n_tokens:
        sequence[n_tokens:] = pad_id
        yield n_tokens, doc_ids, sequence.tobytes()


def _with_slots(sequences: DataFrame, manifest: Manifest) -> DataFrame:
    def compute_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(
            permute(sequence_numbers.to_numpy(), manifest.n_sequences, manifest.key)
        )

    index_cols = {
        "shard": expr(f"slot div {manifest.sequences_per_shard}"),
        "byte_offset": col("slot") % manifest.sequences_per_shard * manifest.stride,
        "crc32": crc32("ids"),
    }
    with_slots = sequences.withColumn(
        "slot", arrow_udf(compute_slots, "bigint")("sequence_no")
    )
    return with_slots.withColumns(index_cols).select(*INDEX, "ids")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream sequences, sorted by slot, into their shard files, and yield their index rows.

    Each file is staged and then committed by a rename. A file committed by an earlier task attempt has identical
    contents, so retries are idempotent.
    """
    fs, root = _resolve_file_system(folder)
    fs.create_dir(f"{root}/_staging")
    for shard, chunks in groupby(_split_by_shard(batches), key=itemgetter(0)):
        staging_path = f"{root}/_staging/{uuid.uuid4().hex}"
        final_path = f"{root}/{_shard_name(shard)}"
        with fs.open_output_stream(staging_path) as stream:
            for _, chunk in chunks:
                stream.write(b"".join(chunk["ids"].to_pylist()))
                yield chunk.drop_columns("ids")
        if fs.get_file_info(final_path).type == FileType.NotFound:
            fs.move(staging_path, final_path)


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for shard, start, count in zip(
            *np.unique(batch["shard"].to_numpy(), return_index=True, return_counts=True)
        ):
            yield int(shard), batch.slice(start, count)
