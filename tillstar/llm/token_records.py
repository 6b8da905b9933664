"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a directory of shards and a Parquet table, ``manifest``, that lists them in order. Numbers are little-endian.

``<shard>.records``
    Per document: payload length (8 bytes), masked CRC-32 of that length (4), the payload, and its masked CRC-32 (4).
    A payload is the doc_id (8), a non-null flag for it (1), the bytes per token (1: 2 or 4), and the token ids.
``<shard>.index``
    Per record, plus a final entry for the end of the shard: the byte offset (8) and the token offset (8).

Tasks write their own shards through PyArrow, so the directory must be accessible to PyArrow on every executor. Files
are committed by rename, task retries are idempotent, and the manifest is committed last.
"""

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.files import Folder, join
from tillstar.llm.batches import CHUNK_BYTES, to_list_array, iter_chunks
from tillstar.llm.columns import sanitized_text
from tillstar.llm.pieces import TOKENIZER_CHUNK_BYTES, split_into_pieces, stays_whole
from tillstar.operators.ordering import add_running_totals
from tillstar.scratch import materialize

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<q?B"
# Checksums are masked (rotated and offset) as in LevelDB and TFRecord, to protect data that embeds its own CRC.
_MASK_DELTA = 0xA282EAD8
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_ENCODE_BATCH_SIZE = 4096
_READ_BATCH_BYTES = 4 << 20


class CorruptRecord(ValueError):
    """Raised when a record fails length, checksum or index validation."""


def write_token_records(
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = 0,
    shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each text without truncation, append ``end_id``, write one record per row, and return the manifest.

    Records are sorted by ascending ``doc_id`` across shards, nulls first, with ties broken by a hash of the text.
    An empty or null text produces only ``end_id``. A shard is closed after the record that brings its size to at
    least ``shard_bytes``. Raises ``FileExistsError`` if ``folder`` is not empty.
    """
    spark = documents.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.create()
    location = output_dir.uri()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_dtype = np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    piecewise = _supports_piecewise_encoding(tokenizer)

    def iter_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for chunk in iter_chunks(batches, TOKENIZER_CHUNK_BYTES):
            doc_ids = iter(chunk.field("doc_id").to_pylist())
            for token_lists in _tokenize(
                chunk.field("text"), broadcast_tokenizer.value, piecewise
            ):
                end_offsets = token_lists.offsets.to_numpy()[1:]
                token_ids = np.insert(
                    token_lists.values.to_numpy().astype(token_dtype),
                    end_offsets,
                    end_id,
                )
                for sequence in np.split(
                    token_ids, end_offsets[:-1] + np.arange(1, len(end_offsets))
                ):
                    yield next(doc_ids), sequence

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = iter_sequences(batches)
        for shard_index, first_sequence in enumerate(sequences):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_index:05d}"
            n_records, n_tokens = _write_shard(
                location, name, chain([first_sequence], sequences), shard_bytes
            )
            yield pa.record_batch(
                {"shard": [name], "n_records": [n_records], "n_tokens": [n_tokens]}
            )

    # The text hash and source partition id also let range partitioning split skewed ids, and even duplicate rows.
    sort_keys = {
        "doc_id": F.col("doc_id").cast("long"),
        "tie": F.xxhash64(sanitized_text()),
        "origin": F.spark_partition_id(),
    }
    keyed = documents.select(
        sanitized_text().alias("text"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    sorted_docs = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = materialize(
        sorted_docs.mapInArrow(
            write_partition, "shard string, n_records long, n_tokens long"
        ),
        "shards",
    )
    manifest = add_running_totals(shards, ["shard"], {"through": F.col("n_tokens")})
    manifest.select(
        *shards.columns, F.expr("through - n_tokens as start")
    ).write.parquet(join(folder, "manifest"))
    return spark.read.parquet(join(folder, "manifest"))


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None
) -> DataFrame:
    """Read every record as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds unsigned 32-bit integers; decode it with ``numpy.frombuffer(value, "<u4")``. With a ``seed``,
    shards and the records within each are read in random order, using the index to seek. Corrupt data fails the read.
    """
    location = Folder(spark, folder).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(location, shard, seed)

    # Each manifest row is tiny but represents a whole file, so set the partition count explicitly.
    manifest = spark.read.parquet(join(folder, "manifest"))
    num_partitions = min(
        max(manifest.count(), 1), 4 * spark.sparkContext.defaultParallelism
    )
    sort_key = F.col("shard") if seed is None else F.xxhash64("shard", F.lit(seed))
    shards = manifest.repartitionByRange(num_partitions, sort_key).sortWithinPartitions(
        sort_key
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a doc_id and its token ids as a length-prefixed record with checksums."""
    payload = (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and both checksums, and return its doc_id and token ids."""
    prefix_size = _LENGTH_BYTES + _CHECKSUM_BYTES
    payload = record[prefix_size:-_CHECKSUM_BYTES]
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    if record[:prefix_size] != length + _masked_checksum(length) or record[
        -_CHECKSUM_BYTES:
    ] != _masked_checksum(payload):
        raise CorruptRecord("a record does not match its length or checksums")
    doc_id, has_id, itemsize = struct.unpack_from(_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{itemsize}", offset=struct.calcsize(_HEADER_FORMAT)
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex, so pieces can be encoded independently."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    regex_only = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_compatible = all(
        stays_whole(token["content"])
        and not (token["single_word"] or token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return regex_only and added_tokens_compatible and not config["normalizer"]


def _tokenize(
    texts: pa.Array, tokenizer: Tokenizer, piecewise: bool
) -> Iterator[pa.ListArray]:
    # Each task has one core, so tokenizer threads would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def encode(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded_batches = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded_batches.append(
                pa.array(
                    [encoding.ids for encoding in encodings], encoded_batches[0].type
                )
            )
        token_lists = pa.concat_arrays(encoded_batches)
        return token_lists.values.to_numpy(), token_lists.offsets.to_numpy()

    if not piecewise:
        return (
            to_list_array(*encode(chunk)) for chunk in iter_chunks([texts], CHUNK_BYTES)
        )
    pieces = split_into_pieces(texts)
    return pieces.expand(*encode(pieces.distinct))


@contextmanager
def _open_atomic_output(location: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, folder = pafs.FileSystem.from_uri(location)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        yield file
    filesystem.move(temp_path, f"{folder}/{name}")


def _write_shard(
    location: str,
    name: str,
    sequences: Iterable[tuple[int | None, np.ndarray]],
    shard_bytes: int,
) -> tuple[int, int]:
    """Write sequences until the shard is full, and return its record count and token count."""
    index = [(0, 0)]
    with _open_atomic_output(location, f"{name}.records") as file:
        for doc_id, token_ids in sequences:
            byte_offset, token_offset = index[-1]
            index.append(
                (
                    byte_offset + file.write(serialize_record(doc_id, token_ids)),
                    token_offset + len(token_ids),
                )
            )
            if index[-1][0] >= shard_bytes:
                break
    with _open_atomic_output(location, f"{name}.index") as file:
        file.write(np.array(index, "<i8").tobytes())
    return len(index) - 1, index[-1][1]


def _read_shard(
    location: str, shard: dict, seed: int | None
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = pafs.FileSystem.from_uri(location)
    with filesystem.open_input_file(f"{folder}/{shard['shard']}.index") as file:
        index = file.read()
    if len(index) != 16 * (shard["n_records"] + 1):
        raise CorruptRecord(
            f"the index of {shard['shard']} does not match the manifest"
        )
    byte_offsets, token_offsets = np.frombuffer(index, "<i8").reshape(-1, 2).T
    sizes = np.diff(byte_offsets)
    n_tokens = np.diff(token_offsets)
    read_order = np.arange(len(sizes))
    if seed is not None:
        np.random.default_rng([seed, shard["start"]]).shuffle(read_order)

    with filesystem.open_input_file(f"{folder}/{shard['shard']}.records") as file:
        for batch in np.split(
            read_order,
            np.flatnonzero(np.diff(sizes[read_order].cumsum() // _READ_BATCH_BYTES))
            + 1,
        ):
            doc_ids, sequences = zip(
                *map(
                    unframe,
                    map(
                        file.read_at,
                        sizes[batch].tolist(),
                        byte_offsets[batch].tolist(),
                    ),
                )
            )
            if [len(ids) for ids in sequences] != n_tokens[batch].tolist():
                raise CorruptRecord(
                    f"the index of {shard['shard']} does not match its records"
                )
            starts, token_bytes = shard["start"] + token_offsets[batch], [
                ids.astype("<u4").tobytes() for ids in sequences
            ]
            yield pa.record_batch(
                [doc_ids, starts, n_tokens[batch], token_bytes], schema=_RECORD_SCHEMA
            )
