"""Vectorized text processing with NumPy inside Spark tasks, in chunks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillstar.llm.columns import with_struct_fields, sanitized_text

# Intermediate arrays are tens of times larger than the text, so this keeps them close to the CPU cache size.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
_ROW_BYTES = 128
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup tables that flag word bytes. All bytes of a non-ASCII character count as word bytes.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

Fields = Mapping[str, np.ndarray | pa.Array | list]
ComputeFn = Callable[[pa.Array], Fields | Iterator[Fields]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk for the rest of the session, unless a limit is already configured.

    By default Spark sends batches of up to 64 MB, with several off-heap copies across the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, CHUNK_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_chunks(
    batches: Iterable[pa.Array | pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Array]:
    """Rebatch texts, or rows with a ``text`` column, ending each chunk with the row that reaches ``chunk_bytes``."""
    buffer, remaining_bytes = [], chunk_bytes
    for batch in batches:
        texts, rows = (
            (batch["text"], batch.to_struct_array())
            if isinstance(batch, pa.RecordBatch)
            else (batch, batch)
        )
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
        start = 0
        while start < len(rows):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(rows),
            )
            buffer.append(rows[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                chunk = pa.concat_arrays(buffer)
                buffer = []
                remaining_bytes = chunk_bytes
                yield chunk
    if buffer:
        yield pa.concat_arrays(buffer)


def apply_text_udf(
    compute: ComputeFn, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``compute`` to the ``text`` column as an Arrow UDF and return a struct column matching ``schema``.

    ``compute`` maps a chunk of texts to one array per field. It may yield large results in several batches.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, chunk_bytes):
            result = compute(texts)
            for part in [result] if isinstance(result, Mapping) else result:
                yield pa.StructArray.from_arrays(
                    [pa.array(part[f.name], f.type) for f in fields], fields=fields
                )

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_chunks(batches)
        release_memory()

    return F.arrow_udf(process_partition, return_type)(sanitized_text())


def with_text_fields(
    documents: DataFrame,
    compute: ComputeFn,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the fields returned by :func:`apply_text_udf` as columns. Only the text is sent to Python."""
    return with_struct_fields(documents, apply_text_udf(compute, schema, chunk_bytes))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.binary()), np.array([0, len(texts)])), b""
    )
    return joined[0].as_py(), lengths_to_offsets(pc.binary_length(texts).to_numpy())


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one value per segment."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_mask(data: bytes, lookup_table: bytes) -> np.ndarray:
    """Map bytes to a boolean mask using a 256-entry lookup table of zeros and ones."""
    return np.frombuffer(data.translate(lookup_table), bool)


class Words(NamedTuple):
    """The dictionary-encoded words of a chunk of texts, in order."""

    symbols: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array
    bounds: np.ndarray  # text offsets, in words
    starts: np.ndarray  # word start offsets, in bytes
    ends: np.ndarray


def split_words(data: bytes, offsets: np.ndarray, word_bytes: bytes) -> Words:
    """Split each text into words, defined as maximal runs of the bytes flagged in ``word_bytes``."""
    in_word = byte_mask(data, word_bytes)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    words = to_binary_array(
        np.frombuffer(data, np.uint8)[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )
