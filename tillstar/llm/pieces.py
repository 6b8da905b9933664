"""Split texts at pre-tokenization boundaries so that each distinct piece is tokenized only once."""

import os
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    to_binary_array,
    lengths_to_offsets,
    byte_mask,
    iter_chunks,
    concat_ranges,
    to_utf8_buffer,
)

# Larger chunks have a lower fraction of distinct pieces, so deduplication saves more work.
TOKENIZER_CHUNK_BYTES = 16 << 20

_VISIBLE, _LETTERS, _GAPS, _MARKS = (
    bytes(byte in charset for byte in range(256))
    for charset in (range(0x21, 0x7F), string.ascii_letters.encode(), b" \n", b".,;:!?")
)
# UTF-8 lead bytes for U+00C0 to U+07FF: two-byte characters, none of which is whitespace.
_TWO_BYTE_LEAD_MASK = bytes(0xC3 <= byte <= 0xDF for byte in range(256))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class Pieces(NamedTuple):
    """Texts as dictionary-encoded sequences of pieces, stored in chunks of a few texts each."""

    distinct: pa.Array
    symbols: list[np.ndarray]  # per chunk, each piece's index into ``distinct``
    bounds: list[np.ndarray]  # per chunk, each text's offsets, measured in pieces

    def expand(
        self, token_ids: np.ndarray, token_offsets: np.ndarray
    ) -> Iterator[pa.ListArray]:
        """Yield each text's token ids, one chunk at a time, given the token ids of each distinct piece."""
        token_counts = np.diff(token_offsets)
        for piece_indices, text_offsets in zip(self.symbols, self.bounds):
            counts = token_counts[piece_indices]
            yield to_list_array(
                token_ids[concat_ranges(token_offsets[piece_indices], counts)],
                lengths_to_offsets(counts)[text_offsets],
            )


def split_into_pieces(texts: pa.Array) -> Pieces:
    """Split between a visible character and a space or newline, and between an ASCII letter and any of ``.,;:!?``.

    Common pre-tokenizer patterns never match across these boundaries, and Unicode normalization never crosses them.
    """
    piece_chunks, piece_offsets = [], []
    for chunk in iter_chunks([texts], CHUNK_BYTES):
        data, text_offsets = to_utf8_buffer(chunk)
        is_visible = byte_mask(data, _VISIBLE) | np.roll(
            byte_mask(data, _TWO_BYTE_LEAD_MASK), 1
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & byte_mask(data, _GAPS)[1:]
        is_boundary[1:-1] |= (
            byte_mask(data, _LETTERS)[:-1] & byte_mask(data, _MARKS)[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        piece_chunks.append(to_binary_array(data, boundaries))
        piece_offsets.append(np.searchsorted(boundaries, text_offsets))
    encoded = pa.concat_arrays(piece_chunks).dictionary_encode()
    piece_indices = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(chunk) for chunk in piece_chunks[:-1]], dtype=int),
    )
    return Pieces(
        encoded.dictionary.cast(pa.large_string()), piece_indices, piece_offsets
    )


def stays_whole(token: str) -> bool:
    """Return whether a literally matched token is never split by :func:`split_into_pieces`."""
    return len(split_into_pieces(pa.array([token])).symbols[0]) == 1
