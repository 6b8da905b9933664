"""Vectorized byte-pair encoding (BPE) using an index of pair occurrences, and decoding.

Each task concatenates the distinct words of its texts into a linked list of symbols and indexes the positions of
every mergeable adjacent pair. Merges are applied in ascending rank order, each at all of its positions in one
step, and newly formed pairs are added to the index. Partitions are processed in chunks to bound memory usage.
"""

import heapq
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.batches import (
    with_text_fields,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
)
from tillstar.llm.columns import with_struct_fields
from tillstar.llm.pieces import TOKENIZER_CHUNK_BYTES, split_into_pieces, stays_whole

# Sentinel that separates words and replaces a symbol that was merged into its predecessor.
_NO_SYMBOL = -1
_INDEX_BATCH_SIZE = 1 << 18


class WordBPE(NamedTuple):
    """A byte-level BPE model that uses an end-of-word suffix and drops whitespace."""

    tokens: pa.Array  # indexed by token id
    alphabet: (
        np.ndarray
    )  # indexed by code point: (id within a word, id at the end of a word)
    merges: np.ndarray  # indexed by rank: (left id, right id, merged id)
    special: dict[str, int]
    splitter: (
        Tokenizer  # has no vocabulary; used only for normalization and pre-tokenization
    )


def load_word_bpe(path: str) -> WordBPE:
    """Load a ``tokenizer.json``. Raise ``ValueError`` if :class:`WordBPE` does not support its configuration."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    added_tokens = config["added_tokens"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "single_word",
        "lstrip",
        "rstrip",
        "normalized",
    )
    has_unsupported_option = any(
        section.get(option) for section in (model, *added_tokens) for option in options
    )
    if (
        has_unsupported_option
        or config["decoder"]
        or not (model.get("end_of_word_suffix") and config["pre_tokenizer"])
    ):
        raise ValueError(
            f"{path} is not a plain BPE with word ends and without a decoder"
        )

    special = {token["content"]: token["id"] for token in added_tokens}
    ids = model["vocab"] | special
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)
    splitter_config = config | {
        "added_tokens": [],
        "model": model | {"vocab": {}, "merges": []},
    }
    splitter = Tokenizer.from_str(json.dumps(splitter_config))
    characters = [character for character in ids if len(character) == 1]
    is_byte_level = [
        word for word, _ in splitter.pre_tokenizer.pre_tokenize_str("a, é")
    ] == ["a", ",", "Ã©"]
    if not (
        is_byte_level and len(characters) == 256 and all(map(stays_whole, special))
    ):
        raise ValueError(f"{path} does not split text into byte-level words")
    # Applying a merge at all positions at once matches sequential BPE only if no two merges produce the same token.
    if len(set(merges[:, 2])) < len(merges):
        raise ValueError(f"{path} makes some token by more than one merge")

    alphabet = np.zeros((ord(max(characters)) + 1, 2), np.int32)
    for character in characters:
        alphabet[ord(character)] = (
            ids[character],
            ids[character + model["end_of_word_suffix"]],
        )
    id_to_token = {token_id: token for token, token_id in ids.items()}
    return WordBPE(
        pa.array(map(id_to_token.get, range(max(id_to_token) + 1))),
        alphabet,
        merges,
        special,
        splitter,
    )


def encode(
    documents: DataFrame,
    bpe: WordBPE,
    with_decoded: bool = False,
    chunk_bytes: int = TOKENIZER_CHUNK_BYTES,
) -> DataFrame:
    """Append ``token_ids``, matching the tokenizers library's output without truncation, padding or added tokens.

    Special tokens that appear in the text are encoded as their ids. Empty or null text produces no ids.
    ``with_decoded`` also appends the output of :func:`decode` without a second round trip to Python.
    """
    broadcast_bpe = documents.sparkSession.sparkContext.broadcast(tuple(bpe))

    def encode_chunk(texts: pa.Array) -> Iterator[dict]:
        model = WordBPE(*broadcast_bpe.value)
        pieces = split_into_pieces(texts)
        for ids in pieces.expand(*_encode_pieces(pieces.distinct, model)):
            yield {
                "token_ids": ids,
                "decoded": _join_tokens(ids, model.tokens) if with_decoded else None,
            }

    return with_text_fields(
        documents,
        encode_chunk,
        "token_ids array<int>" + ", decoded string" * with_decoded,
        chunk_bytes,
    )


def decode(df: DataFrame, bpe: WordBPE) -> DataFrame:
    """Append ``decoded``: the tokens for ``token_ids`` joined by spaces, including end-of-word suffixes.

    This matches the tokenizers library's output when no decoder is configured. Null and unknown ids are skipped,
    and a null array is treated as empty.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(bpe.tokens)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _join_tokens(ids, broadcast_tokens.value)

    valid_ids = F.filter(
        F.coalesce("token_ids", F.array()),
        lambda token_id: token_id.between(0, len(bpe.tokens) - 1),
    )
    return with_struct_fields(
        df, F.struct(F.arrow_udf(decode_batch, "string")(valid_ids).alias("decoded"))
    )


def apply_merges(symbols: np.ndarray, merges: np.ndarray) -> None:
    """Apply BPE merges in place. Negative sentinels delimit words and replace the right symbol of each merged pair."""
    next_pos = np.arange(1, len(symbols) + 1)
    prev_pos = np.arange(-1, len(symbols) - 1)
    merge_keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
    ranks = np.argsort(merge_keys)
    sorted_keys = np.append(merge_keys[ranks], np.iinfo(np.int64).max)
    occurrences, rank_heap = defaultdict(list), []

    def index_pairs(positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at these positions by merge rank."""
        pairs = symbols[positions].astype(np.int64) << 32 | symbols[next_pos[positions]]
        key_indices = sorted_keys.searchsorted(pairs)
        is_mergeable = sorted_keys[key_indices] == pairs
        entries = ranks[key_indices[is_mergeable]] << 32 | positions[is_mergeable]
        entries.sort()
        pair_ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = run_start_mask(pair_ranks).nonzero()[0].tolist()
        for rank, start, stop in zip(
            pair_ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in occurrences:
                heapq.heappush(rank_heap, rank)
            occurrences[rank].append(positions[start:stop])

    for start in range(0, len(symbols), _INDEX_BATCH_SIZE):
        index_pairs(
            start + np.flatnonzero(symbols[start : start + _INDEX_BATCH_SIZE] >= 0)
        )
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left, right, merged = merges[rank].tolist()
        # Entries are not removed when a neighbor merges, so filter out stale ones here.
        left_pos = np.concatenate(occurrences.pop(rank))
        left_pos = left_pos[
            (symbols[left_pos] == left) & (symbols[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            continue
        if left == right:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            left_pos = np.unique(left_pos)
            idx = np.arange(len(left_pos))
            left_pos = left_pos[
                (
                    idx
                    - np.maximum.accumulate(
                        idx * (prev_pos[left_pos] != np.roll(left_pos, 1))
                    )
                )
                % 2
                == 0
            ]
        right_pos = next_pos[left_pos]
        symbols[left_pos], symbols[right_pos] = merged, _NO_SYMBOL
        next_pos[left_pos] = successors = next_pos[right_pos]
        prev_pos[successors] = left_pos
        predecessors = prev_pos[left_pos]
        index_pairs(
            np.concatenate([left_pos, predecessors[symbols[predecessors] != merged]])
        )


def _encode_pieces(pieces: pa.Array, bpe: WordBPE) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all pieces and each piece's offsets into them."""
    normalize = (
        bpe.splitter.normalizer.normalize_str if bpe.splitter.normalizer else str
    )
    pre_tokenize = bpe.splitter.pre_tokenizer.pre_tokenize_str
    split_on_special = re.compile(
        f"({'|'.join(map(re.escape, sorted(bpe.special, reverse=True))) or '(?!)'})"
    ).split
    # Special tokens come first, keyed by token id. Words follow in order of first occurrence.
    word_to_index = {
        token_id: index for index, token_id in enumerate(bpe.special.values())
    }
    words, offsets = array("q"), array("q", [0])
    for piece in pieces.to_pylist():
        for part in split_on_special(piece):
            if part in bpe.special:
                words.append(word_to_index[bpe.special[part]])
            else:
                for word, _ in pre_tokenize(normalize(part)):
                    words.append(word_to_index.setdefault(word, len(word_to_index)))
        offsets.append(len(words))

    ids, counts = _encode_words(list(word_to_index)[len(bpe.special) :], bpe)
    ids = np.concatenate([np.fromiter(bpe.special.values(), np.int32), ids])
    counts = np.concatenate([np.ones(len(bpe.special), int), counts])
    words = np.asarray(words)
    return (
        ids[concat_ranges(lengths_to_offsets(counts)[words], counts[words])],
        lengths_to_offsets(counts[words])[np.asarray(offsets)],
    )


def _encode_words(words: list[str], bpe: WordBPE) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and each word's token count."""
    code_points = np.frombuffer(
        "\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32
    )
    separator_pos = np.flatnonzero(code_points == 0)
    symbols = bpe.alphabet[code_points, 0]
    symbols[separator_pos[1:] - 1] = bpe.alphabet[code_points[separator_pos[1:] - 1], 1]
    symbols[separator_pos] = _NO_SYMBOL
    apply_merges(symbols, bpe.merges)
    token_pos = np.flatnonzero(symbols != _NO_SYMBOL)
    return symbols[token_pos], np.diff(np.searchsorted(token_pos, separator_pos))


def _join_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    return pc.binary_join(
        to_list_array(
            tokens.take(ids.flatten()),
            lengths_to_offsets(ids.value_lengths().to_numpy()),
        ),
        " ",
    )
