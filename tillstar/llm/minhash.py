"""Task-local steps of near-duplicate detection: shingling, MinHash signatures and exact Jaccard verification."""

from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tillstar.llm.batches import (
    NON_SPACE,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
    to_utf8_buffer,
)

Counts = TypeVar("Counts", np.ndarray, Column)

_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    data, bounds = to_utf8_buffer(texts)
    words = split_words(data.lower(), bounds, NON_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that shingles never cross text boundaries and a short text still fills one shingle.
    padded = np.zeros(len(words.symbols) + (len(texts) + 1) * width, np.uint64)
    padded[
        np.arange(len(words.symbols)) + offsets_to_segment_ids(words.bounds) * width
    ] = word_hashes[words.symbols]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes *= _SHINGLE_HASH_MULTIPLIER
        hashes += padded[offset : offset - width]
    hashes, n_words = mix64(hashes), np.diff(words.bounds)
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    stops = starts + np.maximum(n_words - width + 1, n_words > 0)
    sorted_shingles = (
        np.sort(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 16-byte digest that identifies a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


class MinHasher:
    """One-permutation hashing (Li et al., 2012) with optimal densification (Shrivastava, 2017) and LSH banding.

    The hash range is split into equal bins, and each bin keeps its minimum shingle hash. An empty bin probes the
    others in a per-bin random order, which is the same for all sets, and copies the first non-empty one.
    """

    def __init__(self, bands: int, rows: int) -> None:
        self._shape, n_bins = (bands, rows), bands * rows
        self._edges = np.array(
            [(bin_idx << 64) // n_bins for bin_idx in range(n_bins)], np.uint64
        )
        # For each (source, target) bin pair, pack the probe rank into the high 16 bits and the source into the low 16.
        probe_keys = mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins)
        np.fill_diagonal(probe_keys, 0)
        self._turns = (
            probe_keys.argsort(axis=0).argsort(axis=0) << 16
            | np.arange(n_bins)[:, None]
        ).astype(np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one hash per bin. ``shingles`` must be sorted and non-empty."""
        bin_starts = shingles.searchsorted(self._edges)
        is_nonempty = bin_starts < np.append(bin_starts[1:], len(shingles))
        return shingles[bin_starts[self._turns[is_nonempty].min(axis=0) & 0xFFFF]]

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket key for each set and band."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        ).reshape(-1, *self._shape)
        keys = mix64(np.arange(self._shape[0]))
        for row in range(self._shape[1]):
            keys = mix64(keys ^ signatures[:, :, row])
        return keys.view(np.int64)


def meets_jaccard_threshold(
    intersection_size: Counts, size_sum: Counts, threshold_pct: int
) -> Counts:
    """Check whether Jaccard similarity is at least ``threshold_pct``, given the intersection and summed set sizes."""
    return 100 * intersection_size >= threshold_pct * (size_sum - intersection_size)


def find_spanning_edges(
    sets: Sequence[np.ndarray], components: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield similar pairs that form a spanning forest over the existing ``components``.

    Each set in turn is a pivot, compared with the later sets in other components, so a cluster of duplicates is
    resolved by its first pivot. A set is pruned if too few of its shingles appear in any other input set, which
    avoids comparing texts that only share a passage.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bounds = lengths_to_offsets(sizes)
    components = components.copy()
    _, shingles, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    n_shared = np.add.reduceat(counts[shingles] > 1, bounds[:-1])
    last_pivot = np.full(len(counts), -1)
    for pivot in range(len(sets)):
        candidates = pivot + np.flatnonzero(components[pivot:] != components[pivot])
        if not len(candidates):
            return
        candidates = candidates[
            meets_jaccard_threshold(
                np.minimum(n_shared[candidates], n_shared[pivot]),
                sizes[candidates] + sizes[pivot],
                threshold_pct,
            )
        ]
        if not len(candidates):
            continue
        last_pivot[shingles[bounds[pivot] : bounds[pivot + 1]]] = pivot
        in_pivot = (
            last_pivot[shingles[concat_ranges(bounds[candidates], sizes[candidates])]]
            == pivot
        )
        intersection_sizes = np.add.reduceat(
            in_pivot, lengths_to_offsets(sizes[candidates])[:-1]
        )
        matches = candidates[
            meets_jaccard_threshold(
                intersection_sizes, sizes[candidates] + sizes[pivot], threshold_pct
            )
        ]
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        yield from ((pivot, other) for other in matches[first_idx].tolist())
        components[np.isin(components, matched_components)] = components[pivot]
