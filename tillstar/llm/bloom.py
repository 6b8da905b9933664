"""Bloom filters built with Spark, and filter cascades for exact membership tests over a known universe of keys."""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    to_utf8_buffer,
)
from tillstar.scratch import materialize

# Levels after the first have a false positive rate of 1/256, so a few levels suffice for any key set.
_DEEP_LEVEL_PROBES = 8
_BITS_PER_PROBE = 1 / math.log(2)


def digest(key: Column) -> Column:
    """Return the 16-byte MD5 digest that identifies a key in the filters."""
    return F.unhex(F.md5(key))


class BloomFilter:
    """A broadcast Bloom filter of at most ``max_bytes``, built from the ``digest`` column of ``size`` rows.

    The false positive rate is about one in ``2 ** probes``, or higher when capped by ``max_bytes``.
    """

    def __init__(
        self, keys_df: DataFrame, size: int, probes: int, max_bytes: int, seed: int = 0
    ) -> None:
        self.words = max(
            1, min(math.ceil(size * probes * _BITS_PER_PROBE / 64), max_bytes // 8)
        )
        self.probes = max(
            1, min(probes, round(64 * self.words / _BITS_PER_PROBE / max(size, 1)))
        )
        self.seed = seed
        masks_df = keys_df.select("digest").mapInArrow(
            self._marks, "word int, mask long"
        )
        merged = masks_df.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
        bits = np.zeros(self.words, np.int64)
        bits[merged["word"].to_numpy()] = merged["mask"].to_numpy()
        self.bits = keys_df.sparkSession.sparkContext.broadcast(bits)

    def passes(self, digests: pa.Array) -> np.ndarray:
        """Test each digest for membership. Return True for all inserted keys and for false positives."""
        matches = np.ones(len(digests), bool)
        for word, mask in self._places(digests):
            matches &= (self.bits.value[word] & mask) != 0
        return matches

    def admits(self, digests: Column) -> Column:
        """Apply :meth:`passes` as a Column predicate."""

        def might_contain(values: pa.Array) -> pa.Array:
            return pa.array(self.passes(values))

        return F.arrow_udf(might_contain, "boolean")(digests)

    def _places(self, digests: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        high, low = (
            np.frombuffer(to_utf8_buffer(digests)[0], np.uint64).reshape(-1, 2).T
        )
        state = mix64(high + np.uint64(self.seed))
        for _ in range(self.probes):
            state = mix64(state ^ low)
            bit_index = (state % np.uint64(64 * self.words)).astype(np.int64)
            yield bit_index >> 6, 1 << (bit_index & 63)

    def _marks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, mask in self._places(batch["digest"]):
                yield pa.record_batch({"word": word.astype(np.int32), "mask": mask})


def estimate_cascade_bytes(num_keys: int, universe_size: int) -> int:
    """Estimate the size of a cascade for ``num_keys`` keys. It grows logarithmically with ``universe_size``."""
    return math.ceil(
        num_keys
        * (_first_level_probes(num_keys, universe_size) + _DEEP_LEVEL_PROBES + 1)
        * _BITS_PER_PROBE
        / 8
    )


def build_cascade(
    keys_df: DataFrame, universe_df: DataFrame, universe_size: int, max_bytes: int
) -> list[BloomFilter]:
    """Build a filter cascade that identifies exactly which ``digest`` values of ``universe_df`` are in ``keys_df``.

    Level 1 holds ``keys_df``, level 2 holds level 1's false positives from ``universe_df``, level 3 holds level 2's
    false positives from ``keys_df``, and so on until a level has none (Larisch et al., 2017). The universe is
    scanned once, and only keys that pass the first filter are shuffled. No level exceeds ``max_bytes``.
    """
    size = keys_df.count()
    levels = [
        BloomFilter(keys_df, size, _first_level_probes(size, universe_size), max_bytes)
    ]
    candidates_df = universe_df.filter(levels[0].admits(F.col("digest"))).select(
        "digest", F.lit(False).alias("listed")
    )
    labeled_df = (
        candidates_df.union(keys_df.select("digest", F.lit(True)))
        .groupBy("digest")
        .agg(F.max("listed").alias("listed"))
    )
    labeled_df = materialize(labeled_df, "cascade")
    inserted_df = labeled_df.filter("listed")
    false_positives_df = labeled_df.filter("not listed")
    for seed in count(1):
        if not (size := false_positives_df.count()):
            return levels
        levels.append(
            BloomFilter(false_positives_df, size, _DEEP_LEVEL_PROBES, max_bytes, seed)
        )
        inserted_df, false_positives_df = false_positives_df, inserted_df.filter(
            levels[-1].admits(F.col("digest"))
        )


def cascade_contains(levels: Sequence[BloomFilter], digests: Column) -> Column:
    """Test each digest in an array for membership. A member passes an odd number of consecutive levels."""

    def check_membership(digest_lists: pa.Array) -> pa.Array:
        keys = digest_lists.flatten()
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in levels:
            candidates = candidates[level.passes(keys.take(candidates))]
            is_member[candidates] ^= True
        return to_list_array(
            is_member, lengths_to_offsets(digest_lists.value_lengths().to_numpy())
        )

    return F.arrow_udf(check_membership, "array<boolean>")(digests)


def _first_level_probes(num_keys: int, universe_size: int) -> int:
    """Return a probe count high enough that the first level has fewer false positives than keys."""
    return max(_DEEP_LEVEL_PROBES, (universe_size // max(num_keys, 1)).bit_length())
