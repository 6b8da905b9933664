"""Keep-first deduplication and detection of new rows for insert-only loads."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import ColumnOrName
from tillstar.operators.joins import (
    broadcast_limit,
    estimate_size_bytes,
    fits_broadcast,
)
from tillstar.scratch import checkpoint
from tillstar.star import Star

# Columns that record arrival order for the feed, a delivery and a CSV scan, respectively.
ARRIVAL_COLUMNS = ("received_at", "line_id", "file_order")

# Each Bloom filter word is broadcast with its index. The word count is capped regardless of the broadcast threshold.
_WORD_BYTES = 16
_MAX_FILTER_WORDS = 1 << 20
# On-disk input bytes per task when counting keys.
_COUNTED_BYTES = 16 << 20


class DuplicateSplit(NamedTuple):
    """A table split into rows with a guaranteed unique key (``single``) and possible duplicates (``suspect``)."""

    single: DataFrame
    suspect: DataFrame

    def first_rows(
        self, key: str | list[str], order_by: Sequence[ColumnOrName] | None = None
    ) -> DataFrame:
        """Deduplicate the whole table like :func:`dedupe_keep_first`. ``key`` must be the key it was split on."""
        return self.single.union(dedupe_keep_first(self.suspect, key, order_by))


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return the arrival order columns, falling back to all columns so that reruns are deterministic."""
    return [name for name in ARRIVAL_COLUMNS if name in df.columns] or df.columns


def dedupe_keep_first(
    df: DataFrame,
    key: str | list[str],
    order_by: Sequence[ColumnOrName] | None = None,
    few_repeats: bool = False,
) -> DataFrame:
    """Return the first row for each key, in arrival order by default.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row per key,
    regardless of the number of duplicates.

    ``few_repeats`` affects only the query plan, not the result. When set, a large Parquet table is eagerly scanned
    for duplicate keys, and only candidate duplicates are sorted and shuffled. ``df`` must be deterministic.
    """
    if few_repeats and (
        split := split_duplicate_candidates(df, [key] if isinstance(key, str) else key)
    ):
        return split.first_rows(key, order_by)
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(*(order_by or get_arrival_columns(df)))
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def _should_rescan(df: DataFrame) -> bool:
    """Return whether a Bloom filter can be broadcast and ``df`` is Parquet-backed and too large to broadcast."""
    if broadcast_limit(df.sparkSession) < _WORD_BYTES or fits_broadcast(df):
        return False
    files = df.inputFiles()
    return bool(files) and all(path.endswith(".parquet") for path in files)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> DuplicateSplit | None:
    """Separate unique rows from possible duplicates, or return None if ``df`` is too small or too costly to rescan.

    Duplicate keys are stored in a size-bounded Bloom filter, with each key setting three bits of one word. As the
    filter fills up, more unique rows become false positives and are treated as candidates.
    """
    if not _should_rescan(df):
        return None
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, estimate_size_bytes(df) // _COUNTED_BYTES
    )
    key_hash = F.xxhash64(*keys).alias("_hash")
    key_counts = (
        df.select(*keys)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    duplicate_hashes = key_counts.filter("_rows > 1").select(key_hash)

    word_index = F.shiftrightunsigned("_hash", 18) % min(
        broadcast_limit(spark) // _WORD_BYTES, _MAX_FILTER_WORDS
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = checkpoint(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )

    probed = df.select("*", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    is_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return DuplicateSplit(
        *(
            probed.filter(cond).drop("_hash", "_word", "_bits")
            for cond in (~is_match, is_match)
        )
    )


def dedupe_by_aggregation(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate like :func:`dedupe_keep_first`, assuming rows with equal ``key`` and ``order_by`` are identical.

    Each column is aggregated separately, which replaces two sorts with a hash aggregation over only the
    columns in use, unless one of them is a string. This is faster for queries that read a few columns and slower
    for full rows.
    """
    value_columns = (name for name in df.columns if name not in (key, order_by))
    return df.groupBy(key).agg(
        *(
            F.expr(f"min_by(`{name}`, `{order_by}`) as `{name}`")
            for name in value_columns
        )
    )


def dedupe_raw_transactions(
    raw: Star, few_repeats: bool = True, split: DuplicateSplit | None = None
) -> Star:
    """Deduplicate the raw sales by transaction ID, keeping the first row. Reuses a ``split`` on that ID if given."""
    if split:
        return raw._replace(sales=split.first_rows("transaction_id"))
    return raw._replace(
        sales=dedupe_keep_first(raw.sales, "transaction_id", few_repeats=few_repeats)
    )


def filter_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``.

    Uses a left outer join because Spark would push an anti join below a preceding deduplication,
    shuffling every duplicate of a hot key to a single task.
    """
    existing_keys = existing.select(key, F.lit(True).alias("_stored"))
    return (
        incoming.join(existing_keys, key, "left")
        .filter("_stored is null")
        .select(*incoming.columns)
    )


def insert_new(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows to append to ``existing``: the first incoming row for each new key."""
    return filter_new_rows(dedupe_keep_first(incoming, key, order_by), existing, key)
