"""Row-level fact-to-dimension joins that handle skewed join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.scratch import checkpoint, materialize

# Keys with fewer rows than this are not worth salting, regardless of their share of the table.
ROWS_PER_SALT = 1000
# Keep salt buckets much smaller than a partition so that hash partitioning distributes them evenly.
_SPLITS_PER_PARTITION = 16
# Maximum on-disk bytes per task for the build side of a shuffle hash join, since the hash table cannot spill.
_HASHED_BYTES = 16 << 20
# Maximum number of rows broadcast from a large dimension, regardless of how well its files compress.
_MAX_HOT_KEYS = 1 << 19


def broadcast_limit(spark: SparkSession) -> int:
    """The most bytes that may be broadcast: the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before adaptive query execution coalesces small partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a file-backed table it is based on the file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the :func:`broadcast_limit`."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join facts to a dimension with unique keys, using a broadcast join if it fits and :func:`salted_join` otherwise.

    ``how`` is "left", "inner" or "left_semi". The columns of ``facts`` come first, in their original order.
    """
    if fits_broadcast(dimension):
        joined = facts.join(F.broadcast(dimension), key, how)
    else:
        joined = salted_join(facts, dimension, key, how, spread_by)
    return joined.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys([*facts.columns, *joined.columns]))
    )


def lookup_with_hot_keys(
    facts: DataFrame, dimension: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Run a left :func:`lookup` against a file-backed dimension, broadcasting its hot keys.

    ``count_column`` is the dimension column holding each key's fact count, and is dropped from the result.

    If the dimension is too large to broadcast, as many of its most frequent keys as fit are broadcast instead. Facts
    with a hot or null key skip the shuffle, so only the long tail is shuffled. ``facts`` must be deterministic.
    """
    attributes = dimension.drop(count_column)
    broadcast_fraction = broadcast_limit(facts.sparkSession) / max(
        estimate_size_bytes(attributes), 1
    )
    threshold = (
        _hot_key_threshold(dimension, count_column, broadcast_fraction)
        if 0 < broadcast_fraction < 1
        else None
    )
    if threshold is None:
        return lookup(facts, attributes, key)
    hot_rows = (
        dimension.filter(F.col(count_column) >= threshold)
        .drop(count_column)
        .withColumn("_busy", F.lit(True))
    )
    probed = facts.join(F.broadcast(hot_rows), key, "left")
    is_hot_or_null = F.isnotnull("_busy") | F.isnull(key)
    long_tail = salted_join(
        probed.filter(~is_hot_or_null).select(*facts.columns), attributes, key
    )
    columns = dict.fromkeys([*facts.columns, *attributes.columns])
    return probed.filter(is_hot_or_null).select(*columns).unionByName(long_tail)


def _hot_key_threshold(
    dimension: DataFrame, count_column: str, max_fraction: float
) -> int | None:
    """Return the lowest fact count reached by at most ``max_fraction`` of the keys, or None if there is none."""
    # The distinct counts sum to at most the number of facts, so the histogram is small enough to collect.
    histogram = dict(dimension.groupBy(count_column).agg(F.count("*")).collect())
    key_budget = min(max_fraction * sum(histogram.values()), _MAX_HOT_KEYS)
    threshold = None
    for count in sorted(filter(None, histogram), reverse=True):
        key_budget -= histogram[count]
        if key_budget < 0:
            break
        threshold = count
    return threshold


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key, including null, in proportion to its row count.

    A pass over the join key finds the hot keys, whose dimension rows are replicated once per salt. Each fact's
    salt is a hash of its partition ID and ``spread_by``, which defaults to the first column. This distributes
    even identical rows and is stable across task retries.

    A key is hot if it exceeds the salt bucket size, a fixed fraction of an average partition. Regardless of table
    size, there are at most 16 hot keys per shuffle partition, so their broadcast is bounded and all of them are salted.

    If the dimension is small enough per partition, a shuffle hash join avoids sorting and spilling the facts.
    """
    counts = facts.groupBy(F.col(key).alias("_hot_key")).count()
    num_buckets = _SPLITS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    bucket_size = F.greatest(
        counts.agg(F.sum("count") / num_buckets).scalar(), F.lit(rows_per_salt)
    )
    hot_keys = checkpoint(
        counts.select(
            "_hot_key", F.ceil(F.col("count") / bucket_size).alias("_salts")
        ).filter("_salts > 1")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return with_salt_counts.fillna(1, "_salts").select(
            *df.columns, F.expr(salt_expr).alias("_salt")
        )

    salted_facts = add_salt(
        facts,
        f"pmod(xxhash64(spark_partition_id(), `{spread_by or facts.columns[0]}`), _salts)",
    )
    salted_dimension = add_salt(dimension, "explode(sequence(0, _salts - 1))")
    if estimate_size_bytes(dimension) <= _HASHED_BYTES * get_shuffle_partitions(
        facts.sparkSession
    ):
        salted_dimension = salted_dimension.hint("shuffle_hash")
    return salted_facts.join(salted_dimension, [key, "_salt"], how).drop("_salt")


def flag_matching_keys(
    facts: DataFrame, keys: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column that is true if a fact's integer ``key`` is in ``keys``. Null keys never match.

    The keys are packed into bitmaps of 64 consecutive values, so many more fit within the broadcast threshold.
    """
    block_id = F.shiftright(key, 6)
    mask = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitmaps = materialize(
        keys.groupBy(block_id.alias("_block")).agg(F.bit_or(mask).alias("_bits")),
        "keys",
    )
    joined = lookup(facts.withColumn("_block", block_id), bitmaps, "_block")
    return joined.withColumn(
        flag, (F.col("_bits").bitwiseAND(mask) != 0).eqNullSafe(True)
    ).drop("_block", "_bits")
