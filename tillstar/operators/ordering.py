"""Global ranks and running totals that avoid a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import ColumnOrName
from tillstar.scratch import checkpoint

# Hash buckets per requested key, enough to make collisions among the lowest keys rare.
_BUCKETS_PER_KEY = 16


def prefilter_lowest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return all rows for the ``n`` lowest non-null keys, and possibly a few more keys, without shuffling the table.

    Keys are hashed into a fixed number of buckets, and each task emits only the min and max per bucket. The minima
    are distinct keys, so the ``n``-th lowest is an upper bound on the ``n``-th key. That bound then filters the scan.
    """
    buckets = df.groupBy(F.pmod(F.xxhash64(key), F.lit(_BUCKETS_PER_KEY * max(n, 1))))
    bucket_bounds = buckets.agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    ).filter("low is not null")
    upper_bound = (
        bucket_bounds.orderBy("low")
        .limit(n)
        .selectExpr(f"if(count(*) < {n}, max(high), max(low))")
    )
    return df.filter(F.col(key) <= upper_bound.scalar())


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a grand total ``<name>_overall`` for each entry in ``sums``.

    ``order_by`` must define a total order; summing ``lit(1)`` then gives each row's rank. ``by`` lists non-null,
    low-cardinality grouping columns, and the totals restart for each group.

    Rows are range-partitioned into partitions of similar size. Each partition is summed independently and offset
    by the totals of the preceding partitions. Only these offsets, one row per partition, are broadcast.
    Range boundaries are sampled, so a checkpoint keeps them consistent across both reads and across task retries.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_range"]

    range_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *partition_keys,
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in sums
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_overall") for name in sums),
        )
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
        )
        .join(F.broadcast(offsets), partition_keys)
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in sums})
        .drop("_range", *(f"_before_{name}" for name in sums))
    )
