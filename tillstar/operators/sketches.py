"""Approximate aggregations using mergeable sketches, whose size does not grow with the number of sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.distributions import fences


def approx_amount_quartiles(
    sales: DataFrame, accuracy: int = 1000, k: float = 1.5
) -> DataFrame:
    """Estimate amount quartiles and IQR outlier bounds per store, with relative rank error up to ``1 / accuracy``."""
    return (
        sales.dropna(subset=["store_id", "total_amount"])
        .groupBy("store_id")
        .agg(
            F.count("*").alias("amounts"),
            F.percentile_approx(
                F.col("total_amount").cast("double"), [0.25, 0.5, 0.75], accuracy
            ).alias("found"),
        )
        .selectExpr(
            "store_id",
            "amounts",
            "found[0] as q1",
            "found[1] as median",
            "found[2] as q3",
        )
        .withColumns(fences(F.col("q1"), F.col("q3"), k))
    )


def approx_distinct_buyers(sales: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct buyers per store and month, per store, per month and overall, as indicated by ``level``.

    Sales are aggregated once into HyperLogLog sketches of ``2 ** precision`` buckets, which are merged for
    the coarser grouping levels. The default precision has a standard error of about 1%.
    """
    sketches = (
        sales.dropna(subset=["store_id", "customer_id", "transaction_date"])
        .groupBy("store_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
    )
    return (
        sketches.cube("store_id", "month")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'store_month', 'store', 'month', 'total') as level"
            ),
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("level", "store_id", "month", "transactions", "buyers")
    )
