"""Recency, frequency and monetary (RFM) scoring of buyers from 1 to 4 by quartile.

Each measure has three cutoffs, and a buyer's quartile is one plus the number of cutoffs strictly below their
value. Equal recency or monetary values get the same score. Frequency ties are common, so they are broken by
customer id, giving four equal-sized groups. Only the nine cutoffs are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.frames import grand_total, with_position
from tillstar.operators.ordering import add_running_totals
from tillstar.operators.totals import summarize, fill_null_totals
from tillstar.scratch import checkpoint, materialize

_QUARTILES = (1, 2, 3)


def rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute recency (days), frequency (line items) and monetary value for each customer id with sales.

    Recency is relative to the day after the latest sale overall, and is null if all of a buyer's dates are null.
    The result is backed by a materialized table, so it is cheap to read repeatedly.
    """
    totals = fill_null_totals(summarize(sales, "customer_id"))
    buyer_totals = materialize(
        totals.select("customer_id", "last_date", "transactions", "revenue"), "buyers"
    )
    latest_date = F.lit(buyer_totals.agg(F.max("last_date")).first()[0])
    return buyer_totals.filter("customer_id is not null").select(
        "customer_id",
        (F.datediff(latest_date, "last_date") + 1).alias("recency"),
        F.col("transactions").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )


def _assign_rfm_scores(
    metrics: DataFrame,
    recency: Sequence,
    frequency: Sequence[tuple],
    monetary: Sequence,
) -> DataFrame:
    """Assign scores from quartile cutoffs. The ``frequency`` cutoffs are (frequency, customer id) pairs."""

    def compute_quartile(above_cutoff_flags: Sequence[Column]) -> Column:
        return sum((flag.cast("int") for flag in above_cutoff_flags), F.lit(1))

    frequency_col = F.col("frequency")
    customer_id = F.col("customer_id")
    recency_quartile = compute_quartile(
        [F.col("recency") > cutoff for cutoff in recency]
    )
    return metrics.withColumns(
        {
            "r_score": F.when(F.col("recency").isNotNull(), 5 - recency_quartile),
            "f_score": compute_quartile(
                [
                    (frequency_col > cutoff)
                    | ((frequency_col == cutoff) & (customer_id > cutoff_id))
                    for cutoff, cutoff_id in frequency
                ]
            ),
            "m_score": compute_quartile(
                [F.col("monetary") > cutoff for cutoff in monetary]
            ),
        }
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Compute exact R, F and M scores and combine them into the three-digit ``rfm_score``.

    A value exceeds an interpolated quartile if and only if it exceeds the lower interpolation endpoint,
    so the cutoffs are the values at three ranks. A single distributed ranking finds all nine.
    """
    metrics = rfm_metrics(sales)
    unpivoted = metrics.selectExpr("""stack(3,
            'recency', cast(recency as decimal(28,2)), 0L,
            'frequency', cast(frequency as decimal(28,2)), customer_id,
            'monetary', monetary, 0L) as (measure, value, tie)""")
    counts = (
        unpivoted.filter("value is not null").groupBy("measure", "value", "tie").count()
    )
    cutoff_rows = (
        add_running_totals(
            counts, ["value", "tie"], {"rank": F.col("count")}, by=["measure"]
        )
        .withColumn("quarter", F.explode(F.lit(list(_QUARTILES))))
        .filter("quarter * (rank_overall - 1) div 4 between rank - count and rank - 1")
        .collect()
    )
    scores = _assign_rfm_scores(
        metrics,
        recency=[int(row.value) for row in cutoff_rows if row.measure == "recency"],
        frequency=[
            (int(row.value), row.tie)
            for row in cutoff_rows
            if row.measure == "frequency"
        ],
        monetary=[row.value for row in cutoff_rows if row.measure == "monetary"],
    )
    return scores.withColumn(
        "rfm_score", F.expr("string(r_score * 100 + f_score * 10 + m_score)")
    )


def approx_rfm_scores(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute RFM scores using quantile sketches for the recency and monetary cutoffs.

    Each cutoff's rank error is at most ``1 / accuracy`` of the buyer count, plus one. The frequency cutoffs
    are exact, because sketches store doubles, which cannot distinguish large ids. Only the ids of buyers
    at the three cutoff frequencies are sorted.
    """
    metrics = rfm_metrics(sales)
    # Distinct frequencies sum to at most the number of sales, so there are few enough for an unpartitioned window.
    cutoff_positions = checkpoint(
        metrics.groupBy("frequency")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "before",
            F.sum("buyers").over(Window.orderBy("frequency")) - F.col("buyers"),
        )
        .withColumn("everyone", grand_total("buyers"))
        .withColumn("quarter", F.explode(F.lit(list(_QUARTILES))))
        .withColumn("place", F.expr("(quarter * everyone + 3) div 4 - before"))
        .filter("place between 1 and buyers")
        .select("frequency", "place")
    )
    tied_buyers = metrics.select("frequency", "customer_id").join(
        F.broadcast(cutoff_positions), "frequency", "left_semi"
    )
    ranked = add_running_totals(
        tied_buyers, ["customer_id"], {"place": F.lit(1)}, by=["frequency"]
    )
    frequency_cutoffs = (
        ranked.join(F.broadcast(cutoff_positions), ["frequency", "place"])
        .select("frequency", "customer_id")
        .collect()
    )
    percentiles = [quartile / 4 for quartile in _QUARTILES]
    percentile_exprs = (
        F.percentile_approx(name, percentiles, accuracy)
        for name in ("recency", "monetary")
    )
    recency_cutoffs, monetary_cutoffs = metrics.agg(*percentile_exprs).first()
    return _assign_rfm_scores(
        metrics, recency_cutoffs or [], frequency_cutoffs, monetary_cutoffs or []
    )


def rfm_distribution(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most common ``rfm_score`` values in the output of :func:`rfm_scores`."""
    score_counts = (
        scores.filter("rfm_score is not null")
        .groupBy("rfm_score")
        .agg(F.count("*").alias("customers"))
    )
    return with_position(score_counts, F.desc("customers"), "rfm_score").limit(k)
