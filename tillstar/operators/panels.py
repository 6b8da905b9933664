"""Aggregated tables that back the dashboard charts.

A panel has one row per ``label``, with ``position`` giving the display order; ties are broken by label. Every panel
accepts either raw sales or pre-aggregated totals from ``summarize`` that include its grouping column, so a single
scan of the sales can feed a whole dashboard. Sales with a null label are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import (
    ColumnOrName,
    as_column,
    percent,
    ratio,
    round_double,
)
from tillstar.functions.dates import DAY_NAMES, SEASONS, day_name, season
from tillstar.functions.features import (
    DISCOUNT_EDGES,
    DISCOUNT_LABELS,
    SIZE_LABELS,
    discount_range,
    margin_band,
    profit_margin_pct,
)
from tillstar.operators.distributions import histogram, median_of
from tillstar.operators.exploration import segment_totals
from tillstar.operators.frames import (
    dedupe_column_names,
    grand_total,
    reindex_by_labels,
    with_position,
)
from tillstar.operators.totals import (
    summarize,
    summarize_non_null_keys,
    fill_null_totals,
)
from tillstar.scratch import checkpoint, materialize

MARGIN_TARGET_PCT = 35

_MEASURES = ("revenue", "profit", "transactions")


def _summarize_by_label(
    df: DataFrame, label: ColumnOrName, *columns: ColumnOrName
) -> DataFrame:
    return summarize_non_null_keys(df, as_column(label).alias("label")).select(
        "label", *columns
    )


def _top_by_revenue(panel: DataFrame, k: int) -> DataFrame:
    return panel.orderBy(F.desc("revenue"), "label").limit(k)


def _avg_margin() -> Column:
    return ratio("margin_sum", "margins").alias("avg_margin")


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, labelled yyyy-MM. ``month`` holds the month's first day for use on a time axis."""
    monthly_totals = summarize_non_null_keys(
        sales, F.trunc("transaction_date", "month").alias("month")
    )
    return with_position(
        monthly_totals.select(
            F.date_format("month", "yyyy-MM").alias("label"), "month", *_MEASURES
        ),
        "month",
    )


def quarterly_trend(sales: DataFrame) -> DataFrame:
    """Aggregate sales by quarter, with labels such as 2023-Q1."""
    date_col = F.col("transaction_date")
    quarterly_totals = summarize_non_null_keys(
        sales, F.year(date_col).alias("year"), F.quarter(date_col).alias("quarter")
    )
    labelled = quarterly_totals.selectExpr(
        "concat(year, '-Q', quarter) as label", "year", "quarter", *_MEASURES
    )
    return with_position(labelled, "year", "quarter")


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sales by weekday, Monday to Sunday. Days without sales have null measures."""
    return reindex_by_labels(
        _summarize_by_label(sales, day_name("transaction_date"), *_MEASURES), DAY_NAMES
    )


def season_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate all sales into the four seasons, Spring to Winter. Seasons without sales have null measures."""
    return reindex_by_labels(
        _summarize_by_label(sales, season(F.month("transaction_date")), *_MEASURES),
        SEASONS,
    )


def _summarize_products(
    master: DataFrame, label: str, target: int = MARGIN_TARGET_PCT
) -> DataFrame:
    margin = profit_margin_pct("profit", "revenue")
    return _summarize_by_label(
        master,
        label,
        "revenue",
        "profit",
        "units_sold",
        "transactions",
        ratio("price_sum", "prices").alias("avg_price"),
        margin.alias("margin_pct"),
        margin_band(margin).alias("band"),
        F.lit(target).alias("target_pct"),
    )


def category_revenue(master: DataFrame) -> DataFrame:
    """Return category totals in ascending order of revenue."""
    return with_position(_summarize_products(master, "category"), "revenue", "label")


def category_margin(master: DataFrame, target: int = MARGIN_TARGET_PCT) -> DataFrame:
    """Return categories by descending margin (total profit / total revenue), with the margin band and target."""
    return with_position(
        _summarize_products(master, "category", target),
        F.desc_nulls_last("margin_pct"),
        "label",
    )


def top_product_revenue(master: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` product names by revenue, in ascending order for a horizontal bar chart."""
    return with_position(
        _top_by_revenue(_summarize_products(master, "product_name"), k),
        "revenue",
        "label",
    )


def price_vs_profit(master: DataFrame) -> DataFrame:
    """Return the mean selling price, profit and units sold for each product name."""
    return with_position(_summarize_products(master, "product_name"), "label")


def region_revenue(master: DataFrame) -> DataFrame:
    """Return regions by descending revenue, with their unrounded share of transactions."""
    share = percent("transactions", grand_total("transactions")).alias("share_pct")
    return with_position(
        _summarize_by_label(master, "region", *_MEASURES, share),
        F.desc("revenue"),
        "label",
    )


def region_transaction_share(master: DataFrame) -> DataFrame:
    """Return regions in name order, with their share of transactions rounded to one decimal place."""
    share = round_double(percent("transactions", grand_total("transactions")), 1).alias(
        "share_pct"
    )
    return with_position(
        _summarize_by_label(master, "region", "transactions", share), "label"
    )


def top_stores(master: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` store names by revenue."""
    return with_position(
        _top_by_revenue(_summarize_by_label(master, "store_name", *_MEASURES), k),
        F.desc("revenue"),
        "label",
    )


def region_category_cells(master: DataFrame) -> DataFrame:
    """Return one row per region and category combination, filling those without sales with 0."""
    region_cells = (
        summarize_non_null_keys(master, F.col("region").alias("label"), "category")
        .groupBy("label")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("category", F.struct(*_MEASURES)))
            ).alias("cells")
        )
    )
    all_categories = F.array_distinct(
        F.flatten(F.collect_list(F.map_keys("cells")).over(Window.partitionBy()))
    )
    grid = (
        region_cells.withColumn("categories", all_categories)
        .select("label", "cells", F.explode("categories").alias("category"))
        .selectExpr(
            "label",
            "category",
            *(f"cells[category].{name} as {name}" for name in _MEASURES),
        )
    )
    return with_position(grid.fillna(0), "label", "category")


def region_category_matrix(
    master: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Pivot revenue to one row per region and one column per category. Defaults to the categories with sales."""
    cells = summarize_non_null_keys(master, "region", "category").select(
        "region", "category", "revenue"
    )
    if categories is None:
        pivoted = checkpoint(cells).groupBy("region").pivot("category").max("revenue")
    else:
        pivoted = (
            cells.groupBy("region").pivot("category", list(categories)).max("revenue")
        )
    return (
        pivoted.toDF(*dedupe_column_names(pivoted.columns)).fillna(0).orderBy("region")
    )


def segment_revenue(master: DataFrame) -> DataFrame:
    """Return customer segments by descending revenue, with their distinct buyer count and unrounded buyer share."""
    share = percent("buyers", grand_total("buyers")).alias("buyer_share_pct")
    label = F.col("customer_segment").alias("label")
    segments = segment_totals(master).select(
        label, "transactions", "revenue", "buyers", share
    )
    return with_position(segments, F.desc("revenue"), "label")


def segment_customer_share(master: DataFrame) -> DataFrame:
    """Return each segment's share of distinct buyers, rounded to one decimal place."""
    return customer_share_from_segments(segment_revenue(master))


def customer_share_from_segments(segments: DataFrame) -> DataFrame:
    """Derive :func:`segment_customer_share` from an existing :func:`segment_revenue` panel."""
    return segments.select(
        "position",
        "label",
        "buyers",
        round_double("buyer_share_pct", 1).alias("buyer_share_pct"),
    )


def size_distribution(sales: DataFrame) -> DataFrame:
    """Count sales by transaction size, Small to Very Large. Sizes without sales have a null count."""
    return reindex_by_labels(
        _summarize_by_label(sales, "transaction_size", "transactions"), SIZE_LABELS
    )


def lifetime_value_histogram(customers: DataFrame, bins: int = 30) -> DataFrame:
    """Build an equal-width histogram of non-null customer ``lifetime_value``, with the exact median."""
    counts = materialize(
        customers.groupBy("lifetime_value").agg(F.count("*").alias("customers")),
        "values",
    )
    median = median_of(counts, "lifetime_value", "customers")
    return histogram(counts, "lifetime_value", "customers", bins).withColumn(
        "median_value", median
    )


def discount_distribution(
    sales: DataFrame, edges: Sequence[float] = DISCOUNT_EDGES
) -> DataFrame:
    """Count sales by discount range. Ranges without sales have a count of 0."""
    range_counts = _summarize_by_label(
        sales, discount_range("discount_pct", edges), "transactions"
    )
    return reindex_by_labels(range_counts, DISCOUNT_LABELS).fillna(0)


def overall_margin(sales: DataFrame) -> DataFrame:
    """Return the baseline for discount ranges: one row labelled All with transactions, revenue and mean margin."""
    totals = fill_null_totals(summarize(sales))
    return totals.select(
        F.expr("1 as position"),
        F.expr("'All' as label"),
        "transactions",
        "revenue",
        _avg_margin(),
    )


def discount_impact(
    sales: DataFrame, edges: Sequence[float] = DISCOUNT_EDGES
) -> DataFrame:
    """Return transactions, revenue and mean margin per discount range, along with the overall mean margin."""
    totals = summarize(sales, discount_range("discount_pct", edges).alias("label"))
    range_totals = checkpoint(
        totals.select("label", "transactions", "revenue", "margin_sum", "margins")
    )
    return (
        reindex_by_labels(
            range_totals.select("label", "transactions", "revenue", _avg_margin()),
            DISCOUNT_LABELS,
        )
        .fillna(0, ["transactions", "revenue"])
        .withColumn(
            "overall_avg_margin", summarize(range_totals).select(_avg_margin()).scalar()
        )
    )


def payment_revenue(sales: DataFrame) -> DataFrame:
    """Return payment method totals in ascending order of revenue."""
    return with_position(
        _summarize_by_label(
            sales, "payment_method", "transactions", "revenue", _avg_margin()
        ),
        "revenue",
        "label",
    )


def margin_histogram(sales: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram of non-null ``profit_margin_pct``, with the mean."""
    counts = checkpoint(
        summarize_non_null_keys(sales, "profit_margin_pct").select(
            "profit_margin_pct", "transactions"
        )
    )
    mean = counts.selectExpr(
        "sum(profit_margin_pct * transactions) / sum(transactions)"
    ).scalar()
    return histogram(counts, "profit_margin_pct", "transactions", bins).withColumn(
        "mean_margin", mean
    )
