"""Queries for the five dashboards and their individual panels."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import join
from tillstar.operators import panels
from tillstar.operators.cleaning import add_features
from tillstar.operators.dedupe import dedupe_raw_transactions
from tillstar.operators.entities import customer_metrics, with_category
from tillstar.operators.frames import union_by_name
from tillstar.operators.totals import join_sales_totals, summarize
from tillstar.plans import dashboards
from tillstar.queries import resolve_output_folder
from tillstar.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_STORES,
    LONG,
    TEXT,
    TOTAL,
    TableSpec,
    schema_of,
)
from tillstar.sources.outputs import read_saved
from tillstar.sources.raw import read_raw, read_raw_table, read_sales, read_star
from tillstar.star import Star


def _read_cleaned_star(spark: SparkSession, data_dir: str) -> Star:
    star = read_star(spark, data_dir)
    return star._replace(sales=add_features(star.sales))


def _read_dimension_totals(
    spec: TableSpec, spark: SparkSession, data_dir: str
) -> DataFrame:
    return join_sales_totals(
        read_sales(spark, data_dir), read_raw_table(spark, data_dir, spec), spec.key
    )


def dashboard_revenue_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish revenue and profit by month, quarter, weekday and season."""
    return dashboards.revenue_trends(
        read_star(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def dashboard_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish category revenue and margin, the top ten products, and price versus profit."""
    return dashboards.products(
        read_star(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def dashboard_geography(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish revenue and transaction share by region, the top ten stores, and the region-by-category matrix."""
    return dashboards.geography(
        read_star(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def dashboard_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish revenue and buyer counts by segment, sales by size, and the lifetime value histogram."""
    return dashboards.customers(
        _read_cleaned_star(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def dashboard_discounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish sales and margin by discount range, revenue by payment method, and the margin histogram."""
    return dashboards.discounts(
        _read_cleaned_star(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and transaction count by month."""
    return panels.monthly_trend(read_sales(spark, data_dir))


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and transaction count by quarter."""
    return panels.quarterly_trend(read_sales(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and transaction count by weekday, from Monday to Sunday."""
    return panels.weekday_revenue(read_sales(spark, data_dir))


def season_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and transaction count by season, from Spring to Winter."""
    return panels.season_revenue(read_sales(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue in ascending order."""
    return panels.category_revenue(
        _read_dimension_totals(DIM_PRODUCTS, spark, data_dir)
    )


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by margin in descending order and compare each with the target."""
    return panels.category_margin(_read_dimension_totals(DIM_PRODUCTS, spark, data_dir))


def top_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue, in ascending order."""
    return panels.top_product_revenue(
        _read_dimension_totals(DIM_PRODUCTS, spark, data_dir)
    )


def price_vs_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average selling price, profit and units sold by product name."""
    return panels.price_vs_profit(_read_dimension_totals(DIM_PRODUCTS, spark, data_dir))


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue in descending order."""
    return panels.region_revenue(_read_dimension_totals(DIM_STORES, spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten store names by revenue."""
    return panels.top_stores(_read_dimension_totals(DIM_STORES, spark, data_dir))


def region_transaction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of the total transaction count."""
    return panels.region_transaction_share(
        _read_dimension_totals(DIM_STORES, spark, data_dir)
    )


def region_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue into one row per region and one column per category."""
    star = read_star(spark, data_dir)
    totals = summarize(with_category(star.sales, star.products), "store_id", "category")
    return panels.region_category_matrix(totals.join(star.stores, "store_id"))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by revenue in descending order, with buyer counts."""
    return panels.segment_revenue(
        _read_dimension_totals(DIM_CUSTOMERS, spark, data_dir)
    )


def segment_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of buyers."""
    return panels.segment_customer_share(
        _read_dimension_totals(DIM_CUSTOMERS, spark, data_dir)
    )


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by size bucket, from Small to Very Large."""
    return panels.size_distribution(_read_cleaned_star(spark, data_dir).sales)


def lifetime_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of known buyers' lifetime values in 30 equal-width bins, with the median."""
    star = read_star(spark, data_dir)
    return panels.lifetime_value_histogram(customer_metrics(star.customers, star.sales))


def discount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by discount range."""
    return panels.discount_distribution(_read_cleaned_star(spark, data_dir).sales)


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, revenue and average margin by discount range."""
    return panels.discount_impact(_read_cleaned_star(spark, data_dir).sales)


def payment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by revenue in ascending order."""
    return panels.payment_revenue(_read_cleaned_star(spark, data_dir).sales)


def margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of transaction margins in 50 equal-width bins, with the mean."""
    return panels.margin_histogram(_read_cleaned_star(spark, data_dir).sales)
