"""Queries for individual cleaning steps, derived features and the curated tables built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import dates, features
from tillstar.operators import cleaning, dedupe, entities, pricing
from tillstar.queries import resolve_output_folder
from tillstar.schemas import MASTER_DATASET, SALES, TRANSACTIONS_CLEANED
from tillstar.scratch import materialize
from tillstar.sources.raw import read_input, read_lines, read_raw, read_sales
from tillstar.star import Star


def _select_per_sale(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_sales(spark, data_dir).select("transaction_id", *columns)


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount, amount, cost, profit and margin of each till line from list prices."""
    lines = read_input(spark, data_dir, "till_lines")
    products = read_input(spark, data_dir, "raw_products")
    return pricing.priced_transactions(lines, products).select(*SALES.names)


def raw_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each till line's year, month, quarter and weekday name in the export format."""
    return pricing.add_export_calendar(
        read_input(spark, data_dir, "till_lines").select(
            "transaction_id", "transaction_date"
        )
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw transactions by id, keeping the earliest row unchanged."""
    raw_sales = read_input(spark, data_dir, "raw_transactions")
    return dedupe.dedupe_keep_first(raw_sales, "transaction_id", few_repeats=True)


def fill_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's discount percentage and amount, filling nulls with 0."""
    return cleaning.fill_discounts(
        _select_per_sale(spark, data_dir, "discount_pct", "discount_amount")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from each sale's transaction date."""
    return cleaning.add_calendar_features(
        _select_per_sale(spark, data_dir, "transaction_date")
    )


def season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season of each sale."""
    season_col = dates.season(F.month("transaction_date"))
    return _select_per_sale(spark, data_dir, "transaction_date").withColumn(
        "season", season_col
    )


def profit_margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's profit as a percentage of its total amount."""
    margin_col = features.profit_margin_pct("profit", "total_amount")
    return _select_per_sale(spark, data_dir, "profit", "total_amount").withColumn(
        "profit_margin_pct", margin_col
    )


def discount_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each sale was discounted."""
    return fill_discounts(spark, data_dir).withColumn(
        "discount_given", features.discount_given("discount_pct")
    )


def discount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to one of the dashboard's discount ranges."""
    return fill_discounts(spark, data_dir).withColumn(
        "discount_range", features.discount_range("discount_pct")
    )


def revenue_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per unit for each sale."""
    unit_revenue_col = features.revenue_per_unit("total_amount", "quantity")
    return _select_per_sale(spark, data_dir, "total_amount", "quantity").withColumn(
        "revenue_per_unit", unit_revenue_col
    )


def transaction_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to a size bucket based on its total amount."""
    size_col = features.transaction_size("total_amount")
    return _select_per_sale(spark, data_dir, "total_amount").withColumn(
        "transaction_size", size_col
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with lifetime value, purchase count, tenure and average order value."""
    return entities.customer_metrics(
        read_input(spark, data_dir, "raw_customers"), read_sales(spark, data_dir)
    )


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its sales totals, list margin and margin class."""
    return entities.product_metrics(
        read_input(spark, data_dir, "raw_products"), read_sales(spark, data_dir)
    )


def store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every store with its revenue, profit, transaction count and distinct customer count."""
    return entities.store_metrics(
        read_input(spark, data_dir, "raw_stores"), read_sales(spark, data_dir)
    )


def master_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full 36-column master dataset without writing the curated tables."""
    raw = read_raw(spark, data_dir)
    sales = cleaning.clean_transactions(raw.sales)
    customers = materialize(
        entities.customer_metrics(raw.customers, sales), "customers"
    )
    return entities.master_dataset(
        Star(entities.with_product_margin(raw.products), raw.stores, customers, sales)
    )
