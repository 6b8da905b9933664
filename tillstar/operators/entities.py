"""Dimension tables enriched with sales metrics, and the denormalized master dataset.

Dimension rows without sales are kept with null metrics. Sales with no matching dimension row are excluded from
that dimension's metrics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import ratio
from tillstar.functions.features import margin_category, profit_margin_pct
from tillstar.operators.cleaning import add_features
from tillstar.operators.joins import lookup, lookup_with_hot_keys
from tillstar.operators.totals import summarize, summarize_non_null_keys
from tillstar.schemas import (
    CUSTOMERS_CLEANED,
    MASTER_DATASET,
    PRODUCTS_CLEANED,
    SALES,
    STORES_CLEANED,
)
from tillstar.star import Star


def buyer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate purchase metrics for each customer ID with sales. Also supports streaming DataFrames."""
    return summarize_non_null_keys(sales, "customer_id").select(
        "customer_id",
        F.col("revenue").alias("lifetime_value"),
        F.col("transactions").alias("transaction_count"),
        ratio("revenue", "transactions").alias("avg_order_value"),
        F.col("first_date").alias("first_purchase"),
        F.col("last_date").alias("last_purchase"),
        F.datediff("last_date", "first_date").alias("customer_tenure_days"),
    )


def customer_metrics(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Enrich customers with lifetime value, purchase count, average order value and first-to-last-purchase tenure."""
    return customers.join(buyer_totals(sales), "customer_id", "left").select(
        *CUSTOMERS_CLEANED.names
    )


def with_product_margin(products: DataFrame) -> DataFrame:
    """Add each product's list price margin and margin category."""
    price = F.col("unit_price").cast("double")
    cost = F.col("unit_cost").cast("double")
    with_margin = products.withColumn(
        "margin_pct", profit_margin_pct(price - cost, price)
    )
    return with_margin.withColumn("margin_category", margin_category("margin_pct"))


def product_metrics(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Enrich products with units sold, revenue, profit, sales count and list price margin."""
    metrics = summarize_non_null_keys(sales, "product_id").select(
        "product_id",
        F.col("units_sold").alias("total_units_sold"),
        F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        F.col("transactions").alias("num_sales"),
        ratio("profit", "transactions").alias("avg_profit_per_sale"),
    )
    return with_product_margin(products.join(metrics, "product_id", "left")).select(
        *PRODUCTS_CLEANED.names
    )


def store_metrics(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Enrich stores with sales totals, distinct customer count, and revenue per transaction and per customer."""
    customer_totals = summarize(sales, "store_id", "customer_id")
    metrics = summarize_non_null_keys(
        customer_totals, "store_id", unique_customers=F.count("customer_id")
    ).select(
        "store_id",
        F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        F.col("transactions").alias("num_transactions"),
        "unique_customers",
        ratio("revenue", "transactions").alias("revenue_per_transaction"),
        ratio("revenue", "unique_customers").alias("revenue_per_customer"),
    )
    return stores.join(metrics, "store_id", "left").select(*STORES_CLEANED.names)


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category to each sale, dropping sales whose product is unknown or has no category."""
    return lookup(
        sales, products.select("product_id", "category").dropna(), "product_id", "inner"
    )


def master_dataset(curated: Star) -> DataFrame:
    """Left join the cleaned sales to the enriched product, store and customer dimensions."""
    products = curated.products.select(
        "product_id", "product_name", "category", "margin_category"
    )
    stores = curated.stores.select("store_id", "store_name", "region", "city")
    customer_columns = ["customer_segment", "lifetime_value"]
    customers = curated.customers.select(
        "customer_id", *customer_columns, "transaction_count"
    )
    # Join customers first, since that join may need a shuffle. Recomputing the feature columns afterwards is cheaper
    # than shuffling them.
    sales = lookup_with_hot_keys(
        curated.sales.select(*SALES.names),
        customers,
        "customer_id",
        "transaction_count",
    )
    master = add_features(sales, customer_columns)
    return lookup(lookup(master, products, "product_id"), stores, "store_id").select(
        *MASTER_DATASET.names
    )
