"""Warehouse reports, run individually or published together."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import join
from tillstar.operators import reports
from tillstar.operators.dedupe import dedupe_raw_transactions
from tillstar.operators.frames import conform_to_schema
from tillstar.operators.ordering import prefilter_lowest_keys
from tillstar.plans.publishing import publish_reports
from tillstar.plans.scripts import save_results
from tillstar.queries import resolve_output_folder
from tillstar.schemas import SALES
from tillstar.scratch import materialize
from tillstar.sources.raw import read_raw, read_star

# Default as-of date for store ages, fixed so that results are reproducible.
REPORTING_DAY = date(2025, 2, 28)

SALES_AND_CUSTOMER_SPEND = """
SELECT * FROM fact_sales;

SELECT customer_id, customer_name, region, category, transactions, revenue, last_purchase
FROM (
    -- Totals come first; the walk-in account then reaches the join to the customers as a few rows.
    SELECT customer_id, region, category,
        count(*) AS transactions, sum(total_amount) AS revenue, max(transaction_date) AS last_purchase
    FROM fact_sales JOIN dim_stores USING (store_id) JOIN dim_products USING (product_id)
    GROUP BY customer_id, region, category
) JOIN dim_customers USING (customer_id);
"""


def sales_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the ``n`` sales with the lowest ids. Prefiltering by id avoids shuffling the other rows."""
    raw_tables = read_raw(spark, data_dir)
    prefiltered_df = prefilter_lowest_keys(raw_tables.sales, "transaction_id", n)
    return reports.sales_preview(
        dedupe_raw_transactions(
            raw_tables._replace(sales=prefiltered_df), few_repeats=False
        ),
        n,
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count of each warehouse table."""
    return reports.table_overview(read_star(spark, data_dir))


def business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall revenue, profit and average margin."""
    return reports.business_totals(read_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    return reports.top_products(read_star(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active stores, sales, revenue, profit and margin by region."""
    return reports.regional_performance(read_star(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer segment, including customers with no purchases."""
    return reports.segment_performance(read_star(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, units, revenue, profit and margin by month."""
    return reports.monthly_sales(read_star(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return reports.top_customers(read_star(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of sales and revenue."""
    return reports.payment_mix(read_star(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profitability and revenue share by product category."""
    return reports.category_performance(read_star(spark, data_dir))


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by revenue."""
    return reports.store_ranking(read_star(spark, data_dir))


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most profitable products with price, margin and rank."""
    return reports.product_profitability(read_star(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics by day of the week."""
    return reports.weekday_pattern(read_star(spark, data_dir))


def lifetime_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers' lifetime value, purchase count, sale value and tenure by segment."""
    return reports.lifetime_value_by_segment(read_star(spark, data_dir))


def category_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product sold, by category."""
    return reports.category_turnover(read_star(spark, data_dir))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, units, revenue, profit and margin by year."""
    return reports.yearly_performance(read_star(spark, data_dir))


def store_age_performance(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each store's age with its sales, revenue and profit."""
    return reports.store_age_performance(read_star(spark, data_dir), as_of)


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty product pairs most often bought by the same customer on the same day."""
    return reports.cross_sell_pairs(read_star(spark, data_dir))


def formatted_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store ranking with monetary amounts and margins formatted for display."""
    return reports.format_report(store_ranking(spark, data_dir)).drop(
        "transactions", "units_sold", "revenue_rank"
    )


def publish_warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Materialize the sales once, save all 18 reports, and return each report's row count and revenue."""
    star = dedupe_raw_transactions(read_raw(spark, data_dir))
    materialized_star = star._replace(
        sales=materialize(conform_to_schema(star.sales, SALES), "sales")
    )
    return publish_reports(
        materialized_star, resolve_output_folder(spark, out_dir), as_of
    )
