"""Exploratory summaries, trends and the sales cube."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import cube, discounts, sketches, trends
from tillstar.operators.cleaning import add_features
from tillstar.operators.totals import join_sales_totals
from tillstar.plans.analysis import clean_and_analyze
from tillstar.queries import resolve_output_folder
from tillstar.sources.outputs import save
from tillstar.sources.raw import read_input, read_raw, read_sales, read_star


def clean_and_analyze_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full cleaning and exploration job, save every result, and return the key metrics."""
    return clean_and_analyze(
        read_raw(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def sales_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the totals for every combination of year, region, category and segment, for dashboard tools."""
    return save(
        cube.sales_cube(read_star(spark, data_dir)),
        resolve_output_folder(spark, out_dir),
        "sales_cube",
    )


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the previous year."""
    return trends.year_over_year_growth(
        read_sales(spark, data_dir), read_input(spark, data_dir, "raw_products")
    )


def rolling_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with rolling 7-day, 28-day and year-to-date totals."""
    return trends.rolling_store_revenue(read_sales(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per store and year."""
    return trends.top_products_per_store(
        read_sales(spark, data_dir), read_input(spark, data_dir, "raw_products")
    )


def discount_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of discounts and how often they cause a loss, by category and discount level."""
    return discounts.discount_losses(
        read_sales(spark, data_dir), read_input(spark, data_dir, "raw_products")
    )


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate sale amount quartiles and outlier bounds per store."""
    return sketches.approx_amount_quartiles(read_sales(spark, data_dir))


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's yearly profit change by volume, price, discounts, cost and product range."""
    return trends.profit_bridge(
        read_sales(spark, data_dir), read_input(spark, data_dir, "raw_products")
    )
