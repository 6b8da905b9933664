"""Customer segmentation, forecasting and recommendation models."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import buyers, demand, recommendations, segments
from tillstar.operators.discounts import discount_response
from tillstar.sources.raw import read_input, read_sales


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value."""
    return segments.rfm_clusters(read_sales(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will buy again within 180 days, evaluated on the last 180 days of sales."""
    return buyers.repeat_purchase(read_sales(spark, data_dir))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's 180-day spend, evaluated on the last 180 days of sales."""
    return buyers.value_forecast(read_sales(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales counts per category four weeks ahead, evaluated on the last 28 days."""
    return demand.category_demand(
        read_sales(spark, data_dir), read_input(spark, data_dir, "raw_products")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten cross-sell products per customer, evaluated on the last 180 days of sales."""
    return recommendations.recommend_products(
        read_sales(spark, data_dir), read_input(spark, data_dir, "raw_products")
    )


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how units per sale respond to the discount, by category."""
    return discount_response(
        read_sales(spark, data_dir), read_input(spark, data_dir, "raw_products")
    )
