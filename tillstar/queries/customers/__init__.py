"""Customer analytics: RFM scores, cohorts, revenue concentration and repeat purchases."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import cohorts, customers, rfm, sketches
from tillstar.plans.refresh import CustomerMetricsStore
from tillstar.queries import resolve_output_folder
from tillstar.sources.raw import read_input, read_sales

REFRESH_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value for each buyer."""
    return rfm.rfm_metrics(read_sales(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 4 on recency, frequency and monetary value."""
    return rfm.rfm_scores(read_sales(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quartiles, for customer bases too large to rank exactly."""
    return rfm.approx_rfm_scores(read_sales(spark, data_dir))


def rfm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common RFM codes."""
    return rfm.rfm_distribution(rfm_scores(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per first-purchase cohort and calendar month."""
    return cohorts.cohort_activity(read_sales(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention matrix, with one row per cohort and one value per month since first purchase."""
    return cohorts.cohort_matrix(read_sales(spark, data_dir))


def cohort_retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates and cumulative revenue by segment and cohort."""
    raw_customers = read_input(spark, data_dir, "raw_customers")
    return cohorts.cohort_retention_by_segment(
        read_sales(spark, data_dir), raw_customers
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by lifetime value and compute their cumulative revenue share."""
    return customers.revenue_concentration(read_sales(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between purchase dates for each returning customer."""
    return customers.repurchase_intervals(read_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer counts per store and month, with store, month and overall rollups."""
    return sketches.approx_distinct_buyers(read_sales(spark, data_dir))


def refresh_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = REFRESH_CUTOFF,
) -> DataFrame:
    """Store customer metrics as of ``cutoff``, upsert the rows received since, and return the result."""
    metrics_store = CustomerMetricsStore(spark, resolve_output_folder(spark, out_dir))
    raw_sales = read_input(spark, data_dir, "raw_transactions")
    metrics_store.refresh(raw_sales.filter(F.col("received_at") < cutoff))
    return metrics_store.refresh(raw_sales.filter(F.col("received_at") >= cutoff))


def merge_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to the canonical account for its email, with the merged customer's purchases."""
    return customers.merge_accounts(
        read_input(spark, data_dir, "raw_customers"), read_sales(spark, data_dir)
    )
