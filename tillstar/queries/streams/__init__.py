"""Streaming jobs, run by replaying the stored export as a live feed.

The export is replayed in a few batches, in arrival order. After each batch, the job resumes from its
checkpoint, processes the available data and stops. Each query returns the job's final output table.

All columns are ingested and stored, so queries that share an ``out_dir`` also share the inbox and fact_sales.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries import resolve_output_folder
from tillstar.schemas import SALES
from tillstar.sources.raw import read_input
from tillstar.streaming import jobs
from tillstar.streaming.backfill import Job, make_load_then_refresh_job, backfill

DELIVERIES = 3


def _run_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None, job: Job
) -> DataFrame:
    return backfill(
        read_input(spark, data_dir, "raw_transactions"),
        job,
        resolve_output_folder(spark, out_dir),
        DELIVERIES,
    )


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load fact_sales incrementally, storing each transaction exactly once across restarts."""
    return _run_backfill(spark, data_dir, out_dir, jobs.load_sales).select(*SALES.names)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the feed's rows and data quality issues by arrival date."""
    return _run_backfill(spark, data_dir, out_dir, jobs.monitor_quality)


def stream_daily_store_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, grace_days: int = 2
) -> DataFrame:
    """Return daily totals per store, reporting sales that arrived after the daily close separately."""
    job = make_load_then_refresh_job(
        partial(jobs.close_store_days, grace_days=grace_days)
    )
    return _run_backfill(spark, data_dir, out_dir, job)


def stream_region_category_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return monthly revenue by region and category, enriched from the store and product tables."""
    stores_df = read_input(spark, data_dir, "raw_stores")
    products_df = read_input(spark, data_dir, "raw_products")
    job = make_load_then_refresh_job(
        partial(jobs.track_region_categories, stores=stores_df, products=products_df)
    )
    return _run_backfill(spark, data_dir, out_dir, job)


def stream_customer_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each buyer's lifetime value, purchase count and tenure."""
    return _run_backfill(
        spark, data_dir, out_dir, make_load_then_refresh_job(jobs.track_customers)
    ).drop("first_purchase")


def stream_basket_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return basket counts and sizes by day."""
    return _run_backfill(
        spark, data_dir, out_dir, make_load_then_refresh_job(jobs.track_baskets)
    ).drop("lines")
