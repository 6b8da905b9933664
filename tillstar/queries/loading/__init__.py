"""Exports, CSV ingestion and warehouse loads."""

from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.files import join
from tillstar.operators import dedupe, frames, quality
from tillstar.plans import stepwise
from tillstar.plans.export import export_till_lines
from tillstar.queries import resolve_output_folder
from tillstar.queries.reports import REPORTING_DAY
from tillstar.schemas import CUSTOMERS, DIM_CUSTOMERS, FACT_SALES, SALES, TRANSACTIONS
from tillstar.scratch import checkpoint
from tillstar.sources.delivery import validate_lines, select_valid_rows, rejected_lines
from tillstar.sources.jdbc import DatabaseConfig, configured_database
from tillstar.sources.outputs import save
from tillstar.sources.raw import (
    read_input,
    read_lines,
    read_raw,
    read_raw_table,
    read_sales,
    read_star,
)


def export_priced_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price the till lines, export them and the dimensions as CSV, and return the transactions read back."""
    lines_df = read_lines(spark, data_dir, "till_lines")
    return export_till_lines(
        lines_df, read_raw(spark, data_dir), resolve_output_folder(spark, out_dir)
    ).tables.sales


def read_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the delivered transaction files into typed rows, including duplicates."""
    validated_df = validate_lines(
        read_lines(spark, data_dir, "delivery_lines"), FACT_SALES
    )
    return select_valid_rows(validated_df).select("file_name", *TRANSACTIONS.names)


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the delivered lines that fail validation to ``quarantine``, with their rejection reasons."""
    rejected_df = rejected_lines(read_lines(spark, data_dir, "delivery_lines"))
    return save(rejected_df, resolve_output_folder(spark, out_dir), "quarantine")


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all raw transaction rows to the warehouse schema."""
    return frames.conform_to_schema(
        read_input(spark, data_dir, "raw_transactions"), SALES
    )


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that loading the delivery would insert (dry run)."""
    incoming_df = select_valid_rows(
        validate_lines(read_lines(spark, data_dir, "delivery_lines"), FACT_SALES)
    )
    return frames.conform_to_schema(
        dedupe.insert_new(read_sales(spark, data_dir), incoming_df, "transaction_id"),
        SALES,
    )


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals (row counts, revenue and profit) expected after loading the raw tables."""
    return quality.control_totals(read_star(spark, data_dir))
