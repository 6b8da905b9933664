"""Profiling and data quality checks for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import quality
from tillstar.scratch import materialize
from tillstar.sources.raw import read_input, read_raw, read_sales, read_star


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, date range, revenue, profit and margin for the raw export, including duplicates."""
    return quality.dataset_summary(read_raw(spark, data_dir))


def profile_table(
    spark: SparkSession, data_dir: str, name: str = "till_lines"
) -> DataFrame:
    """Profile the shape, nulls and duplicates of one input table, by default the unpriced till lines."""
    return quality.profile_table(read_input(spark, data_dir, name), name)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, nulls per column and exact duplicate rows of the four raw tables."""
    return quality.profile_tables(read_raw(spark, data_dir))


def audit_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in critical columns, duplicate ids, negative values, profit mismatches and outliers."""
    return quality.audit(
        read_input(spark, data_dir, "raw_transactions"), read_sales(spark, data_dir)
    )


def critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a null id, date, product, store, customer or amount."""
    return quality.critical_nulls(read_input(spark, data_dir, "raw_transactions"))


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with a negative quantity, amount or profit."""
    return quality.negative_counts(read_sales(spark, data_dir))


def iqr_outliers(
    spark: SparkSession, data_dir: str, column: str = "profit"
) -> DataFrame:
    """Return sales outside the interquartile range (IQR) outlier bounds of ``column``, by default profit."""
    output_columns = (
        "transaction_id",
        "transaction_date",
        "store_id",
        "customer_id",
        "product_id",
        column,
    )
    return quality.iqr_outliers(
        materialize(read_sales(spark, data_dir).select(*output_columns), "sales"),
        column,
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose amount is an IQR outlier, with the lower and upper bounds."""
    return iqr_outliers(spark, data_dir, "total_amount")


def reconcile_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's reported profit with its amount minus its cost."""
    sales_df = read_sales(spark, data_dir).select(
        "transaction_id", "total_amount", "total_cost", "profit"
    )
    return quality.reconcile_profit(sales_df)


def profit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose reported and calculated profit differ by more than a cent."""
    return quality.profit_mismatches(read_sales(spark, data_dir))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids resent with conflicting values, which keep-first deduplication discards."""
    return quality.conflicting_resends(read_input(spark, data_dir, "raw_transactions"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales and revenue excluded from reports by null or unmatched product, store or customer keys."""
    return quality.orphan_keys(read_star(spark, data_dir))
