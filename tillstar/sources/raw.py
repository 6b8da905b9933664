"""The input tables: one Parquet dataset per table, named ``<table>.parquet``, in one folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstar.files import join, find_missing_columns
from tillstar.operators.dedupe import dedupe_by_aggregation
from tillstar.schemas import DIMENSIONS, INPUT_TABLES, STAR_TABLES, TableSpec
from tillstar.star import Star


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


def input_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Raises :class:`InputError` if a column is missing. Spark would otherwise read it as nulls, which an
    insert-only table would store permanently.
    """
    df = spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))
    if missing_columns := find_missing_columns(df):
        raise InputError(
            f"{input_path(data_dir, name)} lacks {', '.join(missing_columns)}"
        )
    return df


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read till_lines or delivery_lines, repartitioning if there are fewer input partitions than cluster cores.

    These lines are formatted as or parsed from CSV, which costs far more per row than the shuffle does.
    """
    lines_df = read_input(spark, data_dir, name)
    has_enough_partitions = (
        lines_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    )
    return (
        lines_df if has_enough_partitions else lines_df.repartition(lines_df.columns[0])
    )


def read_raw_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the raw source table for the given warehouse table."""
    return read_input(spark, data_dir, spec.raw_name)


def read_raw(spark: SparkSession, data_dir: str) -> Star:
    """Read the four raw tables without deduplicating transactions."""
    return Star(*(read_raw_table(spark, data_dir, spec) for spec in STAR_TABLES))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated sales, keeping the earliest received record for each transaction id."""
    return dedupe_by_aggregation(
        read_input(spark, data_dir, "raw_transactions"), "transaction_id", "received_at"
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the raw dimensions and deduplicated sales, matching the contents of a loaded warehouse."""
    dimensions = (read_raw_table(spark, data_dir, spec) for spec in DIMENSIONS)
    return Star(*dimensions, read_sales(spark, data_dir))


def validate_inputs(spark: SparkSession, data_dir: str) -> None:
    """Validate the schemas of the four raw tables, raising one :class:`InputError` that lists all errors."""
    errors = []
    for spec in STAR_TABLES:
        try:
            actual_types = dict(
                spark.read.parquet(input_path(data_dir, spec.raw_name)).dtypes
            )
        except AnalysisException as error:
            errors.append(f"{spec.raw_name} cannot be read ({error.getCondition()})")
            continue
        for field in INPUT_TABLES[spec.raw_name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"{spec.raw_name} lacks {field.name}")
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"{spec.raw_name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
                )
    if errors:
        raise InputError(f"unusable input in {data_dir}: " + "; ".join(errors))
