"""Read tables from a corpus directory: ``documents`` and, for some jobs, ``labels``, ``benchmark`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.raw import input_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, table_name))
