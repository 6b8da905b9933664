"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession
from tillstar.sources.raw import read_sales
