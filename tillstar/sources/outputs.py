"""Published results: Parquet tables saved by name in an output folder."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.files import Folder, join
from tillstar.session import run_concurrently

# Matches data files, hidden metadata files and partition folders.
_SPARK_ENTRY = re.compile(r"part-|[_.]|\w+=")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than complete or partial Spark output."""
    if unexpected_entries := [
        name for name in Folder(spark, path).names() if not _SPARK_ENTRY.match(name)
    ]:
        raise FileExistsError(
            f"{path} is not earlier output and will not be replaced: it holds {unexpected_entries[0]}"
        )


def save(
    df: DataFrame,
    out_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Write a Parquet table and read it back. Overwrites by default; pass ``mode="append"`` to append."""
    path = join(out_dir, name)
    check_replaceable(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, list(partition_by), compression="zstd"
    )
    return read_saved(df.sparkSession, out_dir, name, df.schema)


def read_saved(
    spark: SparkSession, out_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a saved table with ``schema``, preserving the schema's column order even for partition columns."""
    df = spark.read.schema(schema).parquet(join(out_dir, name))
    return df if df.columns == schema.names else df.select(*schema.names)


def save_all(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], out_dir: str
) -> dict[str, DataFrame]:
    """Build and :func:`save` independent tables concurrently."""

    def build_and_save(name: str) -> DataFrame:
        return save(builders[name](), out_dir, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, (partial(build_and_save, name) for name in builders)
            ),
        )
    )
