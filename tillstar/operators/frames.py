"""DataFrame utilities for assembling results."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.functions.arithmetic import ColumnOrName
from tillstar.schemas import INT, TEXT, schema_of


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in schema order and cast to the declared types."""
    return df.selectExpr(
        *(
            f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`"
            for f in schema
        )
    )


def dedupe_column_names(labels: Sequence[str]) -> list[str]:
    """Convert labels to unique column names by adding a numeric suffix to empty or duplicate labels.

    Labels are compared case-insensitively to match Spark's column resolution.
    """
    seen, names = set(), []
    for label in labels:
        name, suffix = label, 1
        while not name or name.lower() in seen:
            suffix += 1
            name = f"{label} ({suffix})"
        seen.add(name.lower())
        names.append(name)
    return names


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and avoids a Python worker."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with disjoint column names into one row."""
    unioned = union_by_name(dfs)
    return unioned.selectExpr(
        *(f"max(`{name}`) as `{name}`" for name in unioned.columns)
    )


def asc_nulls_last_keys(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for the given columns."""
    return [F.asc_nulls_last(name) for name in names]


def grand_total(measure: ColumnOrName) -> Column:
    """Sum a measure over an unpartitioned window. Use only on reports already aggregated to one row per label."""
    return F.sum(measure).over(Window.partitionBy())


def with_position(report: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort a report and prepend a 1-based ``position`` column.

    Use only on reports already aggregated to one row per label; ``add_running_totals`` ranks tables of any size.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return report.select(position.alias("position"), "*").orderBy("position")


def reindex_by_labels(report: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per ``label``, numbered in the given order. Labels missing from the report get null measures."""
    label_index = literal_table(
        report.sparkSession, enumerate(labels, 1), schema_of(position=INT, label=TEXT)
    )
    measures = [name for name in report.columns if name != "label"]
    reindexed = label_index.join(report, "label", "left").select(
        "position", "label", *measures
    )
    return reindexed.orderBy("position")
