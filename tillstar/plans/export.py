"""Export the four base tables as CSV."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.operators.frames import conform_to_schema
from tillstar.operators.pricing import priced_transactions
from tillstar.operators.quality import dataset_summary
from tillstar.schemas import STAR_TABLES, TableSpec
from tillstar.session import run_concurrently
from tillstar.sources.csv import export_path, write_csv_table
from tillstar.sources.outputs import save
from tillstar.star import Star


class ExportResult(NamedTuple):
    """The exported tables, read back as downstream consumers will see them, and a summary computed from them."""

    tables: Star
    summary: DataFrame


def export_till_lines(
    till_lines: DataFrame, dimensions: Star, out_dir: str
) -> ExportResult:
    """Price till lines and export them with the product, store and customer dimensions."""
    return export_star(
        dimensions._replace(sales=priced_transactions(till_lines, dimensions.products)),
        out_dir,
    )


def export_star(star: Star, out_dir: str) -> ExportResult:
    """Overwrite the four CSV tables and their ``summary`` in ``out_dir``."""
    spark = star.sales.sparkSession

    def export_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        return write_csv_table(
            conform_to_schema(df, spec.delivered), export_path(out_dir, spec)
        )

    exported = Star(
        *run_concurrently(
            spark,
            (partial(export_table, spec, df) for spec, df in zip(STAR_TABLES, star)),
        )
    )
    return ExportResult(exported, save(dataset_summary(exported), out_dir, "summary"))
