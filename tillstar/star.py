"""The star schema shared by jobs and reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.schemas import STAR_TABLES, TableSpec


class Star(NamedTuple):
    """Three dimension tables and the sales fact table, in load order.

    Dimension keys are unique. A sale may have a null or unmatched foreign key for any dimension.
    """

    products: DataFrame
    stores: DataFrame
    customers: DataFrame
    sales: DataFrame

    def table(self, spec: TableSpec) -> DataFrame:
        return self[STAR_TABLES.index(spec)]

    def register_views(self) -> None:
        """Register the tables as the temp views dim_products, dim_stores, dim_customers and fact_sales."""
        for spec, df in zip(STAR_TABLES, self):
            df.select(*spec.stored.names).createOrReplaceTempView(spec.name)
