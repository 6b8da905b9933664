"""Sales cube with totals and exact distinct buyer counts for every combination of four dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup
from tillstar.operators.totals import summarize, fill_null_totals
from tillstar.schemas import TOTAL
from tillstar.star import Star

# Cube dimensions and the bit each sets in the ``rolled_up`` grouping ID when it is rolled up.
_GROUPING_BITS = {"year": 8, "region": 4, "category": 2, "customer_segment": 1}
# Dimensions that vary within a customer. Every subset of them is a prefix of one of the sort orders.
_CELL_COLUMNS = ("year", "region", "category")
_SORT_ORDERS = (_CELL_COLUMNS, ("region", "category"), ("category", "year"))


def _distinct_buyer_flags() -> dict[int, Column]:
    """Map each ``rolled_up`` level to a flag that is 1 for exactly one cell per customer and group, otherwise 0."""
    first_row_flags = {}
    for sort_order in _SORT_ORDERS:
        customer_window = Window.partitionBy("customer_id").orderBy(*sort_order)
        is_first_row = F.row_number().over(customer_window) == 1
        level = sum(_GROUPING_BITS[name] for name in _CELL_COLUMNS)
        first_row_flags.setdefault(level, is_first_row)
        for name in sort_order:
            is_first_row |= ~F.col(name).eqNullSafe(F.lag(name).over(customer_window))
            level -= _GROUPING_BITS[name]
            first_row_flags[level] = is_first_row
    has_customer_id = F.col("customer_id").isNotNull()
    return {
        level: (has_customer_id & is_first_row).cast("int")
        for level, is_first_row in first_row_flags.items()
    }


def sales_cube(star: Star) -> DataFrame:
    """Aggregate sales, buyers, revenue and profit over all 16 grouping sets of year, region, category and segment.

    A cube with a distinct count would shuffle every sale 16 times. Instead, sales are pre-aggregated to a few
    cells per customer, and each customer is flagged in one cell per group. This makes the buyer count additive
    like the other measures, so only the small table of cell totals is cubed. Each customer belongs to one segment,
    so rolling up segments needs no additional flags.
    """
    sales = lookup(star.sales, star.stores.select("store_id", "region"), "store_id")
    sales = lookup(sales, star.products.select("product_id", "category"), "product_id")
    buyer_flags = _distinct_buyer_flags()
    customer_cells = (
        summarize(
            sales.withColumn("year", F.year("transaction_date")),
            "customer_id",
            *_CELL_COLUMNS,
        )
        .withColumns({f"buyers_{level}": flag for level, flag in buyer_flags.items()})
        .join(
            star.customers.select("customer_id", "customer_segment"),
            "customer_id",
            "left",
        )
    )
    buyer_aggs = {f"buyers_{level}": F.sum(f"buyers_{level}") for level in buyer_flags}
    cell_totals = summarize(customer_cells, *_GROUPING_BITS, **buyer_aggs)

    when_clauses = " ".join(
        f"when {level} then sum(buyers_{level})" for level in buyer_flags
    )
    cube = cell_totals.cube(*_GROUPING_BITS).agg(
        F.expr("int(grouping_id()) as rolled_up"),
        F.sum("transactions").alias("transactions"),
        F.expr(
            f"case grouping_id() - grouping(customer_segment) {when_clauses} end as buyers"
        ),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("profit").cast(TOTAL).alias("profit"),
    )
    return fill_null_totals(cube).select(
        "rolled_up", *_GROUPING_BITS, "transactions", "buyers", "revenue", "profit"
    )
