"""Additive measures shared by all reports, summaries and dashboards.

Sales are first aggregated by key, which Spark does mostly map-side, before the shuffle. The totals are then
joined to a dimension and rolled up to its labels, so even a skewed key with a third of all sales reaches the
join as one row. Means are stored as a sum and a count, which keeps them exact across any number of roll-ups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import ColumnOrName

# Maps each measure name to its aggregate function and source column in the sales table.
_MEASURES = {
    "transactions": ("count", "*"),
    "units_sold": ("sum", "quantity"),
    "revenue": ("sum", "total_amount"),
    "amounts": ("count", "total_amount"),
    "profit": ("sum", "profit"),
    "price_sum": ("sum", "unit_price"),
    "prices": ("count", "unit_price"),
    "stated_margin_sum": ("sum", "profit_margin"),
    "stated_margins": ("count", "profit_margin"),
    "margin_sum": ("sum", "profit_margin_pct"),
    "margins": ("count", "profit_margin_pct"),
    "first_date": ("min", "transaction_date"),
    "last_date": ("max", "transaction_date"),
}


def _sales_agg_exprs(dtypes: dict[str, str]) -> dict[str, str]:
    return {
        name: f"{agg_func}({source_column})"
        for name, (agg_func, source_column) in _MEASURES.items()
        if source_column == "*" or source_column in dtypes
    }


def _rollup_agg_exprs(dtypes: dict[str, str]) -> dict[str, str]:
    return {
        name: (
            f"coalesce(sum({name}), 0)"
            if agg_func == "count"
            else f"cast({agg_func}({name}) as {dtypes[name]})"
        )
        for name, (agg_func, _) in _MEASURES.items()
        if name in dtypes
    }


def summarize(df: DataFrame, *keys: ColumnOrName, **extra_aggs: Column) -> DataFrame:
    """Group ``df`` by ``keys`` and compute every measure its columns support, plus ``extra_aggs``.

    ``df`` holds either sales or finer-grained totals from an earlier call, which are detected by their
    ``transactions`` column. Spark prunes unused measures. Sums over no values are null.
    """
    dtypes = dict(df.dtypes)
    measure_exprs = (
        _rollup_agg_exprs(dtypes)
        if "transactions" in dtypes
        else _sales_agg_exprs(dtypes)
    )
    return df.groupBy(*keys).agg(
        *(F.expr(f"{agg_expr} as {name}") for name, agg_expr in measure_exprs.items()),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )


def fill_null_totals(totals: DataFrame) -> DataFrame:
    """Replace null units sold, revenue and profit with 0."""
    return totals.fillna(
        0,
        [
            name
            for name in ("units_sold", "revenue", "profit")
            if name in totals.columns
        ],
    )


def summarize_non_null_keys(
    df: DataFrame, *keys: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Run :func:`summarize`, drop groups with a null key, and fill null units sold, revenue and profit with 0."""
    totals = summarize(df, *keys, **extra_aggs)
    return fill_null_totals(totals.dropna(subset=totals.columns[: len(keys)]))


def join_sales_totals(
    sales: DataFrame, dimension: DataFrame, join_key: str, keep_idle: bool = False
) -> DataFrame:
    """Join a dimension to its sales totals. ``keep_idle`` uses a left join to keep rows without sales."""
    return dimension.join(
        summarize(sales, join_key), join_key, "left" if keep_idle else "inner"
    )
