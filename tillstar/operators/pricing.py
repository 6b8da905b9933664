"""Pricing of point-of-sale line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import exact_percent
from tillstar.functions.dates import day_name
from tillstar.operators.cleaning import calculated_profit, fill_discounts
from tillstar.operators.joins import lookup
from tillstar.schemas import MONEY, TRANSACTIONS


def price_lines(line_items: DataFrame) -> DataFrame:
    """Add discount, amount, cost, profit and margin to line items that already have a unit price and cost.

    Each value is computed exactly and rounded to cents (half away from zero) before the next step uses it.
    """
    return (
        line_items.withColumn(
            "discount_amount",
            F.expr("unit_price * quantity * discount_pct * 0.01").cast(MONEY),
        )
        .withColumn(
            "total_amount",
            F.expr("unit_price * quantity - discount_amount").cast(MONEY),
        )
        .withColumn("total_cost", F.expr("unit_cost * quantity").cast(MONEY))
        .withColumn("profit", calculated_profit())
        .withColumn("profit_margin", exact_percent("profit", "total_amount"))
    )


def add_export_calendar(sales: DataFrame) -> DataFrame:
    """Add the calendar columns of the export format, where ``day_of_week`` is the weekday name."""
    date_col = F.col("transaction_date")
    return sales.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "quarter": F.quarter(date_col),
            "day_of_week": day_name(date_col),
        }
    )


def priced_transactions(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return line items at list prices in the export format. Rows with unknown products are kept with null prices."""
    with_prices = lookup(
        line_items,
        products.select("product_id", "unit_price", "unit_cost"),
        "product_id",
    )
    return add_export_calendar(price_lines(fill_discounts(with_prices))).select(
        *TRANSACTIONS.names
    )
