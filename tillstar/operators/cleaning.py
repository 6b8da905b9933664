"""Clean the raw point-of-sale export. Only duplicates are removed; anomalous values are kept for the audit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import fits_type
from tillstar.functions.dates import day_name, month_name, season
from tillstar.functions.features import (
    discount_given,
    profit_margin_pct,
    revenue_per_unit,
    transaction_size,
)
from tillstar.operators.dedupe import dedupe_keep_first
from tillstar.schemas import DATE, TRANSACTIONS_CLEANED


def fill_discounts(sales: DataFrame) -> DataFrame:
    """Fill null discounts with 0. Existing totals are not recomputed."""
    return sales.fillna(
        0,
        [name for name in ("discount_pct", "discount_amount") if name in sales.columns],
    )


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse yyyy-MM-dd strings as dates. Any other string fails the job, regardless of ANSI mode."""

    def parse_column(name: str) -> Column:
        parse_error = F.raise_error(
            F.concat(F.lit(f"{name} is not a date: "), F.col(name).cast("string"))
        )
        is_valid = F.isnull(name) | F.expr(fits_type(f"string(`{name}`)", DATE))
        return F.when(is_valid, F.col(name).try_cast(DATE)).otherwise(parse_error)

    return df.withColumns({name: parse_column(name) for name in columns})


def calculated_profit() -> Column:
    """Return the expected profit of a sale: ``total_amount`` minus ``total_cost``."""
    return F.expr("cast(total_amount - total_cost as decimal(18,2))")


def add_calendar_features(sales: DataFrame) -> DataFrame:
    """Derive the calendar columns from the date, overwriting the source values. Monday is day 0; weeks are ISO."""
    day = F.col("transaction_date")
    month, weekday = F.month(day), F.weekday(day)
    return sales.withColumns(
        {
            "year": F.year(day),
            "month": month,
            "month_name": month_name(month),
            "quarter": F.quarter(day),
            "day_of_week": weekday,
            "day_name": day_name(day),
            "week_of_year": F.weekofyear(day),
            "is_weekend": F.when(weekday >= 5, 1).otherwise(0),
        }
    )


def add_features(sales: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Add derived features and select the 28 columns of the cleaned schema, followed by ``extra_columns``."""
    features = {
        "calculated_profit": calculated_profit(),
        "season": season("month"),
        "profit_margin_pct": profit_margin_pct("profit", "total_amount"),
        "discount_given": discount_given("discount_pct"),
        "revenue_per_unit": revenue_per_unit("total_amount", "quantity"),
        "transaction_size": transaction_size("total_amount"),
    }
    return (
        add_calendar_features(fill_discounts(sales))
        .withColumns(features)
        .select(*TRANSACTIONS_CLEANED.names, *extra_columns)
    )


def clean_transactions(raw_sales: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the first row, then fill null discounts and add features."""
    return add_features(
        dedupe_keep_first(raw_sales, "transaction_id", few_repeats=True)
    )
