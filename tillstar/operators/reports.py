"""The 18 warehouse reports.

Reports follow SQL semantics: null keys form their own group, sums and means over no values are null, and
descending sorts put nulls first. They group by name, so dimension members with the same name are merged.
Means and shares are exact to two decimal places, ties are broken by label, and :func:`format_report`
formats any report for display.

A report that aggregates sales by a single key also accepts a star whose sales are pre-aggregated by that key.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import exact_percent, exact_ratio
from tillstar.functions.dates import DAY_NAMES, completed_years, day_name
from tillstar.functions.display import money_text, percent_text
from tillstar.operators.cross_sell import cross_sell_pairs
from tillstar.operators.frames import asc_nulls_last_keys, grand_total, union_by_name
from tillstar.operators.totals import join_sales_totals, summarize
from tillstar.schemas import SALES, STAR_TABLES
from tillstar.star import Star

_MONEY_COLUMNS = {
    "revenue",
    "profit",
    "total_revenue",
    "total_profit",
    "total_spent",
    "combined_revenue",
    "avg_transaction",
    "avg_purchase",
    "avg_price",
    "avg_lifetime_value",
    "avg_transaction_value",
}
_PERCENT_COLUMNS = {
    "avg_margin",
    "revenue_share",
    "transaction_percentage",
    "revenue_percentage",
}

_VOLUME = ("transactions", "units_sold", "revenue", "profit")


def _avg_margin() -> Column:
    """Return the unweighted mean of the stated margins, as opposed to total profit / total revenue."""
    return exact_ratio("stated_margin_sum", "stated_margins").alias("avg_margin")


def _avg_amount(alias: str = "avg_transaction") -> Column:
    return exact_ratio("revenue", "amounts").alias(alias)


def _share(measure: str, alias: str) -> Column:
    return exact_percent(measure, grand_total(measure)).alias(alias)


def _descending_by(measure: str, *labels: str) -> list[Column]:
    return [F.desc_nulls_first(measure), *asc_nulls_last_keys(*labels)]


def _rank(measure: str) -> Column:
    return (
        F.rank()
        .over(Window.orderBy(F.desc_nulls_first(measure)))
        .alias(f"{measure}_rank")
    )


def sales_preview(star: Star, n: int = 100) -> DataFrame:
    """Return the first ``n`` sales ordered by transaction id."""
    return star.sales.select(*SALES.names).orderBy("transaction_id").limit(n)


def table_overview(star: Star) -> DataFrame:
    """Return each table's record count as a string."""
    return union_by_name(
        table.select(
            F.lit(spec.kind.title()).alias("table_name"),
            F.expr("string(count(*)) as record_count"),
        )
        for spec, table in zip(STAR_TABLES, star)
    )


def business_totals(star: Star) -> DataFrame:
    """Return one row with the revenue, profit and average margin of all sales."""
    return summarize(star.sales).select(
        F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        _avg_margin(),
    )


def top_products(star: Star, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue."""
    labels = ("product_name", "category")
    return (
        summarize(join_sales_totals(star.sales, star.products, "product_id"), *labels)
        .select(*labels, "revenue", "units_sold")
        .orderBy(*_descending_by("revenue", *labels))
        .limit(k)
    )


def regional_performance(star: Star) -> DataFrame:
    """Return regions by descending revenue, with the number of stores that have sales."""
    return (
        summarize(
            join_sales_totals(star.sales, star.stores, "store_id"),
            "region",
            stores=F.count("*"),
        )
        .select("region", "stores", "transactions", "revenue", "profit", _avg_margin())
        .orderBy(*_descending_by("revenue", "region"))
    )


def segment_performance(star: Star) -> DataFrame:
    """Return customer segments by descending revenue. Customer counts include those with no purchases."""
    customer_totals = join_sales_totals(
        star.sales, star.customers, "customer_id", keep_idle=True
    )
    share = _share("revenue", "revenue_share")
    return (
        summarize(customer_totals, "customer_segment", customers=F.count("*"))
        .select(
            "customer_segment",
            "customers",
            "transactions",
            "revenue",
            _avg_amount(),
            share,
        )
        .orderBy(*_descending_by("revenue", "customer_segment"))
    )


def monthly_sales(star: Star) -> DataFrame:
    """Aggregate sales by month (yyyy-MM), with null dates last."""
    month = F.date_format("transaction_date", "yyyy-MM").alias("month")
    return (
        summarize(summarize(star.sales, "transaction_date"), month)
        .select("month", *_VOLUME, _avg_margin())
        .orderBy(*asc_nulls_last_keys("month"))
    )


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend, merging accounts with the same name, segment and email."""
    labels = ("customer_name", "customer_segment", "email")
    return (
        summarize(join_sales_totals(star.sales, star.customers, "customer_id"), *labels)
        .orderBy(*_descending_by("revenue", *labels))
        .limit(k)
        .select(
            *labels,
            F.col("transactions").alias("total_purchases"),
            F.col("revenue").alias("total_spent"),
            _avg_amount("avg_purchase"),
            F.col("last_date").cast("string").alias("last_purchase"),
        )
    )


def payment_mix(star: Star) -> DataFrame:
    """Return payment methods by descending transaction count, with their shares of transactions and revenue."""
    return (
        summarize(star.sales, "payment_method")
        .select(
            "payment_method",
            "transactions",
            "revenue",
            _avg_amount(),
            _share("transactions", "transaction_percentage"),
            _share("revenue", "revenue_percentage"),
        )
        .orderBy(*_descending_by("transactions", "payment_method"))
    )


def category_performance(star: Star) -> DataFrame:
    """Return categories by descending revenue, with their profitability and revenue share."""
    return (
        summarize(
            join_sales_totals(star.sales, star.products, "product_id"),
            "category",
            products=F.count("*"),
        )
        .select(
            "category",
            "products",
            *_VOLUME,
            _avg_margin(),
            _share("revenue", "revenue_share"),
        )
        .orderBy(*_descending_by("revenue", "category"))
    )


def store_ranking(star: Star) -> DataFrame:
    """Rank all stores with sales by revenue; ties share a rank."""
    labels = ("store_name", "city", "region", "state")
    return (
        summarize(join_sales_totals(star.sales, star.stores, "store_id"), *labels)
        .select(*labels, *_VOLUME, _avg_amount(), _avg_margin(), _rank("revenue"))
        .orderBy(*_descending_by("revenue", *labels))
    )


def product_profitability(star: Star, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by profit, with their mean actual selling price."""
    labels = ("product_name", "category")
    avg_price = exact_ratio("price_sum", "prices").alias("avg_price")
    # A rank depends only on the preceding rows, so ranking after the limit is still exact.
    return (
        summarize(join_sales_totals(star.sales, star.products, "product_id"), *labels)
        .orderBy(*_descending_by("profit", *labels))
        .limit(k)
        .select(
            *labels,
            "transactions",
            "units_sold",
            avg_price,
            "revenue",
            "profit",
            _avg_margin(),
            _rank("profit"),
        )
        .orderBy(*_descending_by("profit", *labels))
    )


def weekday_pattern(star: Star) -> DataFrame:
    """Aggregate sales by weekday (Sunday = 0), with null dates last."""
    weekday_name = day_name("transaction_date").alias("day_of_week")
    weekday_number = (F.dayofweek("transaction_date") - 1).alias("day_number")
    return (
        summarize(
            summarize(star.sales, "transaction_date"), weekday_name, weekday_number
        )
        .select(
            "day_of_week",
            "day_number",
            "transactions",
            "units_sold",
            "revenue",
            _avg_amount(),
        )
        .orderBy(*asc_nulls_last_keys("day_number"))
    )


def lifetime_value_by_segment(star: Star) -> DataFrame:
    """Return segments by descending mean lifetime value, weighting each buyer equally."""
    buyers = join_sales_totals(star.sales, star.customers, "customer_id").withColumns(
        {
            "mean_amount": F.try_divide("revenue", "amounts"),
            "days": F.datediff("last_date", "first_date"),
        }
    )

    def exact_mean(column: str, scale: int = 2) -> Column:
        # Round the sum to 9 decimals so error from repeating decimals cannot push an exact half the wrong way.
        return exact_ratio(F.sum(column).cast("decimal(32,9)"), F.count(column), scale)

    return (
        buyers.groupBy("customer_segment")
        .agg(
            F.count("*").alias("customers"),
            exact_mean("revenue").alias("avg_lifetime_value"),
            exact_mean("transactions").alias("avg_purchases_per_customer"),
            exact_mean("mean_amount").alias("avg_transaction_value"),
            exact_mean("days", scale=0).cast("int").alias("avg_days_active"),
        )
        .orderBy(*_descending_by("avg_lifetime_value", "customer_segment"))
    )


def category_turnover(star: Star) -> DataFrame:
    """Return categories by descending units sold, with units and revenue averaged over products that have sales."""
    return (
        summarize(
            join_sales_totals(star.sales, star.products, "product_id"),
            "category",
            unique_products=F.count("*"),
        )
        .select(
            "category",
            "unique_products",
            F.col("units_sold").alias("total_units_sold"),
            "revenue",
            exact_ratio("units_sold", "unique_products").alias("avg_units_per_product"),
            exact_ratio("revenue", "unique_products").alias("avg_revenue_per_product"),
        )
        .orderBy(*_descending_by("total_units_sold", "category"))
    )


def yearly_performance(star: Star) -> DataFrame:
    """Aggregate sales by year, with null dates last."""
    return (
        summarize(
            summarize(star.sales, "transaction_date"),
            F.year("transaction_date").alias("year"),
        )
        .select("year", *_VOLUME, _avg_margin())
        .orderBy(*asc_nulls_last_keys("year"))
    )


def store_age_performance(star: Star, as_of: date | None = None) -> DataFrame:
    """Return all stores, with or without sales, by descending age in completed years on ``as_of`` (default today)."""
    labels = ("store_name", "opened_date")
    age = completed_years("opened_date", F.lit(as_of) if as_of else F.current_date())
    return (
        summarize(
            join_sales_totals(star.sales, star.stores, "store_id", keep_idle=True),
            *labels,
        )
        .select(
            *labels, age.alias("store_age_years"), "transactions", "revenue", "profit"
        )
        .orderBy(*_descending_by("store_age_years", *labels))
    )


def get_report_builders(
    as_of: date | None = None,
) -> dict[str, Callable[[Star], DataFrame]]:
    """Return the 18 report builders keyed by name, in publication order."""
    return {
        "sales_preview": sales_preview,
        "table_overview": table_overview,
        "business_totals": business_totals,
        "top_products": top_products,
        "regional_performance": regional_performance,
        "segment_performance": segment_performance,
        "monthly_sales": monthly_sales,
        "top_customers": top_customers,
        "payment_mix": payment_mix,
        "category_performance": category_performance,
        "store_ranking": store_ranking,
        "product_profitability": product_profitability,
        "weekday_pattern": weekday_pattern,
        "lifetime_value_by_segment": lifetime_value_by_segment,
        "category_turnover": category_turnover,
        "yearly_performance": yearly_performance,
        "store_age_performance": partial(store_age_performance, as_of=as_of),
        "cross_sell_pairs": cross_sell_pairs,
    }


def format_report(report: DataFrame) -> DataFrame:
    """Format money and percentage columns as strings and pad weekday names to a fixed width.

    The numeric sort order is preserved. The sales preview is returned unchanged.
    """
    if report.columns == SALES.names:
        return report
    formatted_columns = {
        name: money_text(name) for name in _MONEY_COLUMNS.intersection(report.columns)
    }
    formatted_columns |= {
        name: percent_text(name)
        for name in _PERCENT_COLUMNS.intersection(report.columns)
    }
    if "day_of_week" in report.columns:
        formatted_columns["day_of_week"] = F.rpad(
            "day_of_week", max(map(len, DAY_NAMES)), " "
        )
    return report.withColumns(formatted_columns)
