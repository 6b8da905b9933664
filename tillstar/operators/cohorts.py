"""Cohort retention analysis. Cohorts are based on a customer's first purchase month, not their sign-up month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import percent
from tillstar.functions.dates import month_index
from tillstar.operators.totals import summarize_non_null_keys
from tillstar.schemas import TOTAL


def _order_month() -> Column:
    return F.trunc("transaction_date", "month").alias("order_month")


def _period_number() -> Column:
    return (month_index("order_month") - month_index("cohort")).alias("period_number")


def cohort_activity(sales: DataFrame) -> DataFrame:
    """Count the distinct active ``customers`` per cohort and order month."""
    # collect_set is safe here: its size is bounded by the number of calendar months, not the number of sales.
    customer_months = (
        sales.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id")
        .agg(F.collect_set(_order_month()).alias("months"))
    )
    return (
        customer_months.withColumn("cohort", F.array_min("months"))
        .select("cohort", F.explode("months").alias("order_month"))
        .groupBy("cohort", "order_month")
        .agg(F.count("*").alias("customers"))
        .select("cohort", "order_month", _period_number(), "customers")
    )


def cohort_matrix(sales: DataFrame, num_periods: int | None = None) -> DataFrame:
    """Return one row per cohort with an array of active customer counts, indexed by period from 0.

    Periods with no activity are null. Every array has ``num_periods`` elements, by default enough to cover the
    highest active period of any cohort.
    """
    last_period = (
        F.max("last_period").over(Window.partitionBy())
        if num_periods is None
        else F.lit(num_periods - 1)
    )
    return (
        cohort_activity(sales)
        .groupBy("cohort")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(period_number, customers))) as active"
            ),
            F.expr("max(period_number) as last_period"),
        )
        .withColumn("last_period", last_period)
        .selectExpr(
            "cohort",
            "transform(sequence(0, last_period), period -> active[period]) as customers_by_period",
        )
        .orderBy("cohort")
    )


def cohort_retention_by_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the retention percentage and cumulative revenue per customer segment, cohort and period."""
    monthly = (
        summarize_non_null_keys(sales, "customer_id", _order_month())
        .withColumn(
            "cohort", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .join(customers.select("customer_id", "customer_segment"), "customer_id")
    )
    cohort_window = Window.partitionBy("customer_segment", "cohort").orderBy(
        "period_number"
    )
    return (
        summarize_non_null_keys(
            monthly,
            "customer_segment",
            "cohort",
            _period_number(),
            active_customers=F.count("*"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            "customer_segment",
            "cohort",
            "period_number",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            "revenue",
            F.sum("revenue")
            .over(cohort_window)
            .cast(TOTAL)
            .alias("cumulative_revenue"),
        )
    )
