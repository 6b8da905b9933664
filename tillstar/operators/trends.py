"""Revenue and profit trends by category and store.

Window functions here run over aggregates, never over individual sales, so the size of each store or
category partition is bounded by the number of dates or products.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import exact_ratio, percent
from tillstar.functions.dates import month_index
from tillstar.operators.entities import with_category
from tillstar.operators.totals import summarize_non_null_keys
from tillstar.schemas import TOTAL


def year_over_year_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth by category and month. Growth is null unless prior revenue is positive."""
    month = F.trunc("transaction_date", "month").alias("month")
    prior_year_window = (
        Window.partitionBy("category")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    growth = percent(F.expr("revenue - prior_revenue"), "prior_revenue")
    return (
        summarize_non_null_keys(with_category(sales, products), "category", month)
        .select(
            "category",
            "month",
            "revenue",
            F.max("revenue").over(prior_year_window).alias("prior_revenue"),
        )
        .withColumn("growth_pct", F.when(F.col("prior_revenue") > 0, growth))
    )


def rolling_store_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily, rolling (7 and 28 calendar days) and year-to-date revenue per store and trading day."""
    store_window = Window.partitionBy("store_id").orderBy("day")

    def sum_revenue(window: WindowSpec) -> Column:
        return F.sum("revenue").over(window).cast(TOTAL)

    return (
        summarize_non_null_keys(sales, "store_id", "transaction_date")
        .withColumns(
            {"day": F.unix_date("transaction_date"), "year": F.year("transaction_date")}
        )
        .select(
            "store_id",
            "transaction_date",
            "revenue",
            sum_revenue(store_window.rangeBetween(-6, 0)).alias("revenue_7d"),
            sum_revenue(store_window.rangeBetween(-27, 0)).alias("revenue_28d"),
            sum_revenue(Window.partitionBy("store_id", "year").orderBy("day")).alias(
                "revenue_ytd"
            ),
        )
    )


def top_products_per_store(
    sales: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` known products by revenue for each store and year, with their revenue share."""
    store_year_window = Window.partitionBy("store_id", "year")
    product_names = products.select("product_id", "product_name")
    totals = summarize_non_null_keys(
        sales, "store_id", F.year("transaction_date").alias("year"), "product_id"
    )
    return (
        totals.join(product_names, "product_id", "left_semi")
        .withColumn(
            "position",
            F.row_number().over(
                store_year_window.orderBy(F.desc("revenue"), "product_id")
            ),
        )
        .withColumn("store_revenue", F.sum("revenue").over(store_year_window))
        .filter(F.col("position") <= k)
        .join(product_names, "product_id")
        .select(
            "store_id",
            "year",
            "position",
            "product_id",
            "product_name",
            "revenue",
            "units_sold",
            percent("revenue", "store_revenue").alias("revenue_share_pct"),
        )
    )


def profit_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year profit change into five additive effects.

    Each product's prior-year gross revenue, discounts and cost are scaled to current-year units. The volume effect
    is the profit change from that scaling alone; the price, discount and cost effects are the current year's variances
    from the scaled values. The range effect covers products that lack positive units in either year. Sales with a null
    date, quantity, amount or cost are excluded, and a category must have sales in both years.
    """
    valid_sales = sales.dropna(
        subset=["transaction_date", "quantity", "total_amount", "total_cost"]
    )
    yearly_totals = valid_sales.groupBy(
        "product_id", F.year("transaction_date").alias("year")
    ).agg(
        F.expr("sum(quantity) as units"),
        F.expr("sum(total_amount + coalesce(discount_amount, 0)) as gross"),
        F.expr("sum(coalesce(discount_amount, 0)) as discount"),
        F.expr("sum(total_cost) as cost"),
        F.expr("sum(total_amount - total_cost) as profit"),
    )
    # Emit each year's totals twice: once for that year and once as the next year's baseline.
    measures_struct = "struct(units, gross, discount, cost, profit)"
    stack_expr = f"stack(2, year, {measures_struct}, null, year + 1, null, {measures_struct}) as (year, this, base)"
    year_pairs = (
        yearly_totals.join(
            products.select("product_id", "category").dropna(), "product_id"
        )
        .selectExpr("category", "product_id", stack_expr)
        .groupBy("category", "product_id", "year")
        .agg(F.max("this").alias("this"), F.max("base").alias("base"))
    )

    def scale_to_current_units(measure: str) -> Column:
        scaled_value = exact_ratio(
            F.col(f"base.{measure}") * F.col("this.units"), "base.units"
        )
        return F.when(F.expr("this.units > 0 and base.units > 0"), scaled_value)

    effects = {
        "prior_profit": "base.profit",
        "profit": "this.profit",
        "volume_effect": "gross - discount - cost - base.profit",
        "price_effect": "this.gross - gross",
        "discount_effect": "discount - this.discount",
        "cost_effect": "cost - this.cost",
        "range_effect": "if(gross is null, coalesce(this.profit, 0) - coalesce(base.profit, 0), 0)",
    }
    return (
        year_pairs.withColumns(
            {
                measure: scale_to_current_units(measure)
                for measure in ("gross", "discount", "cost")
            }
        )
        .groupBy("category", "year")
        .agg(
            *(
                F.expr(f"coalesce(sum({effect}), 0)").cast(TOTAL).alias(name)
                for name, effect in effects.items()
            ),
            F.expr("count(this) > 0 and count(base) > 0 as both_years"),
        )
        .filter("both_years")
        .drop("both_years")
    )
