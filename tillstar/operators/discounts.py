"""Discount cost and effectiveness by product category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleaning import fill_discounts
from tillstar.operators.entities import with_category
from tillstar.operators.totals import summarize_non_null_keys


def discount_losses(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate discount amounts, loss-making sales and discount-caused losses by category and discount rate."""
    return summarize_non_null_keys(
        with_category(fill_discounts(sales), products),
        "category",
        "discount_pct",
        discount_total=F.sum("discount_amount"),
        loss_sales=F.expr("count_if(profit < 0)"),
        losses_from_discount=F.expr(
            "count_if(profit < 0 and profit + discount_amount >= 0)"
        ),
    ).select(
        "category",
        "discount_pct",
        "transactions",
        "discount_total",
        "revenue",
        "profit",
        "loss_sales",
        "losses_from_discount",
    )


def discount_response(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, using moments computed in one pass.

    Returns and out-of-range discounts are excluded. The slope and intercept are null if the discount is constant,
    and ``r_squared`` is null if either the discount or the quantity is constant.
    """
    observations = (
        with_category(fill_discounts(sales), products)
        .filter("quantity > 0 and discount_pct between 0 and 100")
        .selectExpr("category", "double(discount_pct) as x", "double(quantity) as y")
    )
    # Comparing min and max detects constant values exactly, whereas variance is subject to floating-point error.
    x_varies = F.expr("min(x) < max(x)")
    y_varies = F.expr("min(y) < max(y)")
    slope = F.when(x_varies, F.when(y_varies, F.regr_slope("y", "x")).otherwise(0.0))
    return observations.groupBy("category").agg(
        F.count("*").alias("observations"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
        slope.alias("slope"),
        F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r_squared"),
    )
