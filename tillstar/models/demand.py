"""Forecast daily sales counts per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import ratio
from tillstar.models.regression import fit_glm
from tillstar.operators.entities import with_category
from tillstar.operators.frames import grand_total
from tillstar.scratch import checkpoint

_DAYS_PER_YEAR = 365


def _explode_date_range(start: date, end: date) -> Column:
    """Generate one row per ``day`` from ``start`` to ``end`` inclusive, or no rows if ``end`` is before ``start``."""
    return F.explode(
        F.when(F.lit(start <= end), F.sequence(F.lit(start), F.lit(end)))
    ).alias("day")


def _calendar_features(cutoff: date, yearly: bool) -> list[Column]:
    features = [F.expr(f"double(weekday(day) = {weekday})") for weekday in range(1, 7)]
    if yearly:
        features += [F.expr(f"double(month(day) = {month})") for month in range(2, 13)]
        features.append(F.datediff("day", F.lit(cutoff)) / _DAYS_PER_YEAR)
    return features


def category_demand(
    sales: DataFrame,
    products: DataFrame,
    horizon: int = 28,
    cutoff: date | None = None,
    yearly: bool = True,
) -> DataFrame:
    """Return predicted and actual daily sales per category for the ``horizon`` days after the cutoff.

    A Poisson regression on calendar features forecasts total daily sales, which are far less noisy than a single
    category's. The total is then allocated to categories by historical share. The cutoff defaults to ``horizon`` days
    before the latest sale, for backtesting; pass the latest sale date to forecast future demand.

    The features are the weekday and, if ``yearly``, the month and a trend. Separating seasonality from trend
    requires more than a year of data, so disable ``yearly`` for shorter histories.
    """
    daily_sales = checkpoint(
        with_category(sales, products)
        .filter("transaction_date is not null")
        .groupBy("category", F.col("transaction_date").alias("day"))
        .agg(F.count("*").alias("sold"))
    )
    min_date, max_date = daily_sales.agg(F.min("day"), F.max("day")).first()
    if max_date is None:
        min_date = max_date = date.today()
    cutoff = cutoff or max_date - timedelta(horizon)
    history = daily_sales.filter(F.col("day") <= cutoff)

    date_spine = sales.sparkSession.range(1).select(
        _explode_date_range(min_date, cutoff), F.lit(0).alias("sold")
    )
    daily_totals = (
        date_spine.unionByName(history.drop("category"))
        .groupBy("day")
        .agg(F.sum("sold").alias("sold"))
    )
    predicted_total = fit_glm(
        daily_totals,
        _calendar_features(cutoff, yearly),
        F.col("sold"),
        "poisson",
        prior=F.lit(0.0),
    )

    return (
        history.groupBy("category")
        .agg(F.sum("sold").alias("sold"))
        .select("category", ratio("sold", grand_total("sold")).alias("share"))
        .select(
            "*", _explode_date_range(cutoff + timedelta(1), cutoff + timedelta(horizon))
        )
        .join(daily_sales, ["category", "day"], "left")
        .select(
            "category",
            F.col("day").alias("forecast_date"),
            F.coalesce("sold", F.lit(0)).alias("actual_sales"),
            (predicted_total * F.col("share")).alias("predicted_sales"),
        )
    )
