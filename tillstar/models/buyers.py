"""Predict each customer's repeat-purchase probability and future spend.

Each model is trained on an earlier customer snapshot, whose outcomes were known by the cutoff, and then scores
the snapshot at the cutoff. Features count shopping days rather than line items. Day counts are bounded by the
calendar, so a walk-in account with a third of all sales cannot dominate the fit.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.models.regression import fit_glm
from tillstar.operators.totals import summarize
from tillstar.scratch import materialize
from tillstar.session import run_concurrently

HORIZON_DAYS = 180

_DAYS_PER_YEAR = 365
# Prior weight, in days, for smoothing a customer's spend per shopping day towards the mean across customers.
_TYPICAL_SPEND_DAYS = 3


class _Snapshots(NamedTuple):
    earlier: DataFrame
    current: DataFrame


def _build_snapshot(daily_sales: DataFrame, as_of: date, horizon: int) -> DataFrame:
    """Aggregate history up to ``as_of`` and outcomes over the next ``horizon`` days, for customers who bought by then."""
    past = "filter (where age >= 0)"
    future = "filter (where age < 0)"
    aggregations = (
        f"min(age) {past} as recency",
        "max(age) as tenure",
        f"sum(transactions) {past} as frequency",
        f"count(*) {past} as visits",
        f"count_if(age between 0 and {horizon - 1}) as recent_visits",
        f"count_if(age between 0 and {_DAYS_PER_YEAR - 1}) as visits_in_year",
        f"cast(coalesce(sum(revenue) {past}, 0) as decimal(28,2)) as past_value",
        f"count(*) {future} as next_visits",
        f"cast(coalesce(sum(revenue) {future}, 0) as decimal(28,2)) as actual_value",
    )
    return materialize(
        daily_sales.withColumn("age", F.datediff(F.lit(as_of), "transaction_date"))
        .filter(f"customer_id is not null and age >= -{horizon}")
        .groupBy("customer_id")
        .agg(*map(F.expr, aggregations))
        .filter("visits > 0"),
        "snapshot",
    )


def _build_snapshots(
    sales: DataFrame, horizon: int, cutoff: date | None, lag: int
) -> _Snapshots:
    if lag < horizon:
        raise ValueError(
            f"a lag of {lag} days would learn from outcomes after the cutoff; it must cover the horizon"
        )
    dated_sales = sales.select(
        "customer_id", "transaction_date", "total_amount"
    ).filter("transaction_date is not null")
    keys = ("customer_id", "transaction_date")
    daily_sales = materialize(
        summarize(dated_sales, *keys).select(*keys, "transactions", "revenue"),
        "shopping-days",
    )
    cutoff = cutoff or (
        daily_sales.agg(F.max("transaction_date")).first()[0] or date.today()
    ) - timedelta(horizon)
    return _Snapshots(
        *run_concurrently(
            sales.sparkSession,
            [
                lambda: _build_snapshot(daily_sales, cutoff - timedelta(lag), horizon),
                lambda: _build_snapshot(daily_sales, cutoff, horizon),
            ],
        )
    )


def _build_features() -> list[Column]:
    visits_missed = "recency * visits / (tenure + 30)"
    features = (
        "recency",
        "tenure",
        "visits",
        "recent_visits",
        "visits_in_year",
        visits_missed,
    )
    return [F.expr(f"log1p({feature})") for feature in features]


def repeat_purchase(
    sales: DataFrame,
    horizon: int = HORIZON_DAYS,
    cutoff: date | None = None,
    lag: int = _DAYS_PER_YEAR,
) -> DataFrame:
    """Predict each customer's ``probability`` of buying within ``horizon`` days of the cutoff, by logistic regression.

    The cutoff defaults to ``horizon`` days before the latest sale, so ``bought_again`` serves as a holdout
    label. Pass the latest sale date to predict future purchases.

    The model is trained on a customer snapshot ``lag`` days before the cutoff: by default the same season of the
    previous year. A shorter history needs a shorter lag; if that snapshot is empty, every probability is 0.5.
    """
    training, current = _build_snapshots(sales, horizon, cutoff, lag)
    bought_again = F.col("next_visits") > 0
    probability = fit_glm(
        training, _build_features(), bought_again, "binomial", prior=F.lit(0.5)
    )
    return current.select(
        "customer_id",
        "recency",
        "frequency",
        bought_again.alias("bought_again"),
        probability.alias("probability"),
    )


def value_forecast(
    sales: DataFrame,
    horizon: int = HORIZON_DAYS,
    cutoff: date | None = None,
    lag: int = _DAYS_PER_YEAR,
) -> DataFrame:
    """Return each customer's ``predicted_value`` and ``actual_value`` for the ``horizon`` days after the cutoff.

    The prediction is the expected number of shopping days from a Poisson regression, times the customer's spend per
    shopping day. The cutoff and ``lag`` are as in :func:`repeat_purchase`. With no training data, the expected
    number of shopping days falls back to the customer's count over the last ``horizon`` days.
    """
    training, current = _build_snapshots(sales, horizon, cutoff, lag)
    expected_visits = fit_glm(
        training,
        _build_features(),
        F.col("next_visits"),
        "poisson",
        prior=F.col("recent_visits"),
    )
    past_spend = F.expr("double(greatest(past_value, 0))")
    mean_visit_spend = current.agg(F.avg(past_spend / F.col("visits"))).scalar()
    spend_per_visit = (past_spend + _TYPICAL_SPEND_DAYS * mean_visit_spend) / (
        F.col("visits") + _TYPICAL_SPEND_DAYS
    )
    predicted_value = F.least(expected_visits, F.lit(horizon)) * spend_per_visit
    return current.select(
        "customer_id",
        "past_value",
        "actual_value",
        predicted_value.alias("predicted_value"),
    )
