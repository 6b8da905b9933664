"""Per-sale and per-product features: ratios, flags and categories."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import (
    ColumnOrName,
    as_column,
    percent,
    ratio,
    round_double,
)

# Transaction size categories, and the lower bound of each category after the first.
SIZE_LABELS = ("Small", "Medium", "Large", "Very Large")
SIZE_THRESHOLDS = (50, 200, 500)

# Product margin categories, and the lower bound (in percent) of each category after the first.
MARGIN_LABELS = ("Low Margin", "Medium Margin", "High Margin")
MARGIN_THRESHOLDS = (30, 50)

# Bin edges (in percent) and labels for the discount dashboard.
DISCOUNT_EDGES = (0, 5, 10, 15, 20, 30, 100)
DISCOUNT_LABELS = ("No Discount", "1-5%", "6-10%", "11-15%", "16-20%", "21%+")
# Alternative bin edges that match the labels exactly.
LITERAL_DISCOUNT_EDGES = (0, 0, 5, 10, 15, 20, 100)


def _classify(
    value: ColumnOrName, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold above the value, or the last label if none is or the value is null."""
    value = as_column(value)
    cases = (
        F.when(value < threshold, label)
        for threshold, label in zip(thresholds, labels[:-1], strict=True)
    )
    return F.coalesce(*cases, F.lit(labels[-1]))


def profit_margin_pct(profit: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return profit as a percentage of the amount, rounded to two decimal places."""
    return round_double(percent(profit, amount))


def revenue_per_unit(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return the amount per unit sold, rounded to two decimal places."""
    return round_double(ratio(amount, quantity))


def discount_given(pct: ColumnOrName) -> Column:
    """Return 1 if the discount is positive, otherwise 0."""
    return F.when(as_column(pct) > 0, 1).otherwise(0)


def transaction_size(
    amount: ColumnOrName, thresholds: Sequence[float] = SIZE_THRESHOLDS
) -> Column:
    """Return the size category for an amount. A null amount is classified as Very Large."""
    return _classify(amount, thresholds, SIZE_LABELS)


def margin_category(
    margin_pct: ColumnOrName, thresholds: Sequence[float] = MARGIN_THRESHOLDS
) -> Column:
    """Return the category for a list margin. A null margin is classified as High Margin."""
    return _classify(margin_pct, thresholds, MARGIN_LABELS)


def margin_band(
    margin_pct: ColumnOrName, green_above: float = 40, orange_above: float = 30
) -> Column:
    """Return a margin's status color: green above ``green_above``, orange above ``orange_above``, otherwise red."""
    margin_pct = as_column(margin_pct)
    return (
        F.when(margin_pct > green_above, "green")
        .when(margin_pct > orange_above, "orange")
        .otherwise("red")
    )


def discount_range(
    pct: ColumnOrName,
    edges: Sequence[float] = DISCOUNT_EDGES,
    labels: Sequence[str] = DISCOUNT_LABELS,
) -> Column:
    """Return the bin label for a discount, or null if it falls outside all bins.

    Bins include their upper edge, and the first also includes its lower edge. With the default edges the
    labels are off by one bin, so 5% is labeled "No Discount"; existing dashboards depend on this. Pass
    ``LITERAL_DISCOUNT_EDGES`` for bins that match the labels.
    """
    pct = as_column(pct)
    cases = (
        F.when(pct <= edge, label)
        for edge, label in zip(edges[1:], labels, strict=True)
    )
    return F.when(pct >= edges[0], F.coalesce(*cases))
