"""Customer analytics: revenue concentration, repurchase intervals and duplicate account resolution."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import percent
from tillstar.operators.entities import buyer_totals
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import add_running_totals
from tillstar.operators.totals import join_sales_totals, summarize, fill_null_totals
from tillstar.schemas import TOTAL
from tillstar.scratch import materialize


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank buyers by descending lifetime value and add cumulative revenue and cumulative revenue share."""
    ranked = add_running_totals(
        buyer_totals(sales).select("customer_id", "lifetime_value"),
        order_by=[F.desc("lifetime_value"), "customer_id"],
        sums={"position": F.lit(1), "cumulative_value": F.col("lifetime_value")},
    )
    return ranked.select(
        "customer_id",
        "lifetime_value",
        "position",
        F.col("cumulative_value").cast(TOTAL),
        percent("cumulative_value", "cumulative_value_overall").alias(
            "cumulative_share_pct"
        ),
    )


def repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute the mean, median, maximum and latest gap between distinct purchase dates for each repeat buyer."""
    # collect_set is safe here: its size is bounded by the number of calendar days, not the number of sales.
    return (
        sales.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id")
        .agg(F.expr("sort_array(collect_set(unix_date(transaction_date))) as days"))
        .withColumn("n", F.size("days") - 1)
        .filter("n > 0")
        .withColumn(
            "gaps",
            F.expr("sort_array(transform(sequence(1, n), i -> days[i] - days[i - 1]))"),
        )
        .selectExpr(
            "customer_id",
            "bigint(n + 1) as shopping_days",
            "(days[n] - days[0]) / n as avg_gap_days",
            "(gaps[int((n - 1) / 2)] + gaps[int(n / 2)]) / 2 as median_gap_days",
            "gaps[n - 1] as max_gap_days",
            "days[n] - days[n - 1] as last_gap_days",
        )
    )


def merge_accounts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Map each account to its owner's ``surviving_id``, account count, transaction count and lifetime value.

    Accounts are matched on email after trimming spaces and lowercasing A-Z. Accounts without an email are never
    merged. The surviving account has the earliest join date (nulls last), with ties broken by lowest ID. Accounts
    are grouped by aggregation, so skew such as a placeholder email on a third of all accounts is not a bottleneck.
    """
    email = F.nullif(
        F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )
    # The fallback key starts with a space, so it cannot collide with a trimmed email.
    person_key = F.coalesce(email, F.concat(F.lit(" "), "customer_id"))
    accounts = customers.select("customer_id", "join_date", person_key.alias("person"))
    person_totals = summarize(
        join_sales_totals(
            sales.select("customer_id", "total_amount"),
            accounts,
            "customer_id",
            keep_idle=True,
        ),
        "person",
        surviving_id=F.expr(
            "min(struct(join_date is null, join_date, customer_id)).customer_id"
        ),
        accounts=F.count("*"),
    )
    person_metrics = fill_null_totals(person_totals).selectExpr(
        "person",
        "surviving_id",
        "accounts",
        "transactions as transaction_count",
        "revenue as lifetime_value",
    )
    return lookup(
        accounts, materialize(person_metrics, "people"), "person", "inner"
    ).drop("join_date", "person")
