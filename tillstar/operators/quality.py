"""Data quality checks that report issues without removing any rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import ratio
from tillstar.functions.dates import utc_date
from tillstar.operators.cleaning import calculated_profit
from tillstar.operators.dedupe import ARRIVAL_COLUMNS, DuplicateSplit
from tillstar.operators.distributions import describe_counts, fences
from tillstar.operators.frames import merge_single_row_frames, union_by_name
from tillstar.operators.joins import lookup
from tillstar.operators.totals import summarize, fill_null_totals
from tillstar.schemas import DIMENSIONS, FACT_SALES, MONEY
from tillstar.scratch import checkpoint, materialize
from tillstar.star import Star

# Sales columns that should never be null, and those that should never be negative.
CRITICAL_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "product_id",
    "store_id",
    "customer_id",
    "total_amount",
)
NON_NEGATIVE_COLUMNS = ("quantity", "total_amount", "profit")
PROFIT_TOLERANCE = Decimal("0.01")


def _profit_mismatch(tolerance: Decimal) -> Column:
    return F.abs(F.col("profit") - calculated_profit()) > F.lit(tolerance)


def _count_by_column(
    df: DataFrame, columns: Sequence[str], condition: str
) -> DataFrame:
    """Count the rows checked and the rows matching a SQL ``condition`` for each column, in a single pass."""
    counts = df.selectExpr(
        "count(*) as rows_checked",
        *(f"count_if(`{c}` {condition}) as `{c}`" for c in columns),
    )
    by_column = counts.unpivot(
        "rows_checked", list(columns), "column_name", "rows_flagged"
    )
    return by_column.select("column_name", "rows_checked", "rows_flagged")


def critical_nulls(
    df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Count the nulls in each of ``columns``."""
    return _count_by_column(df, columns, "is null")


def negative_counts(
    df: DataFrame, columns: Sequence[str] = NON_NEGATIVE_COLUMNS
) -> DataFrame:
    """Count the negative values in each of ``columns``."""
    return _count_by_column(df, columns, "< 0")


def _row_hashes(df: DataFrame) -> list[Column]:
    """Return two independent row hashes. Nested values are serialized to JSON because Spark's hash skips nulls."""
    values = [
        F.to_json(name) if "<" in data_type else F.col(name)
        for name, data_type in df.dtypes
    ]
    return [F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (0, 1)]


def profile_table(
    df: DataFrame, table_name: str, split: DuplicateSplit | None = None
) -> DataFrame:
    """Return one row per column with its null count, plus the table's row, column and duplicate row counts.

    Arrival columns are ingestion metadata, so they are excluded. The table is scanned once, and only each row's
    null column indexes and a 128-bit hash of its values are shuffled, regardless of row width. Given a ``split``
    of the table, only its duplicate candidates are compared, because a row with a unique key has no duplicate.
    """
    columns = [column for column in df.columns if column not in ARRIVAL_COLUMNS]
    column_indexes = {column: str(index) for index, column in enumerate(columns)}
    null_indexes = F.concat_ws(
        ",",
        *(F.when(F.isnull(column), index) for column, index in column_indexes.items()),
    )
    candidates = split.suspect if split else df
    hash_counts = candidates.groupBy(
        null_indexes.alias("nulls"), *_row_hashes(df.select(*columns))
    ).count()
    groups = hash_counts.selectExpr("nulls", "count", "count - 1 as duplicates")
    if split:
        groups = groups.union(
            split.single.groupBy(null_indexes.alias("nulls"))
            .count()
            .withColumn("duplicates", F.lit(0))
        )
    counts = groups.selectExpr(
        "coalesce(sum(count), 0) as row_count",
        "coalesce(sum(duplicates), 0) as duplicate_rows",
        *(
            f"coalesce(sum(count) filter (where find_in_set('{index}', nulls) > 0), 0) as `{column}`"
            for column, index in column_indexes.items()
        ),
    )
    return counts.unpivot(
        ["row_count", "duplicate_rows"], columns, "column_name", "missing_values"
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "missing_values",
        "row_count",
        F.lit(len(columns)).alias("column_count"),
        "duplicate_rows",
    )


def profile_tables(raw: Star, split: DuplicateSplit | None = None) -> DataFrame:
    """Profile the four raw tables, using ``split`` for the sales table if provided."""
    dimension_profiles = (
        profile_table(raw.table(spec), spec.raw_name) for spec in DIMENSIONS
    )
    return union_by_name(
        [*dimension_profiles, profile_table(raw.sales, FACT_SALES.raw_name, split)]
    )


def dataset_summary(star: Star) -> DataFrame:
    """Return one row with the four tables' row counts, the date range, revenue, profit and mean stated margin."""
    dimension_counts = (
        table.agg(F.count("*").alias(spec.kind))
        for spec, table in zip(DIMENSIONS, star)
    )
    sales_summary = summarize(star.sales).select(
        "transactions",
        "first_date",
        "last_date",
        F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        ratio("stated_margin_sum", "stated_margins").alias("avg_margin"),
    )
    return merge_single_row_frames(*dimension_counts, sales_summary)


def control_totals(star: Star) -> DataFrame:
    """Return one row of control totals (row counts, revenue and profit) to compare before and after a load."""
    return dataset_summary(star).drop("first_date", "last_date", "avg_margin")


def reconcile_profit(
    sales: DataFrame, tolerance: Decimal = PROFIT_TOLERANCE
) -> DataFrame:
    """Add ``calculated_profit``, the stated profit's ``difference`` from it, and an ``is_mismatch`` flag."""
    return sales.withColumns(
        {
            "calculated_profit": calculated_profit(),
            "difference": (F.col("profit") - calculated_profit()).cast(MONEY),
            "is_mismatch": _profit_mismatch(tolerance).eqNullSafe(True),
        }
    )


def profit_mismatches(
    sales: DataFrame, tolerance: Decimal = PROFIT_TOLERANCE
) -> DataFrame:
    """Return sales whose stated profit differs from amount minus cost by more than ``tolerance``."""
    stated_profits = sales.select(
        "transaction_id", "store_id", "total_amount", "total_cost", "profit"
    )
    return (
        reconcile_profit(stated_profits, tolerance)
        .filter("is_mismatch")
        .drop("is_mismatch")
    )


def _exact_iqr_bounds(counts: DataFrame, column: str, k: float) -> dict[str, Column]:
    """Return the IQR outlier bounds as literal columns, weighting each value by its ``count``."""
    bounds = fences(F.col("p25"), F.col("p75"), k)
    bounds_row = (
        describe_counts(counts, column, "count")
        .withColumns(bounds)
        .select(*bounds)
        .first()
    )
    return {name: F.lit(bounds_row[name]).cast("double") for name in bounds}


def iqr_outliers(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Return rows more than ``k`` interquartile ranges outside the exact quartiles, with both bounds.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    with_bounds = df.withColumns(
        _exact_iqr_bounds(df.groupBy(column).count(), column, k)
    )
    return with_bounds.filter(f"`{column}` not between lower_bound and upper_bound")


def audit(
    raw: DataFrame,
    sales: DataFrame,
    k: float = 1.5,
    tolerance: Decimal = PROFIT_TOLERANCE,
) -> DataFrame:
    """Run twelve checks for nulls and duplicates in ``raw`` and anomalous values in the resulting ``sales``.

    ``sales`` is scanned once. Violations are counted per amount, and the quartiles and outlier count
    are derived from the same aggregate.
    """
    violations = {f"negative_{name}": F.col(name) < 0 for name in NON_NEGATIVE_COLUMNS}
    violations["mismatches"] = _profit_mismatch(tolerance)
    counts_by_amount = checkpoint(
        sales.groupBy("total_amount").agg(
            F.count("*").alias("count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
    bounds = _exact_iqr_bounds(counts_by_amount, "total_amount", k)
    metrics = merge_single_row_frames(
        raw.selectExpr(
            "count(*) as received",
            *(f"count_if({c} is null) as missing_{c}" for c in CRITICAL_COLUMNS),
        ),
        counts_by_amount.withColumns(bounds).selectExpr(
            "sum(count) as sales",
            "sum(count) filter (where total_amount not between lower_bound and upper_bound) as outliers",
            *(f"sum({name}) as {name}" for name in violations),
        ),
    ).fillna(0)

    checks = [
        *(
            ("missing", name, "received", f"missing_{name}")
            for name in CRITICAL_COLUMNS
        ),
        ("duplicate", "transaction_id", "received", "received - sales"),
        *(
            ("negative", name, "sales", f"negative_{name}")
            for name in NON_NEGATIVE_COLUMNS
        ),
        ("mismatch", "profit", "sales", "mismatches"),
        ("outlier", "total_amount", "sales", "outliers"),
    ]
    stack_args = ", ".join(
        f"'{check}', '{column}', {checked}, {flagged}"
        for check, column, checked, flagged in checks
    )
    return metrics.selectExpr(
        f"stack({len(checks)}, {stack_args}) as (check_name, column_name, rows_checked, rows_flagged)"
    ).withColumns(
        {
            name: F.when(F.expr("check_name = 'outlier'"), bound)
            for name, bound in bounds.items()
        }
    )


def daily_faults(raw: DataFrame, tolerance: Decimal = PROFIT_TOLERANCE) -> DataFrame:
    """Count rows received and rows failing each check, per UTC arrival date. Also supports streaming DataFrames."""

    def count_if_any(columns: Sequence[str], condition: str) -> Column:
        return F.count_if(
            F.expr(" or ".join(f"{name} {condition}" for name in columns))
        )

    return raw.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count("*").alias("rows_received"),
        count_if_any(CRITICAL_COLUMNS, "is null").alias("missing_critical"),
        count_if_any(("discount_pct", "discount_amount"), "is null").alias(
            "missing_discount"
        ),
        count_if_any(NON_NEGATIVE_COLUMNS, "< 0").alias("negative_values"),
        F.count_if(_profit_mismatch(tolerance)).alias("profit_mismatches"),
    )


def conflicting_resends(raw: DataFrame) -> DataFrame:
    """Return transaction ids received in multiple versions, with the columns that differ between versions.

    Rows received at the same timestamp are exact duplicates, so a two-column scan finds the few ids
    that need a full-row comparison.
    """
    key = "transaction_id"
    compared_columns = sorted(set(raw.columns) - {key, "received_at"})
    resent_ids = materialize(
        raw.groupBy(key)
        .agg(F.expr("min(received_at) < max(received_at) as resent"))
        .filter("resent")
        .select(key),
        "resent",
    )
    versions = (
        lookup(raw, resent_ids, key, "left_semi", spread_by="received_at")
        .groupBy(key, *compared_columns)
        .agg(
            F.expr("count(*) as copies"),
            F.expr("min(received_at) as since"),
            F.expr("max(received_at) as until"),
        )
    )
    changed_columns_sql = ", ".join(
        f"if(min({name}) < max({name}) or count({name}) between 1 and count(*) - 1, '{name}', null)"
        for name in compared_columns
    )
    return (
        versions.groupBy(key)
        .agg(
            F.sum("copies").alias("rows_received"),
            F.count("*").alias("versions"),
            F.min("since").alias("first_received_at"),
            F.max("until").alias("last_received_at"),
            F.expr(f"array_compact(array({changed_columns_sql}))").alias(
                "changed_columns"
            ),
            F.min_by("total_amount", "since").alias("kept_amount"),
            F.max_by("total_amount", "until").alias("latest_amount"),
        )
        .filter("versions > 1")
    )


def orphan_keys(star: Star) -> DataFrame:
    """Return sales totals for each product, store or customer id missing from its dimension, including null ids."""
    dimensions = {
        "product": star.products,
        "store": star.stores,
        "customer": star.customers,
    }
    dimension_keys = union_by_name(
        table.selectExpr(f"'{name}' as dimension", f"{name}_id as missing_id")
        for name, table in dimensions.items()
    )
    foreign_keys = [F.col(f"{name}_id").alias(name) for name in dimensions]
    fact_keys = star.sales.unpivot(
        ["transaction_date", "total_amount"], foreign_keys, "dimension", "missing_id"
    )
    return (
        fill_null_totals(summarize(fact_keys, "dimension", "missing_id"))
        .join(dimension_keys, ["dimension", "missing_id"], "left_anti")
        .select(
            "dimension",
            "missing_id",
            "transactions",
            "revenue",
            "first_date",
            "last_date",
        )
    )
