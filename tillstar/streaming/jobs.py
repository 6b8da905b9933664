"""Structured Streaming jobs.

``feed`` is a stream of raw rows, and ``sales`` is a stream over the table written by :func:`load_sales`.
None of the jobs uses a watermark: every sale must be counted, so late-arriving rows cannot be dropped.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.files import join
from tillstar.functions.dates import utc_date
from tillstar.operators.baskets import BASKET, basket_sizes
from tillstar.operators.entities import buyer_totals, with_category
from tillstar.operators.frames import union_by_name
from tillstar.operators.joins import lookup
from tillstar.operators.quality import daily_faults
from tillstar.operators.totals import summarize_non_null_keys
from tillstar.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RAW_TRANSACTIONS,
    SALES,
    TEXT,
    TIMESTAMP,
    TOTAL,
    schema_of,
)
from tillstar.sources.tables import AppendTable, UpsertTable
from tillstar.streaming.live import LiveTable, StreamOutput, await_all

# Streamed sales keep their arrival timestamp, which the daily close uses to identify late arrivals.
LIVE_SALES = schema_of(*SALES, received_at=TIMESTAMP)

# Key columns of the aggregate tables maintained by the jobs.
TABLE_KEYS = {
    "daily_faults": ("received_date",),
    "customer_metrics": ("customer_id",),
    "region_category_revenue": ("month", "region", "category"),
    "daily_store_close": ("store_id", "transaction_date"),
    "daily_baskets": ("transaction_date",),
}

_REGION_CATEGORY_SCHEMA = schema_of(
    month=DATE,
    region=TEXT,
    category=TEXT,
    transactions=LONG,
    revenue=TOTAL,
    profit=TOTAL,
)
_DAILY_BASKETS_SCHEMA = schema_of(
    transaction_date=DATE,
    baskets=LONG,
    multi_item_baskets=LONG,
    avg_basket_size=DOUBLE,
    max_basket_size=LONG,
    lines=LONG,
)


def read_feed(
    spark: SparkSession, landing_dir: str, schema: StructType = RAW_TRANSACTIONS
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` and its subdirectories. Files are expected to land in arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(str(landing_dir))
    )


def read_live(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current rows of fact_sales, late_sales or an aggregate table, even while its job is running."""
    df = spark.read.parquet(join(output_dir, name)).drop("commit")
    return (
        UpsertTable(spark, join(output_dir, name), df.schema, TABLE_KEYS[name]).read()
        if name in TABLE_KEYS
        else df
    )


def _start_upsert_stream(
    name: str, agg_df: DataFrame, output: StreamOutput
) -> LiveTable:
    return output.upsert(
        agg_df,
        UpsertTable(
            agg_df.sparkSession, output.path(name), agg_df.schema, TABLE_KEYS[name]
        ),
        name,
    )


def load_sales(feed: DataFrame, output: StreamOutput) -> LiveTable:
    """Insert the earliest row per new transaction ID into fact_sales. Fails if the existing table's columns differ.

    Rows are deduplicated against the target table. Unlike ``dropDuplicates``, this avoids unbounded
    streaming state, keeps the earliest row within a batch, and makes batch replays idempotent.
    """
    table = AppendTable(feed.sparkSession, output.path("fact_sales"), LIVE_SALES)
    writer = feed.writeStream.foreachBatch(
        lambda batch_df, _: table.insert_new(batch_df)
    )
    return LiveTable(table, [output.start(feed.sparkSession, writer, "fact_sales")])


def monitor_quality(feed: DataFrame, output: StreamOutput) -> LiveTable:
    """Maintain daily_faults: row counts and data quality failures per arrival date, including duplicates."""
    return _start_upsert_stream("daily_faults", daily_faults(feed), output)


def track_customers(sales: DataFrame, output: StreamOutput) -> LiveTable:
    """Maintain customer_metrics: lifetime value, purchases and tenure for each customer with a sale."""
    return _start_upsert_stream("customer_metrics", buyer_totals(sales), output)


def track_region_categories(
    sales: DataFrame, output: StreamOutput, stores: DataFrame, products: DataFrame
) -> LiveTable:
    """Maintain region_category_revenue by transaction month, including late-arriving sales.

    Each batch is enriched using skew-aware store and product joins, then merged into the existing aggregates.
    """
    key_cols = TABLE_KEYS["region_category_revenue"]
    table = UpsertTable(
        sales.sparkSession,
        output.path("region_category_revenue"),
        _REGION_CATEGORY_SCHEMA,
        key_cols,
    )

    def merge_batch_totals(batch_df: DataFrame) -> DataFrame:
        enriched = lookup(
            with_category(batch_df, products),
            stores.select("store_id", "region"),
            "store_id",
            "inner",
        )
        deltas = summarize_non_null_keys(
            enriched.withColumn("month", F.trunc("transaction_date", "month")),
            *key_cols
        )
        combined = union_by_name(
            [
                deltas.select(
                    *_REGION_CATEGORY_SCHEMA.names, F.lit(True).alias("changed")
                ),
                table.read(),
            ]
        )
        return summarize_non_null_keys(
            combined, *key_cols, changed=F.bool_or("changed")
        ).filter("changed")

    return output.upsert(sales, table, "region_category_revenue", merge_batch_totals)


def close_store_days(
    sales: DataFrame, output: StreamOutput, grace_days: int = 2
) -> LiveTable:
    """Maintain daily_store_close and append sales that arrive after the close to late_sales.

    A day closes ``grace_days`` UTC days after the transaction date. Late arrivals are aggregated separately,
    so a closed day's on-time totals never change.
    """
    flagged_sales = sales.filter("transaction_date is not null").withColumn(
        "late", F.datediff(utc_date("received_at"), "transaction_date") > grace_days
    )
    daily_totals = flagged_sales.groupBy(*TABLE_KEYS["daily_store_close"]).agg(
        F.expr("count_if(not late) as transactions"),
        F.expr("coalesce(sum(if(late, null, total_amount)), 0) as revenue"),
        F.expr("count_if(late) as late_transactions"),
        F.expr("coalesce(sum(if(late, total_amount, null)), 0) as late_revenue"),
    )
    close_job = _start_upsert_stream("daily_store_close", daily_totals, output)
    late_writer = (
        flagged_sales.filter("late")
        .drop("late")
        .writeStream.format("parquet")
        .option("path", output.path("late_sales"))
    )
    return LiveTable(
        close_job.table,
        [
            *close_job.queries,
            output.start(sales.sparkSession, late_writer, "late_sales"),
        ],
    )


def track_baskets(sales: DataFrame, output: StreamOutput) -> LiveTable:
    """Maintain daily_baskets: basket counts and sizes per day. Late line items count toward their original basket.

    Basket sizes are kept in streaming state. Each batch contains the updated sizes and the new line items,
    so the previous sizes can be derived and daily totals updated without rescanning that day's baskets.
    """
    table = UpsertTable(
        sales.sparkSession,
        output.path("daily_baskets"),
        _DAILY_BASKETS_SCHEMA,
        TABLE_KEYS["daily_baskets"],
    )
    line_items = sales.dropna(subset=BASKET).select(*BASKET)
    changes = union_by_name(
        [basket_sizes(line_items), line_items.withColumn("added", F.lit(1))]
    )
    return output.upsert(
        changes, table, "daily_baskets", partial(_apply_daily_basket_changes, table)
    )


def run_all(
    feed: DataFrame, output: StreamOutput, stores: DataFrame, products: DataFrame
) -> None:
    """Run all jobs on one feed until the available data is processed or, with a trigger interval, until one fails."""
    with ExitStack() as stack:
        load_job = stack.enter_context(load_sales(feed, output))
        sales = (load_job.table if output.interval else load_job.wait()).read_stream()
        aggregate_jobs = [
            stack.enter_context(monitor_quality(feed, output)),
            stack.enter_context(track_customers(sales, output)),
            stack.enter_context(
                track_region_categories(sales, output, stores, products)
            ),
            stack.enter_context(close_store_days(sales, output)),
            stack.enter_context(track_baskets(sales, output)),
        ]
        await_all(
            [query for job in (load_job, *aggregate_jobs) for query in job.queries]
        )


def _apply_daily_basket_changes(table: UpsertTable, changes: DataFrame) -> DataFrame:
    basket_deltas = (
        changes.groupBy(*BASKET)
        .agg(
            F.expr("max(basket_size) as size"),
            F.expr("max(basket_size) - sum(added) as earlier_size"),
        )
        .selectExpr(
            "transaction_date",
            "bigint(earlier_size = 0) as baskets",
            "bigint(earlier_size <= 1 and size > 1) as multi_item_baskets",
            "size as max_basket_size",
            "size - earlier_size as lines",
            "true as changed",
        )
    )
    return (
        union_by_name([basket_deltas, table.read()])
        .groupBy("transaction_date")
        .agg(
            F.expr("sum(baskets) as baskets"),
            F.expr("sum(multi_item_baskets) as multi_item_baskets"),
            F.expr("sum(lines) / sum(baskets) as avg_basket_size"),
            F.expr("max(max_basket_size) as max_basket_size"),
            F.expr("sum(lines) as lines"),
            F.expr("any(changed) as changed"),
        )
        .filter("changed")
    )
