"""Incrementally refresh stored customer metrics from newly received sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.files import join
from tillstar.operators.entities import buyer_totals
from tillstar.schemas import DATE, LONG, SALES, TOTAL, select_fields, schema_of
from tillstar.sources.tables import AppendTable, UpsertTable

_LEDGER_SCHEMA = select_fields(
    SALES, "transaction_id", "transaction_date", "customer_id", "total_amount"
)
_METRICS_SCHEMA = schema_of(
    customer_id=LONG,
    lifetime_value=TOTAL,
    transaction_count=LONG,
    first_purchase=DATE,
    last_purchase=DATE,
    inserted_in=LONG,
    updated_in=LONG,
)


class CustomerMetricsStore:
    """A customer metrics table backed by an append-only ledger of processed sales.

    Sales are first inserted into the ledger, which deduplicates by transaction id. Unapplied ledger commits are
    then upserted into the metrics table, which records the last commit applied. Each sale is therefore counted
    exactly once, even after redelivered rows, a repeated refresh or a crash between the two steps.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.ledger = AppendTable(spark, join(folder, "counted_sales"), _LEDGER_SCHEMA)
        self.metrics = UpsertTable(
            spark, join(folder, "customer_metrics"), _METRICS_SCHEMA, ["customer_id"]
        )

    def refresh(self, raw_sales: DataFrame) -> DataFrame:
        """Merge raw sales and return all metrics, with this call's effect on each row in ``refresh_action``."""
        self.ledger.insert_new(raw_sales)
        applied_commit = self.metrics.last_commit()
        latest_commit = self.ledger.last_commit()
        if latest_commit > applied_commit:
            self.metrics.upsert(
                self._changed_rows(
                    self.ledger.read(after=applied_commit), latest_commit
                ),
                latest_commit,
            )
        action = (
            F.when(F.col("inserted_in") > applied_commit, "inserted")
            .when(F.col("updated_in") > applied_commit, "updated")
            .otherwise("unchanged")
        )
        return (
            self.metrics.read()
            .withColumn("refresh_action", action)
            .drop("inserted_in", "updated_in")
        )

    def _changed_rows(self, new_sales: DataFrame, commit: int) -> DataFrame:
        joined = (
            buyer_totals(new_sales)
            .alias("new")
            .join(self.metrics.read().alias("old"), "customer_id", "left")
        )
        return joined.selectExpr(
            "customer_id",
            "new.lifetime_value + coalesce(old.lifetime_value, 0) as lifetime_value",
            "new.transaction_count + coalesce(old.transaction_count, 0) as transaction_count",
            "least(new.first_purchase, old.first_purchase) as first_purchase",
            "greatest(new.last_purchase, old.last_purchase) as last_purchase",
            f"coalesce(old.inserted_in, {commit}) as inserted_in",
            f"{commit} as updated_in",
        )
