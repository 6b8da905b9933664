"""Explicit schemas for the input, warehouse and curated tables. Schemas are never inferred from data."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
# MONEY holds a monetary amount or a percentage (0 to 100); TOTAL has extra precision for their sums.
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def schema_of(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


PRODUCTS = schema_of(
    product_id=LONG, product_name=TEXT, category=TEXT, unit_cost=MONEY, unit_price=MONEY
)
STORES = schema_of(
    store_id=LONG, store_name=TEXT, region=TEXT, city=TEXT, state=TEXT, opened_date=DATE
)
CUSTOMERS = schema_of(
    customer_id=LONG,
    customer_name=TEXT,
    email=TEXT,
    join_date=DATE,
    customer_segment=TEXT,
)

_LINE = schema_of(
    transaction_id=LONG,
    transaction_date=DATE,
    store_id=LONG,
    customer_id=LONG,
    product_id=LONG,
    quantity=INT,
)
_PRICED_LINE = schema_of(
    *_LINE,
    unit_price=MONEY,
    discount_pct=MONEY,
    discount_amount=MONEY,
    total_amount=MONEY,
    total_cost=MONEY,
    profit=MONEY,
)

TILL_LINES = schema_of(*_LINE, discount_pct=MONEY, payment_method=TEXT)
TRANSACTIONS = schema_of(
    *_PRICED_LINE,
    payment_method=TEXT,
    year=INT,
    month=INT,
    quarter=INT,
    day_of_week=TEXT,
    profit_margin=MONEY,
)
RAW_TRANSACTIONS = schema_of(*TRANSACTIONS, received_at=TIMESTAMP)
SALES = schema_of(*_PRICED_LINE, profit_margin=MONEY, payment_method=TEXT)
DELIVERY_LINES = schema_of(
    line_id=LONG, file_name=TEXT, file_kind=TEXT, line_no=INT, line_text=TEXT
)

INPUT_TABLES = {
    "raw_products": PRODUCTS,
    "raw_stores": STORES,
    "raw_customers": CUSTOMERS,
    "raw_transactions": RAW_TRANSACTIONS,
    "till_lines": TILL_LINES,
    "delivery_lines": DELIVERY_LINES,
}

TRANSACTIONS_CLEANED = schema_of(
    *_PRICED_LINE,
    payment_method=TEXT,
    year=INT,
    month=INT,
    quarter=INT,
    day_of_week=INT,
    profit_margin=MONEY,
    calculated_profit=MONEY,
    month_name=TEXT,
    day_name=TEXT,
    week_of_year=INT,
    is_weekend=INT,
    season=TEXT,
    profit_margin_pct=DOUBLE,
    discount_given=INT,
    revenue_per_unit=DOUBLE,
    transaction_size=TEXT,
)
PRODUCTS_CLEANED = schema_of(
    *PRODUCTS,
    total_units_sold=LONG,
    total_revenue=TOTAL,
    total_profit=TOTAL,
    num_sales=LONG,
    avg_profit_per_sale=DOUBLE,
    margin_pct=DOUBLE,
    margin_category=TEXT,
)
STORES_CLEANED = schema_of(
    *STORES,
    total_revenue=TOTAL,
    total_profit=TOTAL,
    num_transactions=LONG,
    unique_customers=LONG,
    revenue_per_transaction=DOUBLE,
    revenue_per_customer=DOUBLE,
)
CUSTOMERS_CLEANED = schema_of(
    *CUSTOMERS,
    lifetime_value=TOTAL,
    transaction_count=LONG,
    customer_tenure_days=INT,
    avg_order_value=DOUBLE,
)
MASTER_DATASET = schema_of(
    *TRANSACTIONS_CLEANED,
    product_name=TEXT,
    category=TEXT,
    margin_category=TEXT,
    store_name=TEXT,
    region=TEXT,
    city=TEXT,
    customer_segment=TEXT,
    lifetime_value=TOTAL,
)

CURATED_TABLES = {
    "products_cleaned": PRODUCTS_CLEANED,
    "stores_cleaned": STORES_CLEANED,
    "customers_cleaned": CUSTOMERS_CLEANED,
    "transactions_cleaned": TRANSACTIONS_CLEANED,
    "master_dataset": MASTER_DATASET,
}


@dataclass(frozen=True)
class TableSpec:
    """A star schema table: its source file kind and schema, and its warehouse name and schema."""

    kind: str
    delivered: StructType
    name: str
    stored: StructType

    @property
    def key(self) -> str:
        return self.stored.names[0]

    @property
    def raw_name(self) -> str:
        return f"raw_{self.kind}"


DIM_PRODUCTS = TableSpec("products", PRODUCTS, "dim_products", PRODUCTS)
DIM_STORES = TableSpec("stores", STORES, "dim_stores", STORES)
DIM_CUSTOMERS = TableSpec("customers", CUSTOMERS, "dim_customers", CUSTOMERS)
FACT_SALES = TableSpec("transactions", TRANSACTIONS, "fact_sales", SALES)

DIMENSIONS = (DIM_PRODUCTS, DIM_STORES, DIM_CUSTOMERS)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
