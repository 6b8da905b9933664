"""Seeded sample data of any size, for demos and load tests.

Every random value is derived from a hash of the seed and the row ID, so the output is identical on any cluster.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.draws import DeterministicRandom
from tillstar.operators.frames import conform_to_schema, literal_table
from tillstar.operators.ordering import add_running_totals
from tillstar.operators.pricing import price_lines, add_export_calendar
from tillstar.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS, select_fields
from tillstar.scratch import materialize
from tillstar.star import Star

# Sample retailer defaults: seed, sales period, product catalog, regions, customer segments and payment methods.
SEED = 42
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 12, 31)
CATALOG = {
    "Electronics": (
        "Laptop",
        "Smartphone",
        "Tablet",
        "Headphones",
        "Smart Watch",
        "Camera",
    ),
    "Clothing": ("T-Shirt", "Jeans", "Jacket", "Sneakers", "Dress", "Sweater"),
    "Home & Garden": ("Coffee Maker", "Blender", "Vacuum", "Plant Pot", "Lamp", "Rug"),
    "Sports": (
        "Yoga Mat",
        "Dumbbells",
        "Tennis Racket",
        "Football",
        "Bicycle",
        "Running Shoes",
    ),
    "Books": ("Fiction Novel", "Cookbook", "Biography", "Self-Help", "Children's Book"),
    "Toys": ("Board Game", "Puzzle", "Action Figure", "Doll", "Building Blocks"),
    "Food & Beverage": ("Coffee Beans", "Chocolate", "Tea", "Snacks", "Wine"),
}
REGIONS = ("North", "South", "East", "West", "Central")
SEGMENTS = ("Regular", "Premium", "VIP")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Cash", "Digital Wallet")

# Uniform sampling ranges: unit cost, price-to-cost ratio, and day offsets from FIRST_DAY.
UNIT_COST = (5, 500)
MARKUP = (1.3, 2.5)
OPENING_DAYS = (-1825, -365)
JOINING_DAYS = (0, 1095)
CITIES_PER_REGION = 3

# Sampling weights for quantities (with per-category overrides) and discount percentages.
QUANTITY_WEIGHTS = {1: 50, 2: 25, 3: 15, 4: 7, 5: 3}
CATEGORY_QUANTITY_WEIGHTS = {"Electronics": {1: 90, 2: 10}}
DISCOUNT_WEIGHTS = {0: 4, 5: 1, 10: 1, 15: 1, 20: 1, 30: 1}


def _random_date(
    rng: DeterministicRandom, base_date: date, min_days: int, max_days: int
) -> Column:
    return F.date_add(
        F.lit(base_date), rng.integer("day", min_days, max_days).cast("int")
    )


def generate_products(
    spark: SparkSession,
    catalog: Mapping[str, Sequence[str]] = CATALOG,
    seed: int = SEED,
) -> DataFrame:
    """Generate one product per name in the catalog, with a random cost and markup."""
    entries = (
        (name, category) for category, names in catalog.items() for name in names
    )
    rows = ((product_id, *product) for product_id, product in enumerate(entries, 1))
    rng = DeterministicRandom("product_id", seed)
    cost = rng.uniform("cost", *UNIT_COST)
    products = literal_table(
        spark, rows, select_fields(PRODUCTS, "product_id", "product_name", "category")
    )
    price_cols = {
        "unit_cost": cost,
        "unit_price": cost * rng.uniform("markup", *MARKUP),
    }
    return conform_to_schema(products.withColumns(price_cols), PRODUCTS)


def generate_stores(
    spark: SparkSession,
    regions: Sequence[str] = REGIONS,
    stores_per_region: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Generate stores for each region, with opening dates one to five years before ``FIRST_DAY``."""
    rng = DeterministicRandom("id", seed)
    region = F.get(F.lit(list(regions)), F.expr(f"int(id div {stores_per_region})"))
    stores = spark.range(len(regions) * stores_per_region).withColumns(
        {
            "store_id": F.col("id") + 1,
            "store_name": F.format_string(
                "Store_%s_%d", region, F.col("id") % stores_per_region + 1
            ),
            "region": region,
            "city": F.format_string(
                "City_%s_%d", region, rng.integer("city", 1, CITIES_PER_REGION)
            ),
            "state": region,
            "opened_date": _random_date(rng, FIRST_DAY, *OPENING_DAYS),
        }
    )
    return conform_to_schema(stores, STORES)


def generate_customers(
    spark: SparkSession, n: int = 5000, seed: int = SEED
) -> DataFrame:
    """Generate ``n`` customers with join dates in the sales period, uniformly distributed across segments."""
    rng = DeterministicRandom("id", seed)
    customers = spark.range(1, n + 1).withColumns(
        {
            "customer_id": F.col("id"),
            "customer_name": F.format_string("Customer_%d", "id"),
            "email": F.format_string("customer%d@example.com", "id"),
            "join_date": _random_date(rng, FIRST_DAY, *JOINING_DAYS),
            "customer_segment": rng.choice("segment", SEGMENTS),
        }
    )
    return conform_to_schema(customers, CUSTOMERS)


def _join_random_dimension_row(
    line_items: DataFrame, dimension: DataFrame, rng: DeterministicRandom
) -> DataFrame:
    """Join each line item to a random row of ``dimension``, whose first column is a key that may have gaps."""
    key = dimension.columns[0]
    indexed = materialize(
        add_running_totals(dimension, [key], {"slot": F.lit(1)}).drop("slot_overall"),
        "members",
    )
    row_count = indexed.count()
    if not row_count:
        raise ValueError(f"there is no {key} to draw from")
    return (
        line_items.withColumn("slot", rng.integer(key, 1, row_count))
        .join(indexed, "slot")
        .drop("slot")
    )


def generate_sales(
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
    n: int = 50_000,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Generate ``n`` priced sales in the export format, uniformly distributed across dates and dimension rows."""
    rng = DeterministicRandom("transaction_id", seed)
    line_items = products.sparkSession.range(1, n + 1).toDF("transaction_id")
    for dimension in (
        customers.select("customer_id"),
        stores.select("store_id"),
        products.drop("product_name"),
    ):
        line_items = _join_random_dimension_row(line_items, dimension, rng)
    quantity_overrides = (
        F.when(F.col("category") == category, rng.weighted("quantity", weights))
        for category, weights in CATEGORY_QUANTITY_WEIGHTS.items()
    )
    random_cols = {
        "transaction_date": _random_date(
            rng, start_date, 0, (end_date - start_date).days
        ),
        "quantity": F.coalesce(
            *quantity_overrides, rng.weighted("quantity", QUANTITY_WEIGHTS)
        ),
        "discount_pct": rng.weighted("discount", DISCOUNT_WEIGHTS),
        "payment_method": rng.choice("payment", PAYMENT_METHODS),
    }
    return conform_to_schema(
        add_export_calendar(price_lines(line_items.withColumns(random_cols))),
        TRANSACTIONS,
    )


def generate_star(
    spark: SparkSession, sales: int = 50_000, customers: int = 5000, seed: int = SEED
) -> Star:
    """Generate a complete sample star schema with the given numbers of sales and customers."""
    dimensions = (
        generate_products(spark, seed=seed),
        generate_stores(spark, seed=seed),
        generate_customers(spark, customers, seed),
    )
    return Star(*dimensions, generate_sales(*dimensions, n=sales, seed=seed))
