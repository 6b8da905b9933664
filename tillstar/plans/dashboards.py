"""Publish the five dashboards as tables that any charting tool can read.

Each dashboard takes a star schema with cleaned sales, computes the aggregates shared by its panels in one pass,
overwrites the panel tables in ``out_dir`` and returns the union of the main panels, read back from storage.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.files import join
from tillstar.operators import panels
from tillstar.operators.frames import union_by_name
from tillstar.operators.joins import lookup
from tillstar.operators.totals import (
    join_sales_totals,
    summarize,
    summarize_non_null_keys,
)
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sources.curated import Curated
from tillstar.sources.outputs import save, save_all
from tillstar.star import Star

Panels = Mapping[str, Callable[[DataFrame], DataFrame]]

# Columns the dashboards read from the curated tables that grow over time.
_REQUIRED_COLUMNS = {
    "customers_cleaned": ("customer_id", "customer_segment"),
    "transactions_cleaned": (
        "transaction_date",
        "store_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "total_amount",
        "profit",
        "payment_method",
        "profit_margin_pct",
        "transaction_size",
    ),
}


def _publish(
    totals: DataFrame,
    out_dir: str,
    main_panels: Panels,
    extra_panels: Panels | None = None,
) -> DataFrame:
    shared_totals = materialize(totals, "totals")
    builders = {
        name: partial(panel, shared_totals)
        for name, panel in {**(extra_panels or {}), **main_panels}.items()
    }
    outputs = save_all(shared_totals.sparkSession, builders, out_dir)
    return union_by_name(
        outputs[name].select(F.lit(name).alias("panel"), "*") for name in main_panels
    )


def revenue_trends(star: Star, out_dir: str) -> DataFrame:
    """Publish revenue and profit by month, quarter, weekday and season."""
    totals = summarize(
        star.sales.select("transaction_date", "total_amount", "profit"),
        "transaction_date",
    )
    main_panels = {
        "month": panels.monthly_trend,
        "quarter": panels.quarterly_trend,
        "weekday": panels.weekday_revenue,
        "season": panels.season_revenue,
    }
    return _publish(totals, out_dir, main_panels).drop("month", "year", "quarter")


def products(star: Star, out_dir: str) -> DataFrame:
    """Publish category revenue, category margin versus target, top products, and price versus profit."""
    sales = star.sales.select(
        "product_id", "quantity", "unit_price", "total_amount", "profit"
    )
    totals = join_sales_totals(
        sales,
        star.products.select("product_id", "product_name", "category"),
        "product_id",
    )
    main_panels = {
        "category_revenue": panels.category_revenue,
        "category_margin": panels.category_margin,
        "top_products": panels.top_product_revenue,
        "price_vs_profit": panels.price_vs_profit,
    }
    return _publish(totals, out_dir, main_panels)


def geography(star: Star, out_dir: str) -> DataFrame:
    """Publish revenue and transaction share by region, top stores, and the region-by-category matrix."""
    sales = lookup(
        star.sales, star.products.select("product_id", "category"), "product_id"
    )
    aggregated = summarize(
        sales.select("store_id", "category", "total_amount", "profit"),
        "store_id",
        "category",
    )
    totals = aggregated.join(
        star.stores.select("store_id", "store_name", "region"), "store_id"
    )
    main_panels = {
        "region": panels.region_revenue,
        "top_stores": panels.top_stores,
        "region_category": panels.region_category_cells,
    }
    extra_panels = {
        "region_share": panels.region_transaction_share,
        "revenue_grid": panels.region_category_matrix,
    }
    return _publish(totals, out_dir, main_panels, extra_panels).select(
        "panel",
        "position",
        "label",
        "category",
        "revenue",
        "profit",
        "transactions",
        "share_pct",
    )


def customers(star: Star, out_dir: str) -> DataFrame:
    """Publish revenue and buyer share by segment, sales by size, and the lifetime value histogram."""
    sales = star.sales.select("customer_id", "transaction_size", "total_amount")
    known_customers = star.customers.select(
        "customer_id", "customer_segment", F.lit(True).alias("known")
    )
    totals = summarize(sales, "customer_id", "transaction_size").join(
        known_customers, "customer_id", "left"
    )

    def build_ltv_histogram(shared_totals: DataFrame) -> DataFrame:
        buyers = summarize_non_null_keys(shared_totals.filter("known"), "customer_id")
        return panels.lifetime_value_histogram(
            buyers.selectExpr("revenue as lifetime_value")
        )

    main_panels = {"segment": panels.segment_revenue, "size": panels.size_distribution}
    published = _publish(
        totals, out_dir, main_panels, {"lifetime_value_histogram": build_ltv_histogram}
    )
    save(
        panels.customer_share_from_segments(published.filter("panel = 'segment'")),
        out_dir,
        "segment_share",
    )
    return published


def discounts(star: Star, out_dir: str) -> DataFrame:
    """Publish sales and margin by discount range, revenue by payment method, and the margin histogram."""
    group_keys = ("discount_pct", "payment_method", "profit_margin_pct")
    totals = summarize(star.sales.select(*group_keys, "total_amount"), *group_keys)
    main_panels = {
        "discount": panels.discount_impact,
        "overall": panels.overall_margin,
        "payment": panels.payment_revenue,
    }
    return _publish(
        totals, out_dir, main_panels, {"margin_histogram": panels.margin_histogram}
    ).drop("overall_avg_margin")


def publish_dashboards(star: Star, out_dir: str) -> None:
    """Publish all five dashboards, each to a subfolder named after it."""
    jobs = (customers, discounts, geography, products, revenue_trends)
    run_concurrently(
        star.sales.sparkSession,
        (partial(job, star, join(out_dir, job.__name__)) for job in jobs),
    )


def publish_from_curated(curated: Curated, out_dir: str) -> None:
    """Validate the curated tables and publish all five dashboards from them."""
    publish_dashboards(curated.checked_star(_REQUIRED_COLUMNS), out_dir)
