"""Publish the warehouse reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillstar.files import join
from tillstar.operators.frames import conform_to_schema, union_by_name
from tillstar.operators.reports import format_report, get_report_builders
from tillstar.operators.totals import summarize
from tillstar.schemas import INT, LONG, TEXT, TOTAL, schema_of
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sources.outputs import save_all
from tillstar.star import Star

CONTENTS_SCHEMA = schema_of(
    report_no=INT, report_name=TEXT, row_count=LONG, revenue=TOTAL
)

# Reports that can be built from sales pre-aggregated by a single key.
_REPORTS_BY_KEY = {
    "product_id": (
        "top_products",
        "category_performance",
        "product_profitability",
        "category_turnover",
    ),
    "store_id": ("regional_performance", "store_ranking", "store_age_performance"),
    "customer_id": (
        "segment_performance",
        "top_customers",
        "lifetime_value_by_segment",
    ),
    "transaction_date": (
        "business_totals",
        "monthly_sales",
        "weekday_pattern",
        "yearly_performance",
    ),
}


def publish_reports(
    star: Star, out_dir: str, as_of: date | None = None, formatted: bool = False
) -> DataFrame:
    """Overwrite the 18 reports in ``out_dir`` and return a table of contents built from the saved output.

    Also registers the star schema tables as ``spark.sql`` views under their warehouse names. If ``formatted``
    is true, human-readable copies are written to the ``formatted`` subfolder.
    """
    spark = star.sales.sparkSession
    star.register_views()
    builders = get_report_builders(as_of)
    preaggregated = _preaggregate_stars(star)
    # Submit in reverse order because the last report is the slowest.
    outputs = save_all(
        spark,
        {
            name: partial(builders[name], preaggregated.get(name, star))
            for name in reversed(builders)
        },
        out_dir,
    )
    if formatted:
        save_all(
            spark,
            {name: partial(format_report, outputs[name]) for name in builders},
            join(out_dir, "formatted"),
        )
    return conform_to_schema(
        union_by_name(
            _build_contents_row(report_no, name, outputs[name])
            for report_no, name in enumerate(builders)
        ),
        CONTENTS_SCHEMA,
    )


def _preaggregate_stars(star: Star) -> dict[str, Star]:
    """Map report names to a ``Star`` with materialized aggregates as its sales, so four scans serve 14 reports."""
    aggregates = run_concurrently(
        star.sales.sparkSession,
        (
            partial(materialize, summarize(star.sales, key), "totals")
            for key in _REPORTS_BY_KEY
        ),
    )
    return {
        name: star._replace(sales=totals)
        for names, totals in zip(_REPORTS_BY_KEY.values(), aggregates)
        for name in names
    }


def _build_contents_row(report_no: int, name: str, df: DataFrame) -> DataFrame:
    revenue_exprs = ["sum(revenue) as revenue"] if "revenue" in df.columns else []
    return df.selectExpr(
        f"{report_no} as report_no",
        f"'{name}' as report_name",
        "count(*) as row_count",
        *revenue_exprs,
    )
