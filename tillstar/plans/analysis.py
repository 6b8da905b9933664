"""Cleaning and exploratory analysis job that builds summaries, RFM scores, cohorts and baskets from raw tables."""

from pyspark.sql import DataFrame

from tillstar.operators import exploration, quality
from tillstar.operators.baskets import basket_summary
from tillstar.operators.cohorts import cohort_matrix
from tillstar.operators.dedupe import (
    dedupe_raw_transactions,
    split_duplicate_candidates,
)
from tillstar.operators.frames import merge_single_row_frames
from tillstar.operators.rfm import rfm_distribution, rfm_scores
from tillstar.plans.curation import build_curated
from tillstar.sources.curated import Curated
from tillstar.sources.outputs import save, save_all
from tillstar.star import Star


def clean_and_analyze(raw: Star, out_dir: str, curated_csv: bool = False) -> DataFrame:
    """Save the curated tables and each analysis by name in ``out_dir``, and return the ``headline`` row.

    Transactions are deduplicated once while building the curated tables, which all analyses then read. If
    ``curated_csv`` is true, the five curated tables are also exported as CSV.
    """
    duplicate_split = split_duplicate_candidates(raw.sales, ["transaction_id"])
    curated = build_curated(
        dedupe_raw_transactions(raw, split=duplicate_split),
        Curated(raw.sales.sparkSession, out_dir),
    )
    if curated_csv:
        curated.export_csv(out_dir)
    sales = curated.read("transactions_cleaned")
    master = curated.master()
    customer_sales = curated.sales_by_customer()
    outputs = save_all(
        curated.spark,
        {
            "rfm_distribution": lambda: rfm_distribution(
                save(rfm_scores(customer_sales), out_dir, "rfm_scores")
            ),
            "audit_data_quality": lambda: quality.audit(raw.sales, sales),
            "profile_tables": lambda: quality.profile_tables(raw, duplicate_split),
            "summary_statistics": lambda: exploration.summary_statistics(sales),
            "revenue_breakdown": lambda: exploration.revenue_breakdown(sales),
            "cohort_matrix": lambda: cohort_matrix(customer_sales),
            "basket_summary": lambda: basket_summary(customer_sales),
            "revenue_by_year": lambda: exploration.revenue_by_year(sales),
            "top_months": lambda: exploration.top_months(sales),
            "category_summary": lambda: exploration.category_summary(master),
            "region_summary": lambda: exploration.region_summary(master),
            "segment_summary": lambda: exploration.segment_summary(master),
        },
        out_dir,
    )
    duplicate_check = outputs["audit_data_quality"].filter("check_name = 'duplicate'")
    headline = merge_single_row_frames(
        duplicate_check.selectExpr(
            "rows_checked as rows_read", "rows_flagged as duplicates_removed"
        ),
        outputs["revenue_breakdown"],
        outputs["cohort_matrix"].selectExpr("count(*) as cohorts_tracked"),
        outputs["basket_summary"],
    )
    return save(headline, out_dir, "headline")
