"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from tests.tables import settings
from tillstar.operators.dedupe import insert_new
from tillstar.operators.reports import get_report_builders
from tillstar.queries import catalog
from tillstar.scratch import materialize
from tillstar.sources.raw import read_input

PYTHON_NODE_PATTERN = "EvalPython|InArrow|InPandas"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 5000,
        },
    ):
        yield


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that collects the physical plans of a query's result, intermediate writes and checkpoints."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_executed_plan(df)) or write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    return lambda name: "\n".join(
        [get_executed_plan(catalog()[name](spark, small_dir)), *plans]
    )


@pytest.mark.parametrize(
    "name",
    [
        *get_report_builders(),
        "customer_metrics",
        "store_metrics",
        "orphan_keys",
        "cohort_matrix",
    ],
)
def test_reports_avoid_python_udfs_and_broadcast_only_hot_keys(plans_of, name):
    plans = plans_of(name)
    assert not re.search(f"{PYTHON_NODE_PATTERN}|Cartesian", plans)
    assert all("_hot_key" in join for join in re.findall(r"Broadcast\w+Join.*", plans))


@pytest.mark.parametrize(
    "name", ["rfm_scores", "merge_customer_accounts", "profit_bridge"]
)
def test_analyses_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plans_of, name):
    assert not re.search(f"{PYTHON_NODE_PATTERN}|Cartesian|NestedLoop", plans_of(name))


def test_detects_python_udfs_upstream_of_materialized_table(spark, plans_of):
    materialize(
        spark.range(1).mapInArrow(lambda batches: batches, "id long"), "numbers"
    )
    assert re.search(PYTHON_NODE_PATTERN, plans_of("business_totals"))


def test_scan_prunes_unused_columns(spark, small_dir):
    scans = re.findall(
        r"ReadSchema: struct<(transaction_id.*)>",
        get_executed_plan(catalog()["top_products"](spark, small_dir)),
    )
    scanned_columns = [set(re.findall(r"(\w+):", scan)) for scan in scans]
    assert scanned_columns == [
        {"transaction_id", "received_at", "product_id", "quantity", "total_amount"}
    ]


def test_partial_deduplication_runs_before_shuffle(spark, small_dir):
    raw_df, existing_df = (
        read_input(spark, small_dir, name)
        for name in ("raw_transactions", "till_lines")
    )
    plan_above_scan = get_executed_plan(
        insert_new(existing_df, raw_df, "transaction_id")
    ).split("raw_transactions.parquet")[0]
    assert re.search(
        "WindowGroupLimit .* Partial", plan_above_scan.rsplit("Exchange", 1)[1]
    )


def test_delivery_filter_is_pushed_down_and_lines_are_split_once(spark, small_dir):
    plan = get_executed_plan(catalog()["read_csv_transactions"](spark, small_dir))
    assert (
        "EqualTo(file_kind,transactions)" in plan
        and plan.count("regexp_extract_all") == 1
    )
