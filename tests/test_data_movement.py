"""Tests for how much data is sorted, shuffled and parsed, with low thresholds to force the large-data code paths."""

import gzip
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparison import assert_same_table, run_sql
from tests.tables import make_df, collect_rows, settings
from tillstar.operators import dedupe, joins, quality
from tillstar.queries import catalog, get_equivalent_sql
from tillstar.scratch import materialize


@pytest.fixture(autouse=True)
def little_fits_a_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 4096}):
        yield


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Provide a function that checks a query against its SQL equivalent and returns each write's plan, then the result's."""
    plans, dataframe_class = [], type(spark.range(0))
    original_write = dataframe_class.write.fget

    def record_plan(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return df

    def run_query(name: str) -> list[str]:
        query = catalog()[name]
        assert_same_table(
            record_plan(query(spark, small_dir)),
            run_sql(small_dir, get_equivalent_sql(query)),
        )
        return plans

    monkeypatch.setattr(
        dataframe_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    return run_query


@pytest.fixture
def csv_scans(monkeypatch):
    """Record the columns of every written or collected DataFrame whose plan contains a CSV scan."""
    scans = []
    original_write = DataFrame.write.fget
    original_collect = DataFrame.collect

    def record_scan(df):
        if "Scan csv" in df._jdf.queryExecution().executedPlan().toString():
            scans.append(df.columns)
        return df

    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(record_scan(df)))
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: original_collect(record_scan(df))
    )
    return scans


def get_operator_inputs(operator: str, plans: list[str]) -> str:
    """Return the input columns of all physical plan operators of the given type as one string."""
    return " ".join(
        re.findall(rf"\(\d+\) {operator}\nInput \[\d+\]: (.*)", "\n".join(plans))
    )


def assert_only_duplicate_candidates_ranked(plans: list[str]) -> None:
    ranking_plans = [
        plan for plan in plans if "received_at" in get_operator_inputs("Window", [plan])
    ]
    assert ranking_plans and all(
        "_bits" in get_operator_inputs("Filter", [plan]) for plan in ranking_plans
    )


@pytest.mark.parametrize("filter_bytes", [16, 4096], ids=["full", "sparse"])
@pytest.mark.parametrize("key", ["key", ["key", "count"]])
def test_dedupe_keep_first_is_exact_regardless_of_filter_saturation(
    spark, key, filter_bytes
):
    key_expr = "case id % 20 when 0 then null when 1 then -7 when 2 then id + 1 else id end as key"
    df = spark.range(0, 6000, numPartitions=4).selectExpr(
        key_expr, "string(id % 3) as count", "-id as line_id"
    )
    df = materialize(df.union(df.filter("line_id > -50")), "rows")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": filter_bytes}):
        assert_same_table(
            dedupe.dedupe_keep_first(df, key, few_repeats=True),
            dedupe.dedupe_keep_first(df, key),
        )


def test_dedupe_sorts_only_duplicate_candidates(plans_of):
    assert_only_duplicate_candidates_ranked(plans_of("dedupe_keep_first"))


def test_deliveries_are_written_without_sorting(plans_of, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.DataFrameWriter.partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts"),
    )
    assert "transaction_id" not in get_operator_inputs(
        "Sort", plans_of("stream_quality_monitor")
    )


def test_master_dataset_avoids_sorting_sales_for_joins_and_shuffling_features_by_customer(
    plans_of,
):
    plans = plans_of("master_dataset")
    assert "_salt" not in get_operator_inputs("Sort", plans)
    customer_shuffles = re.findall(
        r"Input .*transaction_id.*\nArguments: hashpartitioning\(customer_id", plans[-1]
    )
    assert len(customer_shuffles) == 1 and "month_name" not in customer_shuffles[0]


@pytest.mark.parametrize("limit", [-1, 1 << 20])
def test_flag_matching_keys_is_exact_at_bitmap_boundaries(spark, limit):
    matched_keys = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    unmatched_keys = [None, -64, -2, 1, 62, 127, 128, 2**63 - 2]
    fact_df = make_df(
        spark, "key bigint", [(key,) for key in matched_keys + unmatched_keys]
    )
    keys_df = make_df(spark, "key bigint", [(key,) for key in [*matched_keys, 0, None]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_same_table(
            joins.flag_matching_keys(fact_df, keys_df, "key", "found"),
            fact_df.withColumn(
                "found", F.col("key").isin(matched_keys).eqNullSafe(True)
            ),
        )


def test_sales_analysis_ranks_only_duplicate_candidates(plans_of):
    assert_only_duplicate_candidates_ranked(plans_of("clean_and_analyze_sales"))


@pytest.mark.parametrize("limit", [-1, 1, 4096, 1 << 20])
def test_hot_key_lookup_matches_left_join_and_avoids_shuffling_hot_keys(
    spark, monkeypatch, limit
):
    key_expr = (
        "case when id % 50 = 0 then null when id % 4 = 0 then id else id % 7 end as key"
    )
    fact_df = spark.range(8000).selectExpr("id", key_expr)
    dim_df = (
        spark.range(6000)
        .union(spark.range(0, 6000, 100))
        .selectExpr("id as key", "md5(string(id)) as name")
    )
    dim_with_counts_df = materialize(
        dim_df.join(fact_df.groupBy("key").count(), "key", "left"), "dimension"
    )
    shuffled_dfs = []
    original_salted_join = joins.salted_join
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda df, *args: shuffled_dfs.append(df) or original_salted_join(df, *args),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = joins.lookup_with_hot_keys(
            fact_df, dim_with_counts_df, "key", "count"
        )
        assert_same_table(
            joined_df, fact_df.join(dim_df, "key", "left").select("id", "key", "name")
        )
    assert sum(df.count() for df in shuffled_dfs) == {4096: 1919, 1 << 20: 0}.get(
        limit, 8000
    )


def test_profile_compares_only_duplicate_candidates(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 50 = 0, null, id) as key", "nullif(id % 3, 0) as value"
    )
    df = materialize(df.union(df.filter("key < 40")), "rows")
    split = dedupe.split_duplicate_candidates(df, ["key"])
    assert split.suspect.count() < 300
    profile = sorted(collect_rows(quality.profile_table(df, "t", split)))
    assert profile == [
        ("t", "key", 120, 6039, 2, 156),
        ("t", "value", 2013, 6039, 2, 156),
    ]
