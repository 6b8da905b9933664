"""Tests comparing the distributed operators with brute-force results, forcing the large-data code paths."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tests.tables import make_df, collect_rows, settings
from tillstar.operators import graph
from tillstar.operators.joins import fits_broadcast, lookup, salted_join
from tillstar.operators.ordering import add_running_totals, prefilter_lowest_keys
from tillstar.operators.quality import profile_table
from tillstar.operators.rfm import rfm_scores


@pytest.fixture(autouse=True)
def like_large_data(spark):
    """Disable automatic broadcast joins and AQE partition coalescing."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 7,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        ("a int, b double", rows)
        for rows in ([(2, 1.0)], [(1, 1.000001)], [(1, None)], [(1, 1.0)] * 2)
    ]
    + [("a bigint, b double", [(1, 1.0)])],
)
def test_assert_same_table_detects_differences(spark, schema, rows):
    with pytest.raises(AssertionError):
        assert_same_table(
            make_df(spark, schema, rows), make_df(spark, "a int, b double", [(1, 1.0)])
        )


def skewed_facts(spark):
    return spark.range(0, 6000, numPartitions=40).selectExpr(
        "id", "case id % 3 when 0 then 1 when 1 then null else id % 500 end as key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = skewed_facts(spark)
    dim_df = spark.range(300).selectExpr("id as key", "id * 2 as value")
    assert not fits_broadcast(dim_df)
    assert_same_table(
        salted_join(fact_df, dim_df, "key", how, rows_per_salt=50),
        fact_df.join(dim_df, "key", how),
    )
    joined_df = lookup(fact_df, dim_df, "key", how)
    assert joined_df.columns[:2] == fact_df.columns
    assert_same_table(
        joined_df, fact_df.join(dim_df, "key", how).select(*joined_df.columns)
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    joined_df = salted_join(
        skewed_facts(spark), spark.range(300).toDF("key"), "key", rows_per_salt=50
    )
    key_partition_counts = Counter(
        collect_rows(
            joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
        )
    )
    assert max(key_partition_counts.values()) < 2000 / 3


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(2)
    rows = [(row_id, rng.choice([7, 7, rng.randint(-50, 50)])) for row_id in range(600)]
    ranked_df = add_running_totals(
        make_df(spark, "id int, value bigint", rows),
        [F.desc("value"), "id"],
        {"place": F.lit(1), "sum": F.col("value")},
    )
    ids, values = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    expected = list(zip(range(1, 601), ids, accumulate(values), [sum(values)] * 600))
    assert (
        sorted(collect_rows(ranked_df, "place", "id", "sum", "sum_overall")) == expected
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark):
    joined_df = salted_join(
        skewed_facts(spark), spark.range(300).toDF("key"), "key", rows_per_salt=50
    )
    ranked_df = add_running_totals(joined_df, ["id"], {"place": F.lit(1)})
    spark_env = spark.sparkContext._jsc.sc().env()
    for _ in range(2):
        assert sorted(row.id for row in joined_df.collect()) == list(range(6000))
        assert sorted((row.id, row.place) for row in ranked_df.collect()) == list(
            enumerate(range(1, 6001))
        )
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("buyers", [6, 7, 53])
def test_rfm_scores_match_pandas_quartiles(spark, buyers):
    rng = random.Random(buyers)
    rows = [
        (customer_id, rng.randint(0, 900), Decimal(rng.randint(-500, 9000)) / 100)
        for customer_id in range(buyers)
        for _ in range(rng.randint(1, 3))
    ]
    sales_df = make_df(
        spark, "customer_id bigint, day int, total_amount decimal(18,2)", rows
    )
    scores_df = rfm_scores(
        sales_df.withColumn("transaction_date", F.date_from_unix_date("day"))
    ).orderBy("customer_id")
    actual = scores_df.toArrow().to_pandas()
    assert list(actual.r_score) == list(4 - pd.qcut(actual.recency, 4, labels=False))
    frequency_ranks = np.argsort(actual.frequency, kind="stable").argsort()
    assert list(actual.f_score) == list(1 + pd.qcut(frequency_ranks, 4, labels=False))
    assert list(actual.m_score) == list(
        1 + pd.qcut(actual.monetary.astype(float), 4, labels=False)
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    nodes = random.Random(4).sample(range(-500, 500), 400)
    path = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(cycle + cycle[:2]),
    ]
    components_df = graph.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    assert sorted(collect_rows(components_df)) == sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_pagerank_matches_linear_system_solution(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(graph, "broadcast_limit", lambda spark: broadcast_bytes)
    # Use an isolated edge, a star and a triangle with a leaf node: bipartite and disconnected graphs converge slowest.
    edges = [
        (0, 1, 1),
        (2, 3, 1),
        (2, 4, 900),
        (2, 5, 3),
        (6, 7, 2),
        (7, 8, 5),
        (6, 8, 1),
        (8, 9, 1),
    ]
    weights = np.zeros((10, 10))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(10) - 0.85 * weights / weights.sum(axis=0), np.full(10, 0.015)
    )
    actual = (
        graph.pagerank(make_df(spark, "a bigint, b bigint, w bigint", edges))
        .orderBy("node")
        .collect()
    )
    np.testing.assert_allclose([row.score for row in actual], expected, rtol=1e-9)
    assert [row.degree for row in actual] == list(np.count_nonzero(weights, axis=0))


@pytest.mark.parametrize("n", [0, 1, 40, 299, 300, 5000])
def test_prefilter_keeps_all_rows_for_lowest_keys_with_few_extra_keys(spark, n):
    keys = sorted(random.Random(1).sample(range(-(2**62), 2**62, 2**40), 300))
    rows = [(key,) for key in [None, *keys, *keys[::3], *keys[:1] * 500]]
    key_counts = Counter(
        collect_rows(
            prefilter_lowest_keys(make_df(spark, "key bigint", rows), "key", n)
        )
    )
    assert min(n, len(keys)) <= len(key_counts) <= 1.25 * n
    assert key_counts == {(key,): rows.count((key,)) for key in keys[: len(key_counts)]}


def test_profile_distinguishes_rows_that_differ_only_in_value_position(spark):
    distinct_rows = [
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("", "a", None),
        (None, None, None),
    ]
    distinct_rows += [
        ("ab", "c", []),
        ("a", "bc", []),
        ("a", "bc", [None]),
        ("a", "bc", [None, 1]),
        ("a", "bc", [1, None]),
    ]
    df = spark.createDataFrame(
        distinct_rows + distinct_rows[4:7],
        "count string, nulls string, items array<int>",
    )
    assert sorted(collect_rows(profile_table(df, "t"))) == [
        ("t", "count", 3, 13, 3, 3),
        ("t", "items", 6, 13, 3, 3),
        ("t", "nulls", 3, 13, 3, 3),
    ]
