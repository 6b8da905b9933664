"""Tests that sample data has the expected value ranges and distributions regardless of partitioning."""

import pandas as pd
import pytest

from tests.comparison import assert_same_table
from tests.tables import settings
from tillstar.operators.quality import orphan_keys, profit_mismatches
from tillstar.sources import sample_data
from tillstar.sources.raw import read_raw


@pytest.fixture(scope="module")
def star(spark):
    return sample_data.generate_star(spark)


def assert_frequencies(values: pd.Series, weights: dict) -> None:
    expected = {
        value: weight / sum(weights.values()) for value, weight in weights.items()
    }
    assert values.value_counts(normalize=True).to_dict() == pytest.approx(
        expected, abs=0.02
    )


def days_from_start(dates: pd.Series) -> pd.Series:
    return dates.map(lambda day: (day - sample_data.FIRST_DAY).days)


def test_dimensions_have_expected_ranges_and_distributions(star):
    products, stores, customers = (table.toArrow().to_pandas() for table in star[:3])
    assert (
        list(products.product_id) == list(range(1, 40))
        and products.category.nunique() == 7
    )
    assert products.unit_cost.between(5, 500).all()
    assert (
        (products.unit_price / products.unit_cost)
        .astype(float)
        .between(1.29, 2.51)
        .all()
    )
    assert (
        list(stores.store_name[2:4]) == ["Store_North_3", "Store_South_1"]
        and len(stores) == 15
    )
    assert days_from_start(stores.opened_date).between(-1825, -365).all()
    assert (
        customers.email.nunique() == 5000
        and days_from_start(customers.join_date).between(0, 1095).all()
    )
    assert_frequencies(
        customers.customer_segment, dict.fromkeys(sample_data.SEGMENTS, 1)
    )


def test_sales_have_expected_ranges_and_distributions(star):
    sales = (
        star.sales.join(star.products.select("product_id", "category"), "product_id")
        .toArrow()
        .to_pandas()
    )
    assert sorted(sales.transaction_id) == list(range(1, 50_001))
    assert set(days_from_start(sales.transaction_date)) == set(range(1096))
    is_electronics = sales.category == "Electronics"
    assert_frequencies(sales.quantity[is_electronics], {1: 9, 2: 1})
    assert_frequencies(sales.quantity[~is_electronics], sample_data.QUANTITY_WEIGHTS)
    assert_frequencies(sales.discount_pct, sample_data.DISCOUNT_WEIGHTS)
    assert_frequencies(
        sales.payment_method, dict.fromkeys(sample_data.PAYMENT_METHODS, 1)
    )
    assert sales.groupby(["store_id", "product_id"]).ngroups == 15 * 39
    assert orphan_keys(star).isEmpty() and profit_mismatches(star.sales).isEmpty()


def test_generated_values_depend_only_on_seed(spark, star):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": False}
    ):
        expected_df = star.sales.where("transaction_id <= 500")
        assert_same_table(
            sample_data.generate_star(spark, sales=500).sales, expected_df
        )
    assert (
        sample_data.generate_products(spark, seed=1).collect()
        != star.products.collect()
    )


def test_generates_sales_from_existing_dimensions(spark, small_dir):
    sales_df = sample_data.generate_sales(*read_raw(spark, small_dir)[:3], 400)
    assert (
        sales_df.count() == 400
        and orphan_keys(read_raw(spark, small_dir)._replace(sales=sales_df)).isEmpty()
    )
