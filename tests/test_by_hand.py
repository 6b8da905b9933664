"""Query tests with hand-computed results covering ties, nulls and rounding midpoints. All names are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.tables import raw_row, write_tables
from tillstar.queries import catalog
from tillstar.schemas import CUSTOMERS, PRODUCTS, STORES

RECEIVED_AT = "2024-02-01"


def sale(
    transaction_id,
    day,
    store_id,
    customer_id,
    product_id,
    quantity,
    measure_values,
    payment_method,
):
    """Build a sale row. ``measure_values`` is space-separated unit price, discount %, amount, profit and margin ("-" for null)."""
    columns = ("unit_price", "discount_pct", "total_amount", "profit", "profit_margin")
    measures = {
        column: None if text == "-" else Decimal(text)
        for column, text in zip(columns, measure_values.split())
    }
    foreign_keys = {
        "store_id": store_id,
        "customer_id": customer_id,
        "product_id": product_id,
    }
    return (
        raw_row(
            transaction_id,
            RECEIVED_AT,
            day,
            quantity=quantity,
            payment_method=payment_method,
            **foreign_keys,
        )
        | measures
    )


SALES = [
    sale(1, "2023-01-10", 1, 1, 1, 1, "0.01 - 0.01 0.01 0.01", "Cash"),
    sale(2, "2023-01-11", 1, 1, 1, 2, "0.02 10 9.99 1.99 0.02", "Cash"),
    sale(3, "2024-01-05", 2, 2, 2, 4, "5 20 10.01 2 -", "Card"),
    sale(4, "2023-12-31", 3, 3, 3, 1, "20 0 20.02 -1 -0.01", "Card"),
    sale(5, "2024-01-07", 3, 3, 3, -1, "- 0 -0.01 -1 -0.02", None),
    sale(6, None, 4, 4, 4, None, "- - - - -", "cash"),
    sale(7, "2023-03-01", 99, None, 99, 1, "5 0 5 1 20", "Cash"),
]
DUPLICATE_SALES = [
    SALES[1],
    SALES[0] | raw_row(1, "2024-03-01", "2023-01-10", "500", payment_method=None),
]


def format_rows(df) -> list[str]:
    def format_value(value) -> str:
        return (
            "-"
            if value is None
            else f"{value:.6g}" if isinstance(value, float) else str(value)
        )

    return [" ".join(map(format_value, row)) for row in df.collect()]


def rows_to_dicts(schema, *rows) -> list[dict]:
    return [dict(zip(schema.names, row)) for row in rows]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    lines = [
        "header",
        "4,Filled,c@example.com,,",
        "8,Bad,,2023-02-29,",
        '8,"Di,""D""","",2024-02-29,',
        "8,Later,,,",
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        raw_transactions=DUPLICATE_SALES + SALES,
        raw_stores=rows_to_dicts(
            STORES,
            (1, "A", "North"),
            (2, "A", "North"),
            (3, "B", "South"),
            (4, "C"),
            (5, "D", "North"),
        ),
        raw_products=rows_to_dicts(
            PRODUCTS,
            (1, "Pen", "Office"),
            (2, "Ink", "Office"),
            (3, "Toy", "Play"),
            (4, "Odd"),
            (5,),
        ),
        raw_customers=rows_to_dicts(
            CUSTOMERS,
            (1, "Ann", "a@example.com", None, "Basic"),
            (2, "Ann", "a@example.com", date(2020, 1, 1), "Basic"),
            (3, "Bo", "b@example.com", None, "Plus"),
            (4, "Cy"),
        ),
        delivery_lines=[
            {
                "line_id": line_no,
                "file_name": "customers_1.csv",
                "file_kind": "customers",
                "line_no": line_no,
                "line_text": line,
            }
            for line_no, line in enumerate(lines, 1)
        ],
    )


def test_sales_cube_distinguishes_null_year_from_grand_total(spark, tables):
    cube_df = catalog()["sales_cube"](spark, tables).drop(
        "region", "category", "customer_segment"
    )
    actual = sorted(format_rows(cube_df.filter("rolled_up in (7, 15)")))
    assert actual == [
        "15 - 7 4 45.02 3.00",
        "7 - 1 1 0.00 0.00",
        "7 2023 4 2 35.02 2.00",
        "7 2024 2 2 10.00 1.00",
    ]


def test_conflicting_resends_excludes_exact_duplicates(spark, tables):
    conflicts_df = catalog()["conflicting_resends"](spark, tables).drop(
        "first_received_at", "last_received_at"
    )
    assert format_rows(conflicts_df) == [
        "1 2 2 ['payment_method', 'total_amount'] 0.01 500.00"
    ]


def test_median_is_interpolated_for_even_number_of_repurchase_intervals(
    spark, tmp_path
):
    days = [
        str(date(2024, 2, 20) + timedelta(offset)) for offset in (0, 1, 3, 3, 10, 14)
    ] + [None]
    sales = [
        raw_row(transaction_id, RECEIVED_AT, day, customer_id=7)
        for transaction_id, day in enumerate(days)
    ]
    intervals_df = catalog()["repurchase_intervals"](
        spark, write_tables(tmp_path, raw_transactions=sales)
    )
    assert format_rows(intervals_df) == ["7 5 3.5 3 7 4"]


def test_cross_sell_pairs_does_not_overflow_on_max_amounts(spark, tmp_path):
    max_amount = "9999999999999999.99"
    sales = [
        raw_row(
            n,
            RECEIVED_AT,
            "2024-01-01",
            max_amount,
            customer_id=1,
            product_id=1 + n // 10,
        )
        for n in range(11)
    ]
    input_dir = write_tables(
        tmp_path,
        raw_transactions=sales,
        raw_products=rows_to_dicts(PRODUCTS, (1, "Pen"), (2, "Ink")),
    )
    assert format_rows(catalog()["cross_sell_pairs"](spark, input_dir)) == [
        "Pen Ink 10 199999999999999999.80"
    ]


def test_profit_bridge_scales_prior_year_to_current_year_units(spark, tmp_path):
    line_items = [
        ("2023", 1, 2, "10.01", 4, None),
        ("2024", 1, 1, "6", 3, 1),
        ("2024", 2, 1, "3", 1, 0),
    ]
    sales = [
        raw_row(
            n,
            RECEIVED_AT,
            f"{year}-06-01",
            amount,
            product_id=product_id,
            quantity=quantity,
            total_cost=cost,
            discount_amount=discount,
        )
        for n, (year, product_id, quantity, amount, cost, discount) in enumerate(
            line_items
        )
    ]
    products = rows_to_dicts(PRODUCTS, (1, "Pen", "Office"), (2, "Ink", "Office"))
    bridge_df = catalog()["profit_bridge"](
        spark, write_tables(tmp_path, raw_transactions=sales, raw_products=products)
    )
    assert format_rows(bridge_df) == [
        "Office 2024 6.01 5.00 -3.00 1.99 -1.00 -1.00 2.00"
    ]
