"""Test input tables and helpers. All names, addresses and malformed lines are synthetic."""

import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.operators.frames import literal_table
from tillstar.schemas import INPUT_TABLES, RAW_TRANSACTIONS, STAR_TABLES

SHOP_CSV_FILES = {
    "products": """product_id,product_name,category,unit_cost,unit_price
1,Kettle,Home,30.00,100.00
2,Mug,Home,35.00,50.00
3,Ball,Sport,100.00,200.00
4,Net,Sport,8.00,10.00
""",
    "stores": """store_id,store_name,region,city,state,opened_date
1,Alpha,North,N1,North,2020-02-29
2,Beta,South,S1,South,2018-06-01
3,Gamma,West,W1,West,2019-01-01
""",
    "customers": """customer_id,customer_name,email,join_date,customer_segment
1,C1,c1@example.com,2022-01-01,Regular
2,C2,c2@example.com,2022-06-01,Regular
3,C3,c3@example.com,2022-01-01,Premium
4,C4,c4@example.com,2022-01-01,Premium
5,C5,c5@example.com,2022-01-01,VIP
""",
    "transactions": ",".join(RAW_TRANSACTIONS.names[:-1])
    + """
1,2022-01-01,1,1,1,1,100.00,0,0.00,100.00,30.00,70.00,Cash,,,,,70.00
2,2022-01-01,1,1,2,1,50.00,,,50.00,35.00,15.00,Cash,,,,,30.00
3,2022-01-01,2,1,2,1,50.00,5,2.50,47.50,35.00,12.50,Cash,,,,,26.32
4,2022-03-31,2,1,3,1,200.00,0,0.00,200.00,100.00,100.00,Credit Card,,,,,50.00
5,2022-01-31,1,2,1,5,100.00,0,0.00,500.00,150.00,350.00,Debit Card,,,,,70.00
6,2022-02-01,1,2,2,2,50.00,40,40.00,60.00,70.00,-10.00,Cash,,,,,-16.67
7,2023-07-04,2,3,3,5,200.00,10,100.00,900.00,500.00,399.00,Digital Wallet,,,,,44.33
8,2024-12-30,2,4,9,1,100.00,30,30.00,70.00,30.00,40.00,Cash,,,,,57.14
1,2021-10-01,2,4,3,1,200.00,0,0.00,200.00,100.00,100.00,Cash,,,,,50.00
""",
}

_SALE_LINE_TEMPLATE = "{},{},1,2,3,{},9.50,0,0.0,{},4,5.5,Cash,2025,1,1,Monday,57.89"
_DELIVERY_LINES = {
    "products": [
        "90,New,Tools,1.5,3",
        "90,Later,Tools,1,2",
        "1,Stored,Tools,1,2",
        "91,Dear,Tools,1,1e3",
        ",No key,,,",
    ],
    "stores": [
        '"77","Quoted","","Town","State","2024-02-29"',
        "78,Leap,R,C,S,2023-02-29",
        "page 1 of 1",
        "",
    ],
    "customers": [
        '500,"Doe, ""JD"" Jane", a\\b ,2025-01-02,Plus',
        "500,Second,,,",
        "2,Stored,,,",
        '501,5" nail,,,',
        '502,"open,,,',
        '503,"closed"early,,,',
        f'504,"{"ü," * 3000}",,,',
        "-505,,,0001-01-01,",
        "9223372036854775808,Too big,,,",
        "customer_id,customer_name,email,join_date,customer_segment",
    ],
    "transactions": [
        _SALE_LINE_TEMPLATE.format(9001, "2025-01-06", 1, "9.50"),
        _SALE_LINE_TEMPLATE.format(9001, "2025-01-06", 1, "9.50"),
        _SALE_LINE_TEMPLATE.format(9001, "2025-01-07", 2, "19"),
        _SALE_LINE_TEMPLATE.format(3, "2025-01-06", 1, "1.00"),
        _SALE_LINE_TEMPLATE.format("0009002", "", -1, "-0.5"),
        _SALE_LINE_TEMPLATE.format(9003, "06/01/2025", "x", "1"),
        _SALE_LINE_TEMPLATE.format(9004, "2025-1-6", 1, "1"),
        _SALE_LINE_TEMPLATE.format(9005, "2025-01-06", 2**31, "1"),
        _SALE_LINE_TEMPLATE.format(9006, "2025-01-06", " 1", "1"),
        _SALE_LINE_TEMPLATE.format(9007, "2025-01-06", "+1", "1"),
        _SALE_LINE_TEMPLATE.format(9008, "2025-01-06", "١", "1"),
        _SALE_LINE_TEMPLATE.format(9009, "2025-01-06", 1, "1.005"),
        _SALE_LINE_TEMPLATE.format(9010, "2025-01-06", 1, "1."),
        _SALE_LINE_TEMPLATE.format(9011, "2025-01-06", 1, 10**16),
        _SALE_LINE_TEMPLATE.format(9012, "2025-01-06", 1, "1") + ",",
        _SALE_LINE_TEMPLATE.format('""', "2025-01-06", 1, "1"),
    ],
}


def write_tables(output_dir: Path, **rows: Sequence[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and missing columns are null."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(schema))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or "*").collect()]


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def crash_after(monkeypatch, target_class: type, method_name: str) -> None:
    """Patch a method to raise after it completes, simulating a crash before Spark commits the batch."""
    original_method = getattr(target_class, method_name)

    def call_then_raise(*args):
        original_method(*args)
        raise RuntimeError("planted")

    monkeypatch.setattr(target_class, method_name, call_then_raise)


def raw_row(
    transaction_id: int,
    received: str,
    day: str | None = None,
    amount: str | None = None,
    **overrides,
) -> dict:
    """Build a raw transaction row from ISO 8601 date/time strings and a decimal amount string."""
    return {
        "transaction_id": transaction_id,
        "received_at": datetime.fromisoformat(received).replace(tzinfo=timezone.utc),
        "transaction_date": day and date.fromisoformat(day),
        "total_amount": amount and Decimal(amount),
        **overrides,
    }


def raw_table(rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(RAW_TRANSACTIONS))


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with many nulls, ties, duplicate names and boundary values.

    The data is skewed: one customer has a third of the sales and one transaction ID has a third of the rows.
    All sales for store 9, product 19 and customer 39 have null dates and amounts.
    """
    rng = random.Random(seed)

    def choose_or_null(*values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def choose_decimal(values: str) -> Decimal | None:
        return choose_or_null(*map(Decimal, values.split()))

    dates = [date(2022, 1, 1), date(2024, 2, 29), date(2024, 9, 30), date(2024, 12, 30)]
    dates += [
        date(year, 12, 20) + timedelta(offset)
        for year in (2022, 2023)
        for offset in (0, 6, 7, 12, 27, 28, 200)
    ]

    def make_till_line(transaction_id: int) -> dict:
        return {
            "transaction_id": transaction_id,
            "transaction_date": choose_or_null(*dates),
            "store_id": choose_or_null(*range(1, 8), 77),
            "customer_id": (
                1 if rng.random() < 1 / 3 else choose_or_null(*range(2, 30), -4, 2**40)
            ),
            "product_id": choose_or_null(*range(1, 17), 90, 91),
            "quantity": choose_or_null(1, 1, 2, 3, 0, -1, 120),
            "discount_pct": choose_decimal("0 0 5 5.01 10 15 20 30 100 -5 150 12.5"),
            "payment_method": choose_or_null(
                "Cash", "cash", "Cash ", "Chèque", 'Gift, "card"', ""
            ),
        }

    def make_raw_transaction(transaction_id: int) -> dict:
        row = make_till_line(transaction_id) | {
            "unit_price": choose_decimal("1.99 10 250"),
            "discount_amount": choose_decimal("0 0.5 10"),
            "total_amount": choose_decimal(
                "0 0.01 8 8 49.99 50 199.99 200 499.99 500 -12.5 123456789.01"
            ),
            "total_cost": choose_decimal("0 5 40 210"),
            "profit_margin": choose_decimal("-16.67 0.01 0.02 35"),
            "year": choose_or_null(2022, 1999),
            "day_of_week": choose_or_null("Monday", "Friday"),
        }
        if None not in (row["total_amount"], row["total_cost"]):
            row["profit"] = (
                row["total_amount"]
                - row["total_cost"]
                + (choose_decimal("0 0 0 0.01 -0.01 0.02 -1") or 0)
            )
        delay = timedelta(
            rng.choice([0, 1, 3, 3, 95]), microseconds=rng.choice([-1, 0, 1])
        )
        return row | {
            "received_at": datetime.combine(
                row["transaction_date"] or dates[1], time(), timezone.utc
            )
            + delay
        }

    transactions = [
        make_raw_transaction(transaction_id) for transaction_id in range(-5, 400)
    ]
    for original in rng.sample(transactions, 90):
        later_arrival = {
            "received_at": original["received_at"]
            + rng.choice([timedelta(microseconds=1), timedelta(100)])
        }
        overrides = rng.choice(
            [
                {},
                {"payment_method": None},
                {"total_amount": None},
                make_raw_transaction(original["transaction_id"]),
            ]
        )
        transactions += [original, original | overrides | later_arrival][
            rng.randrange(2) :
        ]
    transactions += [transactions[0]] * 250
    null_sale_keys = {"store_id": 9, "product_id": 19, "customer_id": 39}
    transactions += [
        raw_row(transaction_id, "2024-10-01", **null_sale_keys)
        for transaction_id in (1000, 1001)
    ]
    rng.shuffle(transactions)

    names = (
        "Ann",
        "ann",
        " Ann ",
        'Bo "B", Jr.',
        "Line\nbreak",
        "Two\r\nends",
        "c\\o",
        "Zoë",
        "𝒵",
        "ｚ",
        "x" * 5000,
    )
    delivery_lines = [
        (spec.kind, line_no, text)
        for spec in STAR_TABLES
        for line_no, text in enumerate(
            [",".join(spec.delivered.names), *_DELIVERY_LINES[spec.kind]], 1
        )
    ] + [("notes", 2, "not a table")]
    return {
        "raw_transactions": transactions,
        "till_lines": [make_till_line(transaction_id) for transaction_id in range(200)],
        "raw_products": [
            {
                "product_id": product_id,
                "product_name": choose_or_null(*names),
                "category": ("Tools", "tools", "Tools ", "Region", "a.b`c", None)[
                    product_id % 6
                ],
                "unit_cost": choose_decimal("0 0.35 7 5 12"),
                "unit_price": choose_decimal("0 0.1 0.5 10 10.01"),
            }
            for product_id in range(1, 21)
        ],
        "raw_stores": [
            {
                "store_id": store_id,
                "store_name": (
                    "Blank" if store_id == 9 else choose_or_null("High St", "Mall")
                ),
                "region": choose_or_null("North", " North", "South"),
                "city": choose_or_null("Town"),
                "state": choose_or_null("State"),
                "opened_date": choose_or_null(
                    date(2020, 2, 29),
                    date(2020, 2, 28),
                    date(2025, 6, 1),
                    date(2026, 2, 28),
                ),
            }
            for store_id in range(1, 13)
        ],
        "raw_customers": [
            {
                "customer_id": customer_id,
                "customer_name": choose_or_null(*names),
                "email": choose_or_null("ann@example.com", ""),
                "join_date": choose_or_null(*dates),
                "customer_segment": {39: "Blank", 40: "Idle"}.get(customer_id)
                or choose_or_null("Basic", "basic", "Plus"),
            }
            for customer_id in range(1, 41)
        ],
        "delivery_lines": [
            {
                "line_id": line_id,
                "file_name": f"{kind}_1.csv",
                "file_kind": kind,
                "line_no": line_no,
                "line_text": text,
            }
            for line_id, (kind, line_no, text) in enumerate(delivery_lines, 1)
        ][::-1],
    }
