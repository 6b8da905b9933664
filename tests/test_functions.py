"""Boundary and edge case tests for column expressions."""

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.tables import make_df, settings
from tillstar.functions import arithmetic, csv_fields, dates, features
from tillstar.operators.cleaning import parse_dates
from tillstar.operators.frames import literal_table
from tillstar.schemas import (
    DATE,
    DELIVERY_LINES,
    INT,
    LONG,
    MONEY,
    TableSpec,
    schema_of,
)
from tillstar.sources.delivery import validate_lines


def evaluate(spark, expression, data_type, values):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def parse_decimals(text):
    return [Decimal(value) for value in text.split()]


def test_exact_ratio_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.choice([-8, -2, 2, 3, 4, 40]))
        for _ in range(500)
    ]
    # Ratios just below and exactly at a rounding tie, differing far beyond the scale that decimal division retains.
    pairs += [
        (Decimal("4999999999999.99"), 10**15),
        (Decimal("5000000000000.00"), 10**15),
    ]
    actual = (
        make_df(spark, "n decimal(28,2), d bigint", pairs)
        .select(arithmetic.exact_ratio("n", "d"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        (n / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, d in pairs
    ]


def test_division_by_zero_or_null_returns_null(spark):
    for divide in (
        arithmetic.exact_ratio,
        arithmetic.exact_percent,
        arithmetic.ratio,
        arithmetic.percent,
    ):
        assert evaluate(spark, divide(F.lit(1), "x"), "int", [0, None]) == [None, None]


def test_round_double_matches_numpy(spark):
    values = np.arange(-3000, 3000) / 1000
    assert evaluate(spark, arithmetic.round_double("x"), "double", values) == list(
        values.round(2)
    )


def test_maps_months_to_seasons(spark):
    expected = (
        ["Winter"] * 2
        + ["Spring"] * 3
        + ["Summer"] * 3
        + ["Fall"] * 3
        + ["Winter", "Fall"]
    )
    assert evaluate(spark, dates.season("x"), "int", [*range(1, 13), None]) == expected


def test_completed_years_handles_leap_days_and_future_dates(spark):
    opened_dates = [
        date(2020, 2, 29),
        date(2020, 2, 28),
        date(2025, 3, 1),
        date(2026, 2, 27),
        date(2026, 2, 28),
        None,
    ]
    ages = evaluate(
        spark,
        dates.completed_years("x", F.lit(date(2025, 2, 28))),
        "date",
        opened_dates,
    )
    assert ages == [4, 5, 0, 0, -1, None]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2024)
    ]
    assert evaluate(spark, dates.utc_date("x"), "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_bucket_boundaries_and_null_defaults(spark):
    sizes = evaluate(
        spark, features.transaction_size("x"), "double", [-1, 49.99, 50, 200, 500, None]
    )
    assert sizes == ["Small", "Small", "Medium", "Large", "Very Large", "Very Large"]
    margins = evaluate(
        spark, features.margin_category("x"), "double", [29.99, 30, 50, None]
    )
    assert margins == ["Low Margin", "Medium Margin", "High Margin", "High Margin"]
    bands = evaluate(spark, features.margin_band("x"), "double", [30, 40, 40.01, None])
    assert bands == ["red", "orange", "green", "red"]


def test_discount_ranges_match_pandas_cut(spark):
    values = [-1, 0, 0.01, 5, 5.01, 10, 15, 20, 30, 31, 100, 101]
    codes = pd.cut(values, features.DISCOUNT_EDGES, include_lowest=True).codes
    expected = [features.DISCOUNT_LABELS[code] if code >= 0 else None for code in codes]
    assert evaluate(spark, features.discount_range("x"), "double", values) == expected


def test_literal_discount_ranges_match_their_labels(spark):
    label = features.discount_range("x", features.LITERAL_DISCOUNT_EDGES)
    assert evaluate(spark, label, "double", [0, 5, 10, 15, 20, 30]) == list(
        features.DISCOUNT_LABELS
    )


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("a,,b\\, c ,", ["a", None, "b\\", " c ", None]),
        ('"a,b","","say ""hi""",""""', ["a,b", None, 'say "hi"', '"']),
        pytest.param('"' + 'x""' * 50_000 + '"', ['x"' * 50_000], id="very-long"),
        ('a,b"c', None),
        ('"a"b,c', None),
        ('a,"b', None),
        (' "a",b', None),
    ],
)
def test_splits_and_unquotes_csv_fields(spark, line, fields):
    fields_expr = F.transform(csv_fields.split_fields(F.col("x")), csv_fields.unquote)
    assert evaluate(spark, fields_expr, "string", [line]) == [fields]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            INT,
            {"-0": 0, "007": 7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", "1.0", " 1", "1\n", "-", "１"],
        ),
        (
            LONG,
            {"-9223372036854775808": -(2**63), "0" * 40 + "1": 1},
            ["9223372036854775808", "1e3"],
        ),
        (
            MONEY,
            {"1": 1, "-0.5": Decimal("-0.5"), "0" * 40 + "1.25": 1.25},
            [".5", "1.", "1.005", 10**16, "NaN"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-29", "2024-02-29 ", "0000-01-01", "2024"],
        ),
    ],
)
def test_validates_field_format_and_range(spark, kind, good, bad):
    schema = schema_of(id=LONG, value=kind)
    csv_lines = [
        f"1,{quote}{value}{quote}" for value in (*good, *bad) for quote in ("", '"')
    ]
    lines_df = literal_table(
        spark,
        [(n, "f", "probe", n + 2, line) for n, line in enumerate(csv_lines)],
        DELIVERY_LINES,
    )
    validated_rows = (
        validate_lines(lines_df, TableSpec("probe", schema, "probe", schema))
        .orderBy("line_id")
        .collect()
    )
    expected = [
        *good.values(),
        *["bad_date" if kind == DATE else "bad_number"] * len(bad),
    ]
    assert [row.reason or row.value for row in validated_rows] == [
        outcome for outcome in expected for _ in range(2)
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_dates_raises_on_malformed_date(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = parse_dates(
            make_df(spark, "day string", [("2024-02-29",), (None,)]), ["day"]
        )
        assert [row.day for row in parsed_df.collect()] == [date(2024, 2, 29), None]
        for text in (
            "31/12/2024",
            "2024-01-05 garbage",
            "2024-01-05Tjunk",
            "2024-01-1 5",
            "2024-1",
            "2023-02-29",
        ):
            with pytest.raises(Exception, match=f"day is not a date: {text}"):
                parse_dates(make_df(spark, "day string", [(text,)]), ["day"]).collect()
