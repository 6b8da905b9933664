"""Tests for running user-supplied SQL scripts against the warehouse."""

import pytest

from tests.tables import collect_rows
from tests.test_jobs import run
from tillstar.plans.scripts import split_statements


@pytest.mark.parametrize(
    "statement",
    [
        "select ';', \";\", `a;b`",
        r"select 'it\'s;', 'it''s;', r'\', ';'",
        "select 1 -- don't; stop\n, 2",
        "/* one; /* two; */ it's; */ select 2*/* ; */3",
    ],
)
def test_split_statements_ignores_semicolons_in_quotes_and_comments(statement):
    assert list(split_statements(f";{statement};\n;{statement}")) == [statement] * 2
    assert list(split_statements(f"{statement}; -- done\n/* really */")) == [statement]


def test_saves_full_results_and_logs_failed_statement(
    spark, shop_dir, tmp_path, caplog
):
    script_path = tmp_path / "mine.sql"
    warehouse_dir = tmp_path / "warehouse"
    script_path.write_text(
        """CREATE OR REPLACE TEMP VIEW long_rows AS SELECT id, repeat('é;', 100) AS text FROM range(500);
        SELECT * FROM long_rows;
        SELECT s.store_id, d.store_id, NULL FROM fact_sales s JOIN dim_stores d ON s.store_id = d.store_id;
        SELECT no_such_column FROM fact_sales;"""
    )
    assert run("load", "--input", shop_dir, "--csv", "--warehouse", warehouse_dir) == 0
    assert (
        run("sql", "--warehouse", warehouse_dir, script_path, "--save-in", tmp_path)
        == 1
    )
    assert "statement 4 failed: SELECT no_such_column" in caplog.text
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "result_2")))) == [
        (n, "é;" * 100) for n in range(500)
    ]
    assert (
        sorted(collect_rows(spark.read.parquet(str(tmp_path / "result_3"))))
        == [(1, 1, None)] * 4 + [(2, 2, None)] * 4
    )
