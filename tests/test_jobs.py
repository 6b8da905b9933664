"""Tests for the CLI and the outputs of multi-step jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table, run_sql
from tests.tables import make_edge_case_tables, collect_rows, write_tables
from tillstar.cli import main
from tillstar.queries import catalog, get_equivalent_sql


def run(*args) -> int:
    return main([str(arg) for arg in args])


def assert_saved_tables_match_sql(
    spark, data_dir: str, output_dir: Path, queries_by_table: dict[str, str]
) -> None:
    for table, query in queries_by_table.items():
        assert_same_table(
            spark.read.parquet(str(output_dir / table)),
            run_sql(data_dir, get_equivalent_sql(catalog()[query])),
        )


def test_run_validates_input_before_writing(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_tables())
    stores_path = tmp_path / "in/raw_stores.parquet"
    pq.write_table(pq.read_table(stores_path).drop_columns("region"), stores_path)
    assert run("run", "--input", data_dir, "--output", tmp_path / "out") == 1
    assert (
        run("run", "--input", tmp_path / "nowhere", "--output", tmp_path / "out") == 1
    )
    assert (
        "raw_stores lacks region" in caplog.text
        and "raw_transactions cannot be read" in caplog.text
    )
    assert not (tmp_path / "out").exists()


def test_pipeline_from_sample_data_to_reports(spark, tmp_path, capsys, caplog):
    export_dir = tmp_path / "export"
    warehouse_dir = tmp_path / "warehouse"
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "products_1.csv").write_text(
        "header\n40,Kite,Toys,3,9\n1,Stored,Toys,1,2\n41,Damaged\n"
    )
    (delivery_dir / "notes.txt").write_text("not a table\n")

    assert (
        run("generate", "--output", export_dir, "--sales", 700, "--customers", 30) == 0
    )
    assert (
        run("load", "--input", export_dir, "--csv", "--warehouse", warehouse_dir) == 0
    )
    assert (
        run(
            "deliver",
            "--input",
            delivery_dir,
            "--warehouse",
            warehouse_dir,
            "--output",
            tmp_path,
        )
        == 0
    )
    assert (
        run(
            "report",
            "--warehouse",
            warehouse_dir,
            "--output",
            tmp_path / "reports",
            "--formatted",
        )
        == 0
    )

    overview = dict(
        collect_rows(spark.read.parquet(str(tmp_path / "reports/table_overview")))
    )
    assert overview == {
        "Products": "40",
        "Stores": "15",
        "Customers": "30",
        "Transactions": "700",
    }
    assert (
        spark.read.parquet(str(tmp_path / "reports/formatted/business_totals"))
        .first()
        .total_revenue[0]
        == "$"
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_no", "reason"
    ) == [(4, "bad_layout")]
    assert "skipping files such as notes.txt" in caplog.text
    assert (
        run(
            "report",
            "--warehouse",
            tmp_path / "mistyped",
            "--output",
            tmp_path / "reports",
        )
        == 1
    )
    capsys.readouterr()
    assert (
        run(
            "sql",
            "--warehouse",
            warehouse_dir,
            "SELECT product_name FROM dim_products WHERE product_id = 40",
        )
        == 0
    )
    assert "Kite" in capsys.readouterr().out
    assert (
        run("load", "--input", delivery_dir, "--csv", "--warehouse", warehouse_dir) == 1
    )


def test_does_not_overwrite_unrelated_files(spark, awkward_dir, tmp_path):
    (tmp_path / "result").mkdir()
    user_files = [tmp_path / "products.csv", tmp_path / "result/notes.txt"]
    for path in user_files:
        path.write_text("someone's own file")
    assert run("export", "--input", awkward_dir, "--output", tmp_path) == 1
    assert (
        run("query", "critical_nulls", "--input", awkward_dir, "--save-in", tmp_path)
        == 1
    )
    assert all(path.read_text() == "someone's own file" for path in user_files)


def test_query_saves_result_and_intermediate_tables(spark, awkward_dir, tmp_path):
    for name in ("orphan_keys", "dashboard_revenue_trends"):
        assert run("query", name, "--input", awkward_dir, "--save-in", tmp_path) == 0
        assert_saved_tables_match_sql(spark, awkward_dir, tmp_path, {"result": name})
    assert_saved_tables_match_sql(
        spark, awkward_dir, tmp_path, {"season": "season_revenue"}
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in catalog().items()
    )
