"""Tests that CSV input is strictly validated, splittable and sufficient for a full run. Malformed values are synthetic."""

import pytest

from tests.tables import SHOP_CSV_FILES, settings
from tests.test_jobs import run


def write_shop_csvs(output_dir, **replacements: tuple[str, str]):
    output_dir.mkdir()
    for name, text in SHOP_CSV_FILES.items():
        (output_dir / f"{name}.csv").write_text(
            text.replace(*replacements.get(name, ("", "")))
        )
    return output_dir


def test_csv_run_validates_headers_first_and_logs_invalid_file_name(
    spark, tmp_path, caplog
):
    bad_header_dir = write_shop_csvs(tmp_path / "renamed", stores=("region", "area"))
    assert (
        run("run", "--input", bad_header_dir, "--csv", "--output", tmp_path / "out")
        == 1
    )
    assert "stores.csv lacks region" in caplog.text and not (tmp_path / "out").exists()
    bad_value_dir = write_shop_csvs(
        tmp_path / "damaged", transactions=("47.50", "47.505")
    )
    assert (
        run("run", "--input", bad_value_dir, "--csv", "--output", tmp_path / "out") == 1
    )
    assert (
        "transactions.csv: total_amount is not a decimal(18,2): 47.505" in caplog.text
    )
