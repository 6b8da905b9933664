"""Tests that loads are idempotent, recover from failures and preserve existing rows."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparison import assert_same_table, run_sql
from tests.tables import (
    make_edge_case_tables,
    make_df,
    collect_rows,
    settings,
    write_tables,
)
from tillstar import scratch
from tillstar.plans import stepwise
from tillstar.plans.refresh import CustomerMetricsStore
from tillstar.queries import get_equivalent_sql
from tillstar.queries import loading as queries
from tillstar.queries.customers import refresh_customer_metrics
from tillstar.schemas import SALES
from tillstar.sources import jdbc, tables
from tillstar.sources.delivery import read_delivery_files
from tillstar.sources.raw import read_input, read_raw_table
from tillstar.sources.tables import AppendTable, UpsertTable

NOTES_SCHEMA = "id bigint, note string"


@pytest.fixture
def raw(spark, awkward_dir):
    return read_input(spark, awkward_dir, "raw_transactions")


@pytest.fixture
def database(spark):
    with jdbc.configured_database(spark) as embedded_db:
        yield embedded_db


def read_data_files(root_dir: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root_dir.glob("**/commit=*/*.parquet")}


def inject_failure(df, condition: str, column: str):
    """Return a DataFrame that raises an error when `column` is evaluated for rows matching `condition`."""
    return df.withColumn(
        column,
        F.when(F.expr(condition), F.raise_error("planted")).otherwise(F.col(column)),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 8, 16, 100])
def test_insert_new_skips_existing_keys_and_keeps_first_duplicate(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "broadcast_limit", lambda spark: broadcast_bytes)
    monkeypatch.setattr(tables, "fits_broadcast", lambda keys: False)
    table = AppendTable(spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA))
    table.insert_new(make_df(spark, NOTES_SCHEMA, [(1, None), (9, "stored")]))
    batch_df = make_df(
        spark,
        f"{NOTES_SCHEMA}, line_id int",
        [(1, "fills a null", 1), (-2, "later", 3), (-2, "first", 2)],
    )
    assert table.insert_new(batch_df) == (3, 1)
    assert table.insert_new(batch_df) == (3, 0)
    assert sorted(collect_rows(table.read())) == [
        (-2, "first"),
        (1, None),
        (9, "stored"),
    ]
    assert [path.name for path in sorted(tmp_path.iterdir())] == [
        "commit=0000000001",
        "commit=0000000002",
    ]


def test_insert_new_rejects_null_keys(spark, tmp_path):
    table = AppendTable(spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA))
    with pytest.raises(ValueError, match="have no id"):
        table.insert_new(make_df(spark, NOTES_SCHEMA, [(1, "a"), (None, "b")]))
    assert table.read().count() == 0


def test_upserts_apply_exactly_once_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA), ["id"], min_changes=2
    )
    expected = {}
    for commit, changes in enumerate(
        [{1: "a", None: "n"}, {2: "b", None: "m"}, {1: None}, {}, {2: "c"}, {3: "d"}], 1
    ):
        assert table.upsert(make_df(spark, NOTES_SCHEMA, list(changes.items())), commit)
        expected |= changes
        assert sorted(collect_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert not table.upsert(make_df(spark, NOTES_SCHEMA, [(1, "replayed")]), 6)
    assert dict(collect_rows(table.read())) == expected
    assert sorted(
        marker.parent.name[-1] for marker in tmp_path.glob("*/_SNAPSHOT")
    ) == ["1", "4"]
    with pytest.raises(ValueError, match="is at commit 6"):
        table.upsert(
            make_df(
                spark, NOTES_SCHEMA, [(1, "from a stream that lost its checkpoint")]
            ),
            1,
        )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(
        spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA), ["id"], min_changes=1
    )
    table.upsert(spark.range(5000).selectExpr("id", "md5(string(id)) as note"), 1)
    for commit in (2, 3, 4):
        table.upsert(make_df(spark, NOTES_SCHEMA, [(commit, "changed")]), commit)
    assert (
        spark.read.parquet(str(tmp_path)).count() == 5003
        and table.read().count() == 5000
    )


def test_existing_key_lookup_is_pruned_to_nearby_keys(spark, tmp_path):
    table = AppendTable(spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA))
    table.insert_new(spark.range(100_000).selectExpr("id", "'stored' as note"))
    batch_df = (
        spark.range(99_990, 101_000)
        .union(spark.range(5, 6))
        .selectExpr("id", "'sent' as note")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 800}):
        assert (
            table.keys_near(batch_df, tables.BatchStats(1011, 5, 100_999)).count() < 200
        )
        assert table.insert_new(batch_df) == (1011, 1000)


def test_large_ids_are_split_evenly_across_commits(spark, tmp_path):
    table = AppendTable(spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA))
    df = spark.range(2**62, 2**62 + 400).selectExpr("id", "'x' as note")
    assert list(stepwise.load_in_commits(table, df, 4)) == [100] * 4


def test_small_batch_reads_only_commits_with_overlapping_key_ranges(spark, tmp_path):
    for commit in range(1, 301):
        commit_dir = tmp_path / f"commit={commit:010}"
        commit_dir.mkdir()
        pq.write_table(
            pa.table({"id": [10 * commit, 10 * commit + 9], "note": ["a", "b"]}),
            commit_dir / "part-0.parquet",
        )
        # Omit the metadata file for one commit to simulate a commit written by an earlier version.
        if commit != 150:
            metadata = {
                "columns": ["id", "note"],
                "low": 10 * commit,
                "high": 10 * commit + 9,
            }
            (commit_dir / "_RECORD.json").write_text(json.dumps(metadata))
    table = AppendTable(spark, tmp_path, StructType.fromDDL(NOTES_SCHEMA))
    batch_df = make_df(
        spark, NOTES_SCHEMA, [(1509, "stored"), (1510, "stored"), (1511, "new")]
    )
    input_files = table.keys_near(
        batch_df, tables.BatchStats(3, 1509, 1511)
    ).inputFiles()
    assert sorted(Path(path).parent.name[-3:] for path in input_files) == ["150", "151"]
    assert table.insert_new(batch_df) == (3, 1) and table.last_commit() == 301
    with pytest.raises(ValueError, match="holds"):
        AppendTable(
            spark, tmp_path, StructType.fromDDL(f"{NOTES_SCHEMA}, more int")
        ).read()


def test_delivery_line_numbers_are_correct_across_file_splits(
    spark, small_dir, tmp_path
):
    lines_df = read_input(spark, small_dir, "delivery_lines")
    for line in lines_df.orderBy("line_id").collect():
        with open(tmp_path / line.file_name, "a", encoding="utf-8") as file:
            print(line.line_text, file=file)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        actual_df = read_delivery_files(spark, tmp_path)
        expected_df = lines_df.orderBy("file_name", "line_no")
        assert_same_table(
            actual_df.orderBy("line_id").drop("line_id"),
            expected_df.drop("line_id"),
            ordered=True,
        )


def test_metrics_refresh_recovers_from_crash_and_is_idempotent(
    spark, raw, awkward_dir, tmp_path
):
    store = CustomerMetricsStore(spark, tmp_path)
    store.refresh(raw.filter("year(received_at) < 2023"))
    # Simulate sales committed to the ledger just before a crash.
    store.ledger.insert_new(raw.filter("year(received_at) = 2023"))
    store.refresh(raw.filter("year(received_at) > 2023"))
    rerun_df = CustomerMetricsStore(spark, tmp_path).refresh(raw)
    expected = run_sql(awkward_dir, get_equivalent_sql(refresh_customer_metrics))
    assert_same_table(
        rerun_df.drop("refresh_action"), expected.drop_columns("refresh_action")
    )
    assert collect_rows(rerun_df.select("refresh_action").distinct()) == [
        ("unchanged",)
    ]


def test_failed_jdbc_load_rolls_back_only_uncommitted_batch(spark, database):
    with database.connect(spark) as connection:
        columns = '"id" BIGINT PRIMARY KEY CHECK ("id" <> 3999), "note" CLOB'
        connection.createStatement().execute(f"CREATE TABLE notes ({columns})")
    table = jdbc.DatabaseTable(
        spark, database, "notes", StructType.fromDDL(NOTES_SCHEMA)
    )
    with pytest.raises(Exception, match="check constraint"):
        table.insert_new(spark.range(4000).selectExpr("id", "'x' as note"))
    assert sorted(row.id for row in table.read().collect()) == list(range(3000))


def test_spark_job_count_is_independent_of_batch_size(spark, database):
    def count_append_jobs(batch_size: int) -> int:
        name = f"notes_{batch_size}"
        sc = spark.sparkContext
        table = jdbc.DatabaseTable(
            spark,
            replace(database, batch_size=batch_size),
            name,
            StructType.fromDDL(NOTES_SCHEMA),
        )
        sc.setLocalProperty("spark.jobGroup.id", name)
        assert table.append(spark.range(300).selectExpr("id", "'x' as note")) == 300
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert table.read().count() == 300
        return len(sc.statusTracker().getJobIdsForGroup(name))

    assert count_append_jobs(5) == count_append_jobs(150)


def test_unreadable_table_is_not_treated_as_empty(spark, database):
    with database.connect(spark) as connection:
        # Simulate a missing read permission: the name exists in the catalog, but every query on it fails.
        connection.createStatement().execute("CREATE SYNONYM notes FOR elsewhere")
    table = jdbc.DatabaseTable(
        spark, database, "notes", StructType.fromDDL(NOTES_SCHEMA)
    )
    for action in (table.read, table.totals):
        with pytest.raises(Exception, match="ELSEWHERE|FAILED_JDBC"):
            action()
    assert (
        jdbc.DatabaseTable(spark, database, "n_tes", StructType.fromDDL(NOTES_SCHEMA))
        .read()
        .isEmpty()
    )


def test_postgresql_ddl_uses_decimal_and_text_types():
    statement = jdbc.DatabaseConfig("jdbc:postgresql://host/retail").create_statement(
        "fact_sales", SALES
    )
    assert statement == (
        'CREATE TABLE fact_sales ("transaction_id" bigint, "transaction_date" date, "store_id" bigint, '
        '"customer_id" bigint, "product_id" bigint, "quantity" int, "unit_price" decimal(18,2), '
        '"discount_pct" decimal(18,2), "discount_amount" decimal(18,2), "total_amount" decimal(18,2), '
        '"total_cost" decimal(18,2), "profit" decimal(18,2), "profit_margin" decimal(18,2), "payment_method" TEXT, '
        'PRIMARY KEY ("transaction_id"))'
    )


def test_task_retry_does_not_duplicate_committed_rows(spark, database):
    table = jdbc.DatabaseTable(
        spark, database, "notes", StructType.fromDDL(NOTES_SCHEMA)
    )
    df = make_df(spark, NOTES_SCHEMA, [(row_id, "x") for row_id in range(20)])
    table.append(df.filter("id < 5"))
    table.append(df)
    assert_same_table(table.read(), df)


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
