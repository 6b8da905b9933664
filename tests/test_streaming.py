"""Tests that streaming tables are up to date after each micro-batch, regardless of batch boundaries or crashes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table, run_sql
from tests.tables import crash_after, raw_row, raw_table, collect_rows, settings
from tillstar.cli import main
from tillstar.queries import get_equivalent_sql, streams
from tillstar.sources.raw import read_input
from tillstar.sources.tables import AppendTable, UpsertTable
from tillstar.streaming import jobs
from tillstar.streaming.backfill import make_load_then_refresh_job, backfill
from tillstar.streaming.live import StreamOutput

FIRST_BATCH = [
    raw_row(1, "2024-03-01T10:00:00.000001", "2024-03-01", "99", customer_id=7),
    raw_row(1, "2024-03-01T10:00", "2024-03-01", "10", customer_id=7),
    raw_row(2, "2024-03-03T23:59:59", "2024-03-01", "5", customer_id=8),
]
SECOND_BATCH = [
    FIRST_BATCH[-1],
    raw_row(3, "2024-03-04T00:00", "2024-03-01", "20", customer_id=7),
    raw_row(4, "2026-01-01T00:00", "2024-02-20", None, customer_id=7),
    raw_row(1, "2027-01-01T00:00", "2027-01-01", "1000", customer_id=9),
]


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_inbox_file(inbox: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(raw_table(rows), inbox / "_arriving")
    (inbox / "_arriving").rename(inbox / f"{name}.parquet")


def test_running_jobs_process_new_files_incrementally(spark, inbox, tmp_path):
    output = StreamOutput(str(tmp_path / "live"), "200 milliseconds")
    with jobs.load_sales(jobs.read_feed(spark, inbox), output) as sales_job:
        with jobs.track_customers(
            sales_job.table.read_stream(), output
        ) as customers_job:

            def ingest_and_get_metrics(name, rows):
                write_inbox_file(inbox, name, rows)
                for query in (*sales_job.queries, *customers_job.queries):
                    query.processAllAvailable()
                return sorted(
                    collect_rows(
                        customers_job.table.read(),
                        "customer_id",
                        "lifetime_value",
                        "customer_tenure_days",
                    )
                )

            assert ingest_and_get_metrics("first", FIRST_BATCH) == [
                (7, 10, 0),
                (8, 5, 0),
            ]
            assert ingest_and_get_metrics("second", SECOND_BATCH) == [
                (7, 30, 10),
                (8, 5, 0),
            ]
    assert not spark.streams.active
    assert (
        "rocksdbSstFileSize"
        in customers_job.queries[0].lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    latest_commit_dir = max(tmp_path.glob("live/customer_metrics/commit=*"))
    assert collect_rows(spark.read.parquet(str(latest_commit_dir)), "customer_id") == [
        (7,)
    ]


@pytest.mark.parametrize(
    ("owner", "method"), [(AppendTable, "append"), (UpsertTable, "upsert")]
)
def test_batch_replay_after_crash_is_idempotent(
    spark, inbox, tmp_path, monkeypatch, owner, method
):
    output = StreamOutput(str(tmp_path / "live"))

    def process_available():
        sales_table = jobs.load_sales(jobs.read_feed(spark, inbox), output).wait()
        return sorted(
            collect_rows(
                jobs.track_baskets(sales_table.read_stream(), output).wait().read()
            )
        )

    write_inbox_file(inbox, "first", FIRST_BATCH)
    assert process_available() == [(date(2024, 3, 1), 2, 0, 1.0, 1, 2)]
    write_inbox_file(inbox, "second", SECOND_BATCH)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="planted"):
        crash_after(patch, owner, method)
        process_available()
    assert process_available() == [
        (date(2024, 2, 20), 1, 0, 1.0, 1, 1),
        (date(2024, 3, 1), 2, 1, 1.5, 2, 3),
    ]
    write_inbox_file(
        inbox,
        "third",
        [raw_row(5, "2027-02-01T00:00", "2024-03-01", "1", customer_id=7)],
    )
    assert process_available()[1] == (date(2024, 3, 1), 2, 1, 2.0, 3, 4)


def test_stream_command_updates_all_tables_and_tracks_late_sales(
    spark, awkward_dir, inbox, tmp_path
):
    output_dir = tmp_path / "live"
    for name, rows in (("first", FIRST_BATCH), ("second", SECOND_BATCH)):
        write_inbox_file(inbox, name, rows)
        assert (
            main(
                [
                    "stream",
                    "--inbox",
                    str(inbox),
                    "--input",
                    awkward_dir,
                    "--output",
                    str(output_dir),
                ]
            )
            == 0
        )

    def read_sorted_rows(name, *columns):
        return sorted(collect_rows(jobs.read_live(spark, output_dir, name), *columns))

    assert read_sorted_rows("fact_sales", "transaction_id", "total_amount") == [
        (1, 10),
        (2, 5),
        (3, 20),
        (4, None),
    ]
    assert read_sorted_rows("late_sales", "transaction_id") == [(3,), (4,)]
    assert read_sorted_rows(
        "daily_store_close", "revenue", "late_transactions", "late_revenue"
    ) == [(0, 1, 0), (15, 1, 20)]
    assert (
        sum(count for (count,) in read_sorted_rows("daily_faults", "rows_received"))
        == 7
    )


def test_all_continuous_jobs_stop_when_one_fails(
    spark, awkward_dir, inbox, tmp_path, monkeypatch
):
    write_inbox_file(inbox, "first", FIRST_BATCH)
    crash_after(monkeypatch, AppendTable, "append")
    dimensions = [
        read_input(spark, awkward_dir, name) for name in ("raw_stores", "raw_products")
    ]
    with pytest.raises(Exception, match="planted"):
        jobs.run_all(
            jobs.read_feed(spark, inbox),
            StreamOutput(str(tmp_path / "live"), "1 second"),
            *dimensions,
        )
    assert not spark.streams.active


@pytest.mark.parametrize("deliveries", [1, 6])
def test_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path, deliveries
):
    raw_df = read_input(spark, awkward_dir, "raw_transactions")
    daily_baskets_df = backfill(
        raw_df,
        make_load_then_refresh_job(jobs.track_baskets),
        str(tmp_path),
        deliveries,
    )
    assert_same_table(
        daily_baskets_df.drop("lines"),
        run_sql(awkward_dir, get_equivalent_sql(streams.stream_basket_summary)),
    )


def test_interrupted_backfill_resumes(spark, awkward_dir, tmp_path, monkeypatch):
    query = streams.stream_quality_monitor
    with monkeypatch.context() as patch, pytest.raises(Exception, match="planted"):
        crash_after(patch, UpsertTable, "upsert")
        query(spark, awkward_dir, tmp_path)
    assert_same_table(
        query(spark, awkward_dir, tmp_path),
        run_sql(awkward_dir, get_equivalent_sql(query)),
    )
