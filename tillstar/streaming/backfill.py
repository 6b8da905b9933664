"""Backfill a streaming job by replaying historical data."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.files import Folder, join
from tillstar.streaming.jobs import load_sales, read_feed
from tillstar.streaming.live import LiveTable, StreamOutput

Job = Callable[[DataFrame, StreamOutput], LiveTable]


def make_load_then_refresh_job(downstream_job: Job) -> Job:
    """Return a job that loads new sales from the feed and then runs ``downstream_job`` on them."""
    return lambda feed, output: downstream_job(
        load_sales(feed, output).wait().read_stream(), output
    )


def backfill(
    raw_df: DataFrame, job: Job, output_dir: str, num_batches: int
) -> DataFrame:
    """Replay raw rows through a job in arrival order and return its output table.

    The rows are written in batches to the ``inbox`` directory under ``output_dir``. After each batch, the job starts
    from its checkpoint, processes the available data and stops. An interrupted backfill resumes when called again
    with the same arguments. Once it completes, the job can continue with new files in the same directory.
    """
    output = StreamOutput(output_dir)
    for _ in _write_deliveries(raw_df, output.path("inbox"), num_batches):
        table = job(
            read_feed(raw_df.sparkSession, output.path("inbox"), raw_df.schema), output
        ).wait()
    return table.read()


def _write_deliveries(
    raw_df: DataFrame, landing_dir: str, num_batches: int
) -> Iterator[None]:
    """Write rows in batches covering equal ``received_at`` intervals, yielding after each.

    Each batch streams from a filtered scan into its own directory, which becomes visible only when complete.
    A partitioned write would instead sort every task's rows in memory.
    """
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = (
        raw_df.agg(F.min(received_micros), F.max(received_micros)).fillna(0).first()
    )
    interval = (max_micros - min_micros) // num_batches + 1
    folder = Folder(raw_df.sparkSession, landing_dir)
    folder.create()
    for index in range(num_batches):
        start, end = (
            F.timestamp_micros(F.lit(min_micros + index * interval + offset))
            for offset in (0, interval - 1)
        )
        batch_df = raw_df.filter(F.col("received_at").between(start, end))
        batch_dir = f"delivery-{index:06}"
        if (
            not folder.exists(batch_dir)
            and not batch_df.select("received_at").isEmpty()
        ):
            with folder.staging() as staging_dir:
                batch_df.write.parquet(join(landing_dir, staging_dir))
                folder.rename(staging_dir, batch_dir)
        yield
