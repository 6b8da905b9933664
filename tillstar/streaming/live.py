"""Start and manage streaming queries that keep tables up to date."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.files import join
from tillstar.session import is_local
from tillstar.sources.tables import AppendTable, UpsertTable

# Customer and basket state is never evicted, so use RocksDB to keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate, raising as soon as any of them fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


@dataclass(frozen=True)
class LiveTable(AbstractContextManager):
    """A table and the streaming queries that maintain it. Exiting a ``with`` block stops the queries."""

    table: AppendTable | UpsertTable
    queries: Sequence[StreamingQuery]

    def wait(self) -> AppendTable | UpsertTable:
        """Block until the queries terminate, then return the table. If one fails, the others are stopped."""
        with self:
            await_all(self.queries)
        return self.table

    def __exit__(self, *_: object) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """The table and checkpoint location and the trigger settings for streaming queries.

    With an ``interval`` such as "1 minute", queries run until stopped. Without one, they process the available data
    and terminate. Either way, restarting with the same ``folder`` resumes from the last checkpoint.
    """

    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        return join(self.folder, name)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", join(self.folder, "_checkpoints", name)
        ).trigger(**trigger)
        with _state_defaults(spark):
            return writer.start()

    def upsert(
        self,
        changes: DataFrame,
        table: UpsertTable,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> LiveTable:
        """Upsert the changed rows of a streaming aggregation, applying each micro-batch exactly once."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.upsert(transform(batch_df), batch_id + 1):
                # A replayed batch is already written, but must still be consumed for the state store to commit.
                batch_df.write.format("noop").mode("append").save()

        writer = changes.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return LiveTable(table, [self.start(changes.sparkSession, writer, name)])


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a query can copy them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
