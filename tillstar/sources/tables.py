"""Keyed tables that support inserts or upserts without rewriting existing data.

A Parquet table is a directory with one ``commit=N`` partition per write. Each is staged under a hidden name
and then renamed, so commits are atomic on file systems with atomic renames. Tables assume
one writer at a time.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.files import Folder, join, find_missing_columns
from tillstar.operators.dedupe import dedupe_keep_first, insert_new, filter_new_rows
from tillstar.operators.frames import conform_to_schema, literal_table
from tillstar.operators.joins import broadcast_limit, fits_broadcast
from tillstar.schemas import LONG, schema_of
from tillstar.scratch import checkpoint

_KEY_BYTES = 8
# New IDs are mostly sequential, so a batch spans far fewer 64-key blocks than it has rows.
_BLOCK_BITS = 6
_COMMIT_PREFIX = "commit="
_SNAPSHOT_MARKER = "_SNAPSHOT"
_RECORD = "_RECORD.json"


class BatchStats(NamedTuple):
    """The row count and min/max key of a batch."""

    rows: int
    low: int
    high: int


class InsertResult(NamedTuple):
    rows_read: int
    rows_inserted: int


class InsertOnlyTable(ABC):
    """A table keyed by its first column, whose rows are immutable once written."""

    def __init__(self, spark: SparkSession, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.key = schema.names[0]

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows in the table."""

    @abstractmethod
    def append(self, rows: DataFrame) -> int:
        """Append rows and return the number written. Keys must be unique and not already in the table."""

    def insert_new(self, incoming: DataFrame) -> InsertResult:
        """Insert the first incoming row for each key that is not already in the table. This is idempotent."""
        null_key_count, *stat_values = incoming.selectExpr(
            f"count_if({self.key} is null)",
            "count(*)",
            f"min({self.key})",
            f"max({self.key})",
        ).first()
        if null_key_count:
            raise ValueError(f"{null_key_count} incoming rows have no {self.key}")
        stats = BatchStats(*stat_values)
        if not stats.rows:
            return InsertResult(0, 0)
        if not self.may_hold(stats):
            return InsertResult(
                stats.rows,
                self.append(dedupe_keep_first(incoming, self.key, few_repeats=True)),
            )
        existing_keys = self.keys_near(incoming, stats)
        if self._is_repeat(incoming, existing_keys, stats):
            return InsertResult(stats.rows, 0)
        return InsertResult(
            stats.rows, self.append(insert_new(existing_keys, incoming, self.key))
        )

    def may_hold(self, stats: BatchStats) -> bool:
        """Return False only if metadata alone shows that the table has no keys in the batch's key range."""
        return True

    def read_range(self, stats: BatchStats) -> DataFrame:
        """Return the existing rows within the batch's key range."""
        return self.read().filter(F.col(self.key).between(stats.low, stats.high))

    def keys_near(self, incoming: DataFrame, stats: BatchStats) -> DataFrame:
        """Return existing keys that may match ``incoming``, including every actual match.

        Filtering on the key range enables data skipping. If the key blocks in ``incoming`` are few enough
        to broadcast, a semi join prunes the keys to those blocks, so loading a small batch into a large
        table does not shuffle the table.
        """
        keys = self.read_range(stats).select(self.key)
        max_blocks = broadcast_limit(self.spark) // _KEY_BYTES
        if max_blocks <= 0 or fits_broadcast(keys):
            return keys
        block_id = F.shiftright(self.key, _BLOCK_BITS)
        incoming_blocks = incoming.select(block_id.alias("_block"))
        if stats.rows > max_blocks:
            incoming_blocks = checkpoint(incoming_blocks.distinct())
            if incoming_blocks.count() > max_blocks:
                return keys
        return keys.join(
            F.broadcast(incoming_blocks), block_id == F.col("_block"), "left_semi"
        )

    def _is_repeat(
        self, incoming: DataFrame, existing_keys: DataFrame, stats: BatchStats
    ) -> bool:
        """Check if all incoming keys exist, without shuffling full rows. Usually short-circuits on a new max key."""
        if existing_keys.filter(F.col(self.key) == stats.high).isEmpty():
            return False
        return (
            filter_new_rows(
                incoming.select(self.key).distinct(), existing_keys, self.key
            ).count()
            == 0
        )

    def totals(self, **sums: str) -> DataFrame:
        """Return one row with ``rows_stored`` and the sum of each monetary column, passed as ``alias=column``."""
        return self.read().selectExpr(
            "count(*) as rows_stored",
            *(f"sum({c}) as {name}" for name, c in sums.items()),
        )


class _CommitLog:
    """Reads and writes the numbered commits in a table directory."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    @staticmethod
    def name(number: int) -> str:
        return f"{_COMMIT_PREFIX}{number:010}"

    def numbers(self) -> list[int]:
        return [
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in self.folder.names()
            if name.startswith(_COMMIT_PREFIX)
        ]

    def last(self) -> int:
        return max(self.numbers(), default=0)

    def size(self, number: int) -> int:
        return self.folder.size(self.name(number))

    def read(self, commit_numbers: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit`` partition column."""
        schema = schema_of(*self.schema, commit=LONG)
        if not commit_numbers:
            return literal_table(self.spark, [], schema)
        paths = (join(self.folder.path, self.name(number)) for number in commit_numbers)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def write(
        self,
        rows: DataFrame,
        number: int,
        build_metadata: Callable[[], Mapping[str, str]] = dict,
    ) -> int:
        """Write the rows as one commit and return the row count. Empty input creates no commit.

        ``build_metadata`` runs after the write and returns the names and contents of sidecar files for the commit.
        """
        metrics = Observation()
        with self.folder.staging() as staging_dir:
            staging_path = join(self.folder.path, staging_dir)
            conform_to_schema(rows, self.schema).observe(
                metrics, F.expr("count(*) as rows")
            ).write.parquet(staging_path)
            if metrics.get["rows"]:
                for filename, content in build_metadata().items():
                    Folder(self.spark, staging_path).write_text(filename, content)
                self.folder.rename(staging_dir, self.name(number))
        return metrics.get["rows"]


class AppendTable(InsertOnlyTable):
    """An insert-only Parquet table.

    Each commit stores its column names and key range as metadata. The writer caches this, so loading a batch needs
    no directory listing and reads only commits with overlapping key ranges. Each data file is sorted by key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, schema)
        self._commits = _CommitLog(spark, path, schema)
        self._seen: dict[int, dict] = {}

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 for an empty table."""
        return len(self._records())

    def notes(self) -> list[dict]:
        """Return the custom metadata (``note``) stored with commits, in commit order."""
        return [
            metadata["note"]
            for metadata in self._records().values()
            if metadata.get("note")
        ]

    def read(self, after: int = 0) -> DataFrame:
        """Return all rows, or only those from commits later than ``after``."""
        return self._commits.read(
            [number for number in self._records() if number > after]
        ).drop("commit")

    def may_hold(self, stats: BatchStats) -> bool:
        return bool(self._overlapping(stats))

    def read_range(self, stats: BatchStats) -> DataFrame:
        candidates = self._commits.read(self._overlapping(stats)).drop("commit")
        return candidates.filter(F.col(self.key).between(stats.low, stats.high))

    def read_stream(self) -> DataFrame:
        """Read the table as a stream that picks up each new commit."""
        if not self._records():
            self._commits.folder.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._commits.folder.path)

    def append(self, rows: DataFrame, note: Callable[[], dict] | None = None) -> int:
        """Append rows as one commit. ``note`` runs after the write and its result is saved in the commit metadata."""
        key_range = Observation()
        observed = conform_to_schema(rows, self.schema).observe(
            key_range, F.min(self.key).alias("low"), F.max(self.key).alias("high")
        )

        def build_metadata() -> dict[str, str]:
            return {
                _RECORD: json.dumps(
                    {
                        "columns": self.schema.names,
                        **key_range.get,
                        "note": note and note(),
                    }
                )
            }

        return self._commits.write(
            observed.sortWithinPartitions(self.key),
            self.last_commit() + 1,
            build_metadata,
        )

    def _overlapping(self, stats: BatchStats) -> list[int]:
        commits = self._records().items()
        return [
            number
            for number, metadata in commits
            if metadata["low"] <= stats.high and stats.low <= metadata["high"]
        ]

    def _records(self) -> dict[int, dict]:
        """Return metadata by commit number. Numbers have no gaps, so new commits are found by probing the next one."""
        while self._commits.folder.exists(
            self._commits.name(number := len(self._seen) + 1)
        ):
            metadata = self._read_record(number)
            if metadata["columns"] != self.schema.names:
                raise ValueError(
                    f"{self._commits.folder.path} holds {metadata['columns']}, not {self.schema.names}"
                )
            self._seen[number] = metadata
        return dict(self._seen)

    def _read_record(self, number: int) -> dict:
        """Read a commit's metadata, or compute it from the data if the metadata file is missing."""
        if self._commits.folder.exists(self._commits.name(number), _RECORD):
            return json.loads(
                self._commits.folder.read_text(self._commits.name(number), _RECORD)
            )
        df = self._commits.read([number])
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        missing = find_missing_columns(df)
        return {
            "columns": [name for name in self.schema.names if name not in missing],
            "low": min_key,
            "high": max_key,
        }


class UpsertTable:
    """A merge-on-read Parquet table that supports upserts by key.

    An upsert writes only the changed rows as a delta commit, and reads return the latest row per key. Once there
    are at least ``min_changes`` deltas and their total size reaches that of the last snapshot, the table is compacted
    into a new snapshot and older commits are no longer read. Cost therefore scales with change volume, not table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        min_changes: int = 16,
    ) -> None:
        self.key = list(key)
        self._min_changes = min_changes
        self._commits = _CommitLog(spark, path, schema)

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 for an empty table."""
        return self._commits.last()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_commits = self._live_commits()
        versions = self._commits.read(active_commits)
        return (self._latest(versions) if len(active_commits) > 1 else versions).drop(
            "commit"
        )

    def upsert(self, rows: DataFrame, commit: int) -> bool:
        """Upsert rows with unique keys under a monotonically increasing commit number.

        Returns False without evaluating ``rows`` if ``commit`` is already the latest commit, so a batch
        replayed after a crash is applied exactly once.
        """
        active_commits = self._live_commits()
        if active_commits and commit < active_commits[-1]:
            raise ValueError(
                f"{self._commits.folder.path} is at commit {active_commits[-1]}, but its writer at {commit}"
            )
        if commit in active_commits:
            return False
        if not active_commits:
            self._write_snapshot(rows, commit)
        elif self._snapshot_due(*active_commits):
            changes = conform_to_schema(rows, self._commits.schema).withColumn(
                "commit", F.lit(commit)
            )
            self._write_snapshot(
                self._latest(self._commits.read(active_commits).unionByName(changes)),
                commit,
            )
        else:
            self._commits.write(rows, commit)
        return True

    def _write_snapshot(self, rows: DataFrame, commit: int) -> None:
        self._commits.write(rows, commit, lambda: {_SNAPSHOT_MARKER: ""})

    def _snapshot_due(self, snapshot: int, *deltas: int) -> bool:
        commit_size = self._commits.size
        return len(deltas) >= self._min_changes and sum(
            map(commit_size, deltas)
        ) >= commit_size(snapshot)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return dedupe_keep_first(versions, self.key, [F.desc("commit")])

    def _live_commits(self) -> list[int]:
        """Return the commit numbers of the latest snapshot and all subsequent deltas."""
        active_commits = []
        for number in reversed(self._commits.numbers()):
            active_commits.append(number)
            if self._commits.folder.exists(
                self._commits.name(number), _SNAPSHOT_MARKER
            ):
                break
        return active_commits[::-1]
