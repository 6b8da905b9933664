"""Load a large export in multiple commits, batched by key range or arrival period."""

import json
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstar.files import Folder
from tillstar.functions.dates import utc_date
from tillstar.operators.dedupe import filter_new_rows
from tillstar.operators.ordering import add_running_totals
from tillstar.schemas import DATE, LONG, TOTAL, schema_of
from tillstar.scratch import create_scratch_folder
from tillstar.sources.outputs import save
from tillstar.sources.tables import AppendTable, BatchStats, InsertOnlyTable

LOAD_LOG_SCHEMA = schema_of(
    load_start=DATE,
    rows_read=LONG,
    already_stored=LONG,
    rows_inserted=LONG,
    repeats_in_load=LONG,
    backdated_rows=LONG,
    rows_stored=LONG,
    revenue_stored=TOTAL,
)


def load_in_commits(
    table: InsertOnlyTable, incoming: DataFrame, num_commits: int
) -> Iterator[int]:
    """Insert rows with new keys in up to ``num_commits`` commits, yielding the inserted row count for each.

    An interruption loses at most one commit's work. Each commit covers a key range, so all duplicates of a key
    are in the same batch. Ranges are derived from the input and the existing rows, so a restart needs no checkpoint.
    """
    new_keys = filter_new_rows(
        incoming.select(table.key).distinct(), table.read(), table.key
    )
    ranked_keys = add_running_totals(new_keys, [table.key], {"_rank": F.lit(1)})
    key = F.col(table.key)
    batch_id = F.expr(f"(_rank - 1) * {num_commits} div _rank_overall")
    for _, min_key, max_key in sorted(
        ranked_keys.groupBy(batch_id).agg(F.min(key), F.max(key)).collect()
    ):
        yield table.insert_new(
            incoming.filter(key.between(min_key, max_key))
        ).rows_inserted


def load_by_period(
    table: AppendTable, raw_sales: DataFrame, log_dir: str, period: str = "quarter"
) -> DataFrame:
    """Load sales chronologically, with one commit per UTC arrival ``period``, and return the load log.

    ``period`` is "week", "month", "quarter" or "year". Load metrics are observed during the write, stored
    with the commit, and then copied to the log in ``log_dir``, so a crash in between loses nothing. Rerunning a
    logged period adds a log entry only if it inserts new sales.
    """
    staged = _stage_by_period(table, raw_sales, period)
    stats_exprs = (F.sum("copies"), F.count("*"), F.min(table.key), F.max(table.key))
    log = _LoadLog(table, log_dir)
    metrics = table.totals(revenue_stored="total_amount").fillna(0).first().asDict()
    for start, rows_read, *stats in sorted(
        staged.groupBy("load_start").agg(*stats_exprs).collect()
    ):
        base_entry = {
            **metrics,
            "number": len(log.entries) + 1,
            "load_start": start.isoformat(),
            "rows_read": rows_read,
        }
        metrics = _commit_load(
            table,
            staged.filter(F.col("load_start") == start),
            BatchStats(*stats),
            base_entry,
        )
        if metrics["rows_inserted"] or all(
            entry["load_start"] != metrics["load_start"] for entry in log.entries
        ):
            log.add(metrics)
    return table.spark.read.schema(LOAD_LOG_SCHEMA).json(str(log_dir))


class _LoadLog:
    """A log with one small JSON file per load. Opening it recovers loads that were committed but never logged."""

    def __init__(self, table: AppendTable, path: str) -> None:
        self._folder = Folder(table.spark, path)
        self._folder.create()
        filenames = (name for name in self._folder.names() if name.startswith("load-"))
        self.entries = [json.loads(self._folder.read_text(name)) for name in filenames]
        for entry in table.notes():
            if entry not in self.entries:
                self.add(entry)

    def add(self, entry: dict) -> None:
        self.entries.append(entry)
        self._folder.write_text(f"load-{len(self.entries):06}.json", json.dumps(entry))


def _stage_by_period(
    table: AppendTable, raw_sales: DataFrame, period: str
) -> DataFrame:
    """Stage the earliest row and row count (``copies``) per period and key, so each load reads only its partition."""
    deduped = (
        raw_sales.groupBy(
            F.trunc(utc_date("received_at"), period).alias("load_start"), table.key
        )
        .agg(
            F.min_by(F.struct(*table.schema.names[1:]), "received_at").alias("sale"),
            F.count("*").alias("copies"),
        )
        .select(table.key, "sale.*", "copies", "load_start")
    )
    return save(
        deduped,
        create_scratch_folder(table.spark, "loads"),
        "rows",
        partition_by=["load_start"],
    )


def _commit_load(
    table: AppendTable, batch: DataFrame, stats: BatchStats, base_entry: dict
) -> dict:
    """Append a batch's new sales and return its log entry: ``base_entry`` with updated metrics and running totals."""
    observation = Observation()
    new_sales = filter_new_rows(
        batch, table.keys_near(batch, stats), table.key
    ).observe(
        observation,
        F.expr("count(*) as sales"),
        F.expr("coalesce(sum(copies), 0) as rows"),
        F.expr("string(coalesce(sum(total_amount), 0)) as revenue"),
        F.expr("count(if(transaction_date < load_start, 1, null)) as backdated"),
    )

    def build_log_entry() -> dict:
        observed = observation.get
        return base_entry | {
            "already_stored": base_entry["rows_read"] - observed["rows"],
            "rows_inserted": observed["sales"],
            "repeats_in_load": observed["rows"] - observed["sales"],
            "backdated_rows": observed["backdated"],
            "rows_stored": base_entry["rows_stored"] + observed["sales"],
            "revenue_stored": str(
                Decimal(base_entry["revenue_stored"]) + Decimal(observed["revenue"])
            ),
        }

    table.append(new_sales, build_log_entry)
    return build_log_entry()
