"""Retail sales warehousing and analytics on Apache Spark."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import loading
from tillstar.plans.analysis import clean_and_analyze
from tillstar.plans.curation import refresh_curated
from tillstar.plans.dashboards import publish_from_curated
from tillstar.plans.end_to_end import STAGES, EndToEnd, ReconciliationError
from tillstar.plans.export import export_star, export_till_lines
from tillstar.plans.publishing import publish_reports
from tillstar.plans.scripts import ScriptError, run_script, save_results
from tillstar.queries import catalog
from tillstar.schemas import STAR_TABLES
from tillstar.session import build_session
from tillstar.sources import csv, raw, sample_data
from tillstar.sources.curated import Curated
from tillstar.sources.delivery import read_delivery_files
from tillstar.sources.jdbc import DatabaseConfig
from tillstar.sources.outputs import save
from tillstar.sources.warehouse import Warehouse
from tillstar.star import Star
from tillstar.streaming.jobs import read_feed, run_all
from tillstar.streaming.live import StreamOutput

log = logging.getLogger("tillstar")

Arguments = argparse.Namespace

# Maps JDBC connection properties to environment variables, which keeps credentials off the command line.
_CREDENTIAL_ENV_VARS = {"user": "TILLSTAR_DB_USER", "password": "TILLSTAR_DB_PASSWORD"}
_PREVIEW_ROWS = 50
_EXPECTED_ERRORS = (
    raw.InputError,
    loading.LoadError,
    ReconciliationError,
    ScriptError,
    ConnectionError,
    FileExistsError,
    FileNotFoundError,
)

_OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables or files"},
    "--output": {"required": True, "help": "folder to write to"},
    "--warehouse": {"required": True, "help": "folder or JDBC URL of the warehouse"},
    "--csv": {
        "action": "store_true",
        "help": "the input tables are CSV instead of Parquet",
    },
    "--line-breaks": {
        "action": "store_true",
        "help": "fields of transactions.csv hold line breaks (one task a file)",
    },
    "--curated-csv": {
        "action": "store_true",
        "help": "also save the five curated tables as CSV",
    },
    "--curated": {"required": True, "help": "folder of the curated tables"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day on which store ages are taken (default: today)",
    },
    "--formatted": {
        "action": "store_true",
        "help": "also save copies with money and percentages as text",
    },
    "--partition-by": {
        "nargs": "+",
        "default": (),
        "help": "columns to partition curated sales by, like year month",
    },
    "--stop-after": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "last stage to run",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which raw transactions land as Parquet files",
    },
    "--interval": {
        "help": "keep running at an interval such as '1 minute' (default: catch up and end)"
    },
    "--sales": {"type": int, "default": 50_000, "help": "number of sales"},
    "--customers": {"type": int, "default": 5000, "help": "number of customers"},
    "--seed": {"type": int, "default": sample_data.SEED},
    "--save-in": {
        "help": "folder for whole results and any tables stored on the way (default: show a preview)"
    },
    "name": {
        "choices": sorted(catalog()),
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "script": {
        "help": "SQL over fact_sales, dim_products, dim_stores and dim_customers, or a .sql file of it"
    },
}


def _open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    if not location.startswith("jdbc:"):
        return Warehouse.in_folder(spark, location)
    properties = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Warehouse.in_database(spark, DatabaseConfig(location, properties))


def _read_star_schema(spark: SparkSession, location: str) -> Star:
    star = _open_warehouse(spark, location).star()
    if all(table.isEmpty() for table in star):
        raise raw.InputError("nothing is loaded in this warehouse")
    return star


def _preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=60)


def _generate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate synthetic retail data and export it as CSV."""
    return export_star(
        sample_data.generate_star(spark, args.sales, args.customers, args.seed),
        args.output,
    ).summary


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Price point-of-sale line items and export them as CSV along with the dimension tables."""
    lines_df = raw.read_lines(spark, args.input, "till_lines")
    return export_till_lines(
        lines_df, raw.read_raw(spark, args.input), args.output
    ).summary


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load the four input tables into the warehouse, inserting only rows with new keys."""
    warehouse = _open_warehouse(spark, args.warehouse)
    read = (
        partial(csv.read_export_table, line_breaks=args.line_breaks)
        if args.csv
        else raw.read_raw_table
    )
    load = loading.load_export if args.csv else loading.load_warehouse
    load_results = load(warehouse, partial(read, spark, args.input))
    loading.load_report(warehouse, load_results).drop("rerun_inserted").show(
        truncate=False
    )
    loading.require_loaded(load_results)


def _deliver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a folder of delivered CSV files, load the valid rows and quarantine the rest."""
    lines_df = read_delivery_files(spark, args.input)
    known_kinds = [spec.kind for spec in STAR_TABLES]
    if unrecognized_row := lines_df.filter(
        ~lines_df.file_kind.isin(known_kinds)
    ).first():
        log.warning(
            "skipping files such as %s: a name must begin with %s",
            unrecognized_row.file_name,
            " or ".join(known_kinds),
        )
    return loading.load_delivery(
        _open_warehouse(spark, args.warehouse), lines_df, args.output
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the 18 warehouse reports."""
    return publish_reports(
        _read_star_schema(spark, args.warehouse),
        args.output,
        args.as_of,
        args.formatted,
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL statements against the warehouse and either save each result in full or preview it."""
    is_file = args.script.endswith(".sql") and "\n" not in args.script
    script = Path(args.script).read_text("utf-8") if is_file else args.script
    star = _read_star_schema(spark, args.warehouse)
    if args.save_in:
        save_results(star, script, args.save_in)
    else:
        run_script(star, script, lambda df, _: _preview(df))


def _analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Audit and clean the input, and save the curated tables and all analyses."""
    star = (
        csv.read_export(spark, args.input, args.line_breaks)
        if args.csv
        else raw.read_raw(spark, args.input)
    )
    return clean_and_analyze(star, args.output, args.curated_csv)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the curated tables from a folder of delivered CSV files."""
    curated = Curated(spark, args.curated, partition_by=args.partition_by)
    return (
        refresh_curated(curated, read_delivery_files(spark, args.input))
        .groupBy("refresh_action")
        .count()
    )


def _dashboards(spark: SparkSession, args: Arguments) -> None:
    """Publish the five dashboards from a folder of curated tables."""
    publish_from_curated(
        Curated(spark, args.input, args.csv, verbatim=False), args.output
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build and reconcile the warehouse, reports, curated tables and dashboards, skipping completed stages."""
    job = EndToEnd(
        spark,
        args.input,
        args.output,
        args.as_of,
        args.partition_by,
        args.csv,
        args.line_breaks,
    )
    job.run(args.stop_after)
    job.reconcile_months()
    return job.reconcile()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest the transaction stream and update all streaming tables."""
    stores_df, products_df = (
        raw.read_input(spark, args.input, name)
        for name in ("raw_stores", "raw_products")
    )
    run_all(
        read_feed(spark, args.inbox),
        StreamOutput(args.output, args.interval),
        stores_df,
        products_df,
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on the input tables."""
    query = catalog()[args.name]
    writes_tables = "out_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.input, out_dir=args.save_in)
        if writes_tables
        else query(spark, args.input)
    )
    return save(result_df, args.save_in, "result") if args.save_in else result_df


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], DataFrame | None], Sequence[str]]
] = {
    "generate": (_generate, ("--output", "--sales", "--customers", "--seed")),
    "export": (_export, ("--input", "--output")),
    "load": (_load, ("--input", "--csv", "--line-breaks", "--warehouse")),
    "deliver": (_deliver, ("--input", "--warehouse", "--output")),
    "report": (_report, ("--warehouse", "--output", "--as-of", "--formatted")),
    "sql": (_sql, ("--warehouse", "script", "--save-in")),
    "analyze": (
        _analyze,
        ("--input", "--csv", "--line-breaks", "--output", "--curated-csv"),
    ),
    "refresh": (_refresh, ("--input", "--curated", "--partition-by")),
    "dashboards": (_dashboards, ("--input", "--csv", "--output")),
    "run": (
        _run,
        (
            "--input",
            "--csv",
            "--line-breaks",
            "--output",
            "--as-of",
            "--partition-by",
            "--stop-after",
        ),
    ),
    "stream": (_stream, ("--inbox", "--input", "--output", "--interval")),
    "query": (_query, ("name", "--input", "--save-in")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name:32}{query.__doc__}" for name, query in catalog().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Unexpected errors propagate with their traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = args.action(build_session(), args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        _preview(result_df)
    return 0
