"""Command-line interface, with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thermotide.catalogue import discover_queries
from thermotide.datasets import DATASETS, TEMPERATURE, Dataset
from thermotide.landing import loads
from thermotide.plans import dashboard, history, incremental, marts, refresh
from thermotide.quality.gate import require_quality
from thermotide.session import build_session
from thermotide.sources.csv_files import write_csv
from thermotide.sources.inputs import Inputs
from thermotide.sources.stores import Lake, Warehouse
from thermotide.streaming.wiring import STREAMS

Command = Callable[[SparkSession, Namespace], None]

DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}

CHARTS = {
    "global_temperature": dashboard.global_temperature,
    "hemisphere_temperature": dashboard.hemisphere_temperature,
    "hemisphere_bars": dashboard.hemisphere_bars,
    "global_sea_level": dashboard.global_sea_level,
    "both_indicators": dashboard.both_indicators,
}

ARGUMENTS = {
    "dataset": {"choices": DATASETS_BY_NAME},
    "extract": {"help": "CSV file, folder or pattern, or a table ending in .parquet"},
    "chart": {"choices": CHARTS},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": discover_queries(),
        "metavar": "query",
        "help": "see the list command",
    },
    "statement": {"help": "Spark SQL over stg_temperature, fact_sea_level and so on"},
    "--lake": {"required": True, "help": "where the normalised CSV is kept"},
    "--warehouse": {"required": True, "help": "where the tables are kept"},
    "--catalog": {
        "metavar": "PREFIX",
        "help": "name tables in <PREFIX>_staging and <PREFIX>_mart",
    },
    "--inputs": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--temperature": {"metavar": "EXTRACT", "help": "the temperature extract"},
    "--sea-level": {"metavar": "EXTRACT", "help": "the sea-level extract"},
    "--gated": {
        "action": "store_true",
        "help": "keep the old mart if staging fails its checks",
    },
    "--batches": {
        "type": int,
        "default": incremental.DEFAULT_BATCHES,
        "help": "steps to take",
    },
    "--lenient": {
        "action": "store_true",
        "help": "set bad records aside instead of bad files",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running at this interval, such as '1 minute'",
    },
    "--years": {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "--output": {
        "help": "new folder for the whole result; without it the first rows are shown"
    },
    "--format": {"choices": ("parquet", "csv", "json"), "default": "parquet"},
}


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily refresh: load the given extracts into the lake, staging tables and marts."""
    lake = Lake(spark, args.lake)
    warehouse = _get_warehouse(spark, args)
    counts = refresh.refresh(lake, warehouse, _get_extract_paths(args), args.gated)
    refresh.store_counts(warehouse, counts).show()


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate and normalise one extract and publish it to the lake."""
    refresh.ingest(Lake(spark, args.lake), DATASETS_BY_NAME[args.dataset], args.extract)


def run_stage(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one staging table with data from the lake."""
    lake = Lake(spark, args.lake)
    warehouse = _get_warehouse(spark, args)
    refresh.load_staging(lake, warehouse, DATASETS_BY_NAME[args.dataset])


def run_mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one mart from its staging table."""
    warehouse = _get_warehouse(spark, args)
    dataset = DATASETS_BY_NAME[args.dataset]
    if args.gated:
        require_quality(warehouse.staging(dataset).read(), dataset)
    marts.build_mart(warehouse, dataset)


def run_indicators(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the mart of additional indicators."""
    readings = Inputs(spark, args.inputs).indicator_readings()
    marts.build_indicator_mart(_get_warehouse(spark, args), readings)


def run_new_years(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the years in the given extracts that are missing from staging."""
    incremental.load_new_years(_get_warehouse(spark, args), _get_extract_paths(args))


def run_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply feed updates received since the last run to a dataset's staging table and mart."""
    dataset = DATASETS_BY_NAME[args.dataset]
    feed = Inputs(spark, args.inputs).updates(dataset)
    incremental.apply_feed(_get_warehouse(spark, args), dataset, feed, args.batches)


def run_history(spark: SparkSession, args: Namespace) -> None:
    """Add temperature feed updates received since the last run to the revision history."""
    feed = Inputs(spark, args.inputs).updates(TEMPERATURE)
    history.record_revisions(_get_warehouse(spark, args), feed, args.batches)


def run_landed(spark: SparkSession, args: Namespace) -> None:
    """Load landed files and show the rejected files or records."""
    warehouse = _get_warehouse(spark, args)
    files = Inputs(spark, args.inputs).landed_files()
    if args.lenient:
        loads.load_with_quarantine(warehouse, files).records.show()
    else:
        loads.load_last_good_versions(warehouse, files).show()


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = STREAMS[args.stream](Inputs(spark, args.inputs), _get_warehouse(spark, args))
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def run_chart(spark: SparkSession, args: Namespace) -> None:
    """Query the marts for a dashboard chart's data."""
    _show_or_write(CHARTS[args.chart](_get_warehouse(spark, args), args.years), args)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query. If it reads only staging tables, --inputs may be a warehouse."""
    query = discover_queries()[args.query]
    if args.warehouse and "warehouse" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.query} has nothing to keep in a warehouse.")
    query_kwargs = {"warehouse": _get_warehouse(spark, args)} if args.warehouse else {}
    _show_or_write(query(spark, args.inputs, **query_kwargs), args)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on the staging tables and marts."""
    _get_warehouse(spark, args).create_views()
    _show_or_write(spark.sql(args.statement), args)


def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print directories no longer referenced by any table, for age-based retention cleanup."""
    for store in (Lake(spark, args.lake), _get_warehouse(spark, args)):
        for path in store.superseded():
            print(path)


COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "refresh": (
        run_refresh,
        ["--temperature", "--sea-level", "--lake", "--warehouse", "--gated"],
    ),
    "ingest": (run_ingest, ["dataset", "extract", "--lake"]),
    "stage": (run_stage, ["dataset", "--lake", "--warehouse"]),
    "mart": (run_mart, ["dataset", "--warehouse", "--gated"]),
    "indicators": (run_indicators, ["--inputs", "--warehouse"]),
    "new-years": (run_new_years, ["--temperature", "--sea-level", "--warehouse"]),
    "updates": (run_updates, ["dataset", "--inputs", "--warehouse", "--batches"]),
    "history": (run_history, ["--inputs", "--warehouse", "--batches"]),
    "landed": (run_landed, ["--inputs", "--warehouse", "--lenient"]),
    "stream": (run_stream, ["stream", "--inputs", "--warehouse", "--every"]),
    "chart": (run_chart, ["chart", "--warehouse", "--years", "--output", "--format"]),
    "query": (run_query, ["query", "--inputs", "--warehouse", "--output", "--format"]),
    "sql": (run_sql, ["statement", "--warehouse", "--output", "--format"]),
    "superseded": (run_superseded, ["--lake", "--warehouse"]),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("thermotide", description="Climate time series on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for argument in arguments:
            action = subparser.add_argument(argument, **ARGUMENTS[argument])
            if argument == "--warehouse":
                action.required = handler is not run_query
                subparser.add_argument("--catalog", **ARGUMENTS["--catalog"])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("thermotide").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    handler(build_session(), args)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.catalog)


def _get_extract_paths(args: Namespace) -> dict[Dataset, str]:
    extract_paths = {
        dataset: path for dataset in DATASETS if (path := getattr(args, dataset.name))
    }
    if not extract_paths:
        raise SystemExit("Give --temperature, --sea-level or both.")
    return extract_paths


def _show_or_write(df: DataFrame, args: Namespace) -> None:
    if not args.output:
        df.show()
    elif args.format == "csv":
        write_csv(df, args.output)
    else:
        df.write.format(args.format).save(args.output)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
