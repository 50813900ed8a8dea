"""CLI to load, validate and query a warehouse, or run any job on a folder of tables."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from stratamart.incremental.daily import DailyMerge
from stratamart.jobs import discover_jobs
from stratamart.plans.csv_export import CsvExport
from stratamart.plans.load_report import LoadFailed
from stratamart.plans.stored_star import MONTH_COLUMN, summarize_by_month
from stratamart.plans.warehouse import Warehouse, build_warehouse
from stratamart.quality.checks import run_checks
from stratamart.schemas import BRONZE, DELTAS, SILVER
from stratamart.session import build_session
from stratamart.sources.csv_extracts import stream_lines
from stratamart.sources.parquet import make_folder_reader
from stratamart.streaming.ingest import BronzeStream

OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--source": {"required": True, "help": "the folder of CSV extracts"},
    "--location": {
        "action": "append",
        "default": [],
        "type": lambda text: text.split("=", 1),
        "metavar": "TABLE=PATH",
        "help": "a table's files, relative to --source, if they are not in the usual place",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "as 2025-01-01T06:00; by default now",
    },
    "--data": {
        "required": True,
        "help": "a folder of source tables, each <table>.parquet",
    },
    "--table": {
        "required": True,
        "help": "the folder of the stream's table and checkpoint",
    },
    "--every": {
        "help": "keep running, and look for files this often, as in '1 minute'"
    },
    "--out": {
        "help": "a new folder for the whole result as Parquet, instead of showing it"
    },
    "--target": {"required": True, "help": "the folder that holds the exports"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "job": {"help": "a name listed by the jobs command"},
    "layout": {
        "choices": list(BRONZE),
        "help": "the bronze table that the files belong to",
    },
    "statement": {"help": "SQL over bronze.*, silver.*, gold.* and snapshot.*"},
}


def build(args: Namespace) -> None:
    """Build the bronze tables, silver tables and gold views from CSV extracts."""
    folders = (args.source, args.warehouse)
    locations = dict(args.location)
    print(
        build_warehouse(build_session(), *folders, _resolve_load_time(args), locations)
    )


def load_bronze(args: Namespace) -> None:
    """Refresh the bronze tables from CSV extracts."""
    print(_open_warehouse(args).load_bronze(args.source, locations=dict(args.location)))


def load_silver(args: Namespace) -> None:
    """Refresh the silver tables from bronze and any merged daily extracts."""
    warehouse = _open_warehouse(args)
    load_time = _resolve_load_time(args)
    daily_merge = DailyMerge(warehouse)
    merged = DELTAS if daily_merge.tables.seeded else ()
    print(
        warehouse.load_silver(
            load_time, [table for table in BRONZE if table not in merged]
        )
    )
    if merged:
        daily_merge.publish(load_time)
        print(f"Refreshed with their merged extracts: {', '.join(merged)}")


def recreate(args: Namespace) -> None:
    """Drop the bronze and silver tables and recreate them empty with their current schemas."""
    _open_warehouse(args).recreate_tables(BRONZE, SILVER)


def export(args: Namespace) -> None:
    """Export the star schema as CSV files and print the output folder."""
    warehouse = _open_warehouse(args)
    csv_export = CsvExport(warehouse.spark, args.target)
    csv_export.write(warehouse.star())
    print(csv_export.folder)


def store_gold(args: Namespace) -> None:
    """Materialize the star schema as the snapshot.* tables and show a monthly summary."""
    _write_or_show(
        summarize_by_month(_open_warehouse(args).store_gold()).orderBy(MONTH_COLUMN),
        args,
    )


def profile(args: Namespace) -> None:
    """Run the data quality checks on the bronze tables and store their findings."""
    warehouse = _open_warehouse(args)
    warehouse.bronze.declare()
    findings_path = f"{warehouse.root}/findings"
    _write_or_show(
        run_checks(
            warehouse.bronze.read, findings_path, _resolve_load_time(args).date()
        ),
        args,
    )


def merge(args: Namespace) -> None:
    """Merge daily CRM extracts into silver, and show the restated monthly totals."""
    daily_merge = DailyMerge(_open_warehouse(args))
    load_time = _resolve_load_time(args)
    restated_df = daily_merge.run(
        make_folder_reader(daily_merge.warehouse.spark, args.data), load_time
    )
    daily_merge.publish(load_time)
    _write_or_show(restated_df, args)


def sql(args: Namespace) -> None:
    """Query the warehouse."""
    warehouse = _open_warehouse(args)
    warehouse.declare()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def jobs(args: Namespace) -> None:
    """List the jobs that run on a folder of source tables."""
    for name, job in discover_jobs().items():
        print(f"{name:<27}{inspect.getdoc(job)}")


def run(args: Namespace) -> None:
    """Run a job on a folder of source tables."""
    _write_or_show(_resolve_job(args.job)(build_session(), args.data), args)


def stream(args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    _write_or_show(
        _resolve_job(args.job, taking="path")(build_session(), args.data, args.table),
        args,
    )


def follow(args: Namespace) -> None:
    """Append new CSV files from a folder to a bronze table, ingesting each file exactly once."""
    warehouse = _open_warehouse(args)
    job = BronzeStream(warehouse.bronze, args.layout)
    job.start(stream_lines(warehouse.spark, args.source), args.every).awaitTermination()
    print(
        f"{job.result().count():,} rows stored, {job.quarantine().count():,} lines rejected"
    )


COMMANDS: dict[Callable[[Namespace], None], Sequence[str]] = {
    build: ["--warehouse", "--source", "--location", "--load-time"],
    load_bronze: ["--warehouse", "--source", "--location"],
    load_silver: ["--warehouse", "--load-time"],
    recreate: ["--warehouse"],
    export: ["--warehouse", "--target"],
    store_gold: ["--warehouse", "--out", "--rows"],
    profile: ["--warehouse", "--load-time", "--out", "--rows"],
    merge: ["--warehouse", "--data", "--load-time", "--out", "--rows"],
    sql: ["statement", "--warehouse", "--out", "--rows"],
    jobs: [],
    run: ["job", "--data", "--out", "--rows"],
    stream: ["job", "--data", "--table", "--out", "--rows"],
    follow: ["layout", "--warehouse", "--source", "--every"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if a load failed."""
    parser = ArgumentParser(prog="stratamart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(command=command)
        for option in options:
            command_parser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except LoadFailed as exc:
        print(exc.report, exc, sep="\n", file=sys.stderr)
        return 1
    return 0


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _resolve_load_time(args: Namespace) -> datetime:
    return args.load_time or datetime.now()


def _resolve_job(name: str, taking: str = "data_dir") -> Callable[..., DataFrame]:
    choices = {
        job_name: job
        for job_name, job in discover_jobs().items()
        if taking in inspect.signature(job).parameters
    }
    if name not in choices:
        raise SystemExit(f"No such job: {name}. Choose from {', '.join(choices)}")
    return choices[name]


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
