"""The command line: each step of the daily job, the whole of it, and ways to look at the result.

A command exits with 1 if the data is unfit or a data test fails, so that a scheduler holds back what comes after it.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from starmart.errors import DataError
from starmart.plans import publishing
from starmart.plans.extract import land_days
from starmart.plans.runs import LANDING_FOLDER, run_daily
from starmart.plans.testing import Verdict
from starmart.plans.warehouse import Warehouse
from starmart.queries.catalog import get_query_functions
from starmart.session import build_session
from starmart.sources.day_files import resolve_requested_days
from starmart.sources.deliveries import Deliveries
from starmart.sources.tables import PERIODS
from starmart.streaming.ingest import ingest_new_files

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def run(spark: SparkSession, args: Arguments) -> None:
    """Extract, load, build and test."""
    source = _load_deliveries(spark, args)
    days = _parse_days(args)
    result = run_daily(
        source,
        days,
        args.warehouse,
        args.run_id,
        args.strict,
        args.incremental,
        args.period,
    )
    _report_and_check(
        result.verdict, load=result.load.figures(), marts=result.mart_rows
    )


def extract(spark: SparkSession, args: Arguments) -> None:
    """Land checked day files in the warehouse."""
    outcomes = land_days(
        _load_deliveries(spark, args),
        _parse_days(args),
        f"{args.warehouse}/{LANDING_FOLDER}",
        args.overwrite,
    )
    _print_json([asdict(outcome) for outcome in outcomes])


def load(spark: SparkSession, args: Arguments) -> None:
    """Replace the staging table from the landed files, or from another folder of CSV files."""
    folder = args.csv_folder or f"{args.warehouse}/{LANDING_FOLDER}"
    _print_json(
        Warehouse(spark, args.warehouse, args.period)
        .load_folder(folder, args.strict, args.incremental)
        .figures()
    )


def build(spark: SparkSession, args: Arguments) -> None:
    """Replace the dimensions and the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_json(
        warehouse.refresh_marts() if args.incremental else warehouse.build_marts()
    )


def test(spark: SparkSession, args: Arguments) -> None:
    """Run the standard data tests."""
    _report_and_check(Warehouse(spark, args.warehouse).test())


def withdraw(spark: SparkSession, args: Arguments) -> None:
    """Take wrongly loaded files back out of all tables."""
    _print_json(Warehouse(spark, args.warehouse).withdraw(args.file_names))


def maintain(spark: SparkSession, args: Arguments) -> None:
    """Combine small files, and list the superseded folders that may be removed."""
    _print_json(
        Warehouse(spark, args.warehouse).maintain(args.keep_versions, max_folders=1)
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Copy the current tables to folders that any Parquet reader can open."""
    _print_json(
        publishing.publish(Warehouse(spark, args.warehouse), args.place, args.database)
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Show the answer to a SQL query over the models."""
    Warehouse(spark, args.warehouse).sql(args.query).show(args.rows, truncate=False)


def preview(spark: SparkSession, args: Arguments) -> None:
    """Show a few rows of a table."""
    Warehouse(spark, args.warehouse).preview(args.table, args.rows).show(
        args.rows, truncate=False
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Append the CSV files that have appeared in a folder since the last call."""
    _print_json(
        {"n_rows": ingest_new_files(spark, args.csv_folder, args.target).count()}
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job or report over a data folder."""
    result = get_query_functions()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "first" in args and (args.first is None) != (args.last is None):
        parser.error("--first and --last go together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args)
    except DataError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(function: Callable, *positionals: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(command=function)
        for name in positionals:
            command.add_argument(name)
        return command

    running, extracting, loading, building = (
        add(step, "warehouse") for step in (run, extract, load, build)
    )
    add(test, "warehouse")
    add(withdraw, "warehouse").add_argument("file_names", nargs="+")
    add(maintain, "warehouse").add_argument(
        "--keep-versions", type=int, default=1, help="earlier versions to spare"
    )
    add(publish, "warehouse", "place").add_argument(
        "--database", help="where in the catalog to register the tables"
    )
    add(ingest, "csv_folder", "target")
    querying = add(query)

    for command in (running, extracting):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--csv-folder", help="a folder that the source drops its CSV files in"
        )
        source.add_argument(
            "--data-dir", help="a folder with the tables day_files and day_file_lines"
        )
        command.add_argument(
            "--days",
            nargs="+",
            type=date.fromisoformat,
            default=(),
            help="single days to land",
        )
        command.add_argument(
            "--first", type=date.fromisoformat, help="the first day of a range to land"
        )
        command.add_argument(
            "--last",
            type=date.fromisoformat,
            help="its last day; without any days, all are landed",
        )
    for command in (running, loading):
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail on a malformed line instead of skipping it",
        )
        command.add_argument(
            "--period",
            choices=PERIODS,
            help="what to partition lines by; at first, month",
        )
    for command in (running, loading, building):
        command.add_argument(
            "--incremental", action="store_true", help="take in only what is new"
        )
    for command in (
        add(sql, "warehouse", "query"),
        add(preview, "warehouse", "table"),
        querying,
    ):
        command.add_argument(
            "--rows", type=int, default=10, help="how many rows to show"
        )
    running.add_argument(
        "--run-id",
        help="a run that is started again under its id skips its finished steps",
    )
    extracting.add_argument(
        "--overwrite",
        action="store_true",
        help="let corrected deliveries replace held files",
    )
    loading.add_argument(
        "--csv-folder", help="load this folder instead of the landed files"
    )
    querying.add_argument(
        "name", choices=get_query_functions(), metavar="name", help="one of %(choices)s"
    )
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    return parser


def _load_deliveries(spark: SparkSession, args: Arguments) -> Deliveries:
    if args.csv_folder:
        return Deliveries.from_folder(spark, args.csv_folder, _parse_days(args))
    return Deliveries.from_tables(spark, args.data_dir)


def _parse_days(args: Arguments) -> list[date] | None:
    return (
        resolve_requested_days(args.first, args.last, args.days)
        if args.first or args.days
        else None
    )


def _report_and_check(verdict: Verdict, **figures: object) -> None:
    failed = verdict.report.filter("status <> 'pass'").select(
        "model_name", "column_name", "test_kind", "failures"
    )
    _print_json({**figures, "failed_tests": [row.asDict() for row in failed.collect()]})
    verdict.raise_if_failed()


def _print_json(report: object) -> None:
    print(json.dumps(report, indent=1, default=str))
