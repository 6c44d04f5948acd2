"""Command-line interface to build, refresh and query a warehouse, stream the live feed, or run a single job."""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.parsing import ISO_DATE
from starmart.gold.marts import publish_marts
from starmart.plans.build import WarehouseBuild
from starmart.plans.refresh import refresh_warehouse, withdraw_drop
from starmart.plans.summary import summarize_warehouse
from starmart.quality.submissions import SubmissionValidator
from starmart.registry import discover_jobs
from starmart.schema import PLAYER_NAMES_SCHEMA
from starmart.session import get_session
from starmart.silver.variants import STANDARD, VARIANTS
from starmart.storage.warehouse import Warehouse
from starmart.streaming.corrections import follow_live_tables
from starmart.streaming.live_tables import BOWLING, SCORES, SCORING_WINDOWS, YEARLY_RUNS


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build(arguments: argparse.Namespace) -> None:
    """Build all layers from source files, or resume an interrupted build, and print control totals."""
    warehouse = _open(arguments)
    players = (
        _read_players(warehouse.spark, arguments.players) if arguments.players else None
    )
    variant = replace(
        VARIANTS[arguments.variant],
        date_format=arguments.date_format,
        ignore_case=arguments.ignore_case,
    )
    source_paths = arguments.matches, arguments.deliveries
    WarehouseBuild(
        warehouse, *source_paths, players, variant, arguments.quoted, arguments.strict
    ).run()
    summarize_warehouse(warehouse).show(truncate=False)


def _refresh(arguments: argparse.Namespace) -> None:
    """Incrementally refresh the cleaned tables, dimensions, facts and views from newly landed files."""
    warehouse = _open(arguments)
    if arguments.strict and not arguments.gate:
        raise SystemExit("--strict needs --gate")
    validator = (
        SubmissionValidator(
            _read_players(warehouse.spark, arguments.gate), arguments.strict
        )
        if arguments.gate
        else None
    )
    refresh_warehouse(warehouse, arguments.matches, arguments.deliveries, validator)


def _withdraw(arguments: argparse.Namespace) -> None:
    """Roll back a file drop loaded by a refresh, restoring the matches and deliveries it replaced."""
    withdraw_drop(_open(arguments), arguments.file_id)


def _publish(arguments: argparse.Namespace) -> None:
    """Register the warehouse in a new catalog and optionally run a query."""
    warehouse = _open(arguments)
    publish_marts(warehouse)
    if arguments.sql:
        warehouse.spark.sql(arguments.sql).show(truncate=False)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a table to remove superseded rows, and list the directories it no longer references."""
    warehouse = _open(arguments)
    warehouse.compact(arguments.table, arguments.order)
    print(*warehouse.superseded_folders(arguments.table), sep="\n")


def _live(arguments: argparse.Namespace) -> None:
    """Stream the ball feed into the live score, bowling, yearly runs and scoring window tables."""
    live_tables = [SCORES, BOWLING, YEARLY_RUNS, SCORING_WINDOWS]
    follow_live_tables(
        _open(arguments), arguments.feed, live_tables, arguments.every
    ).awaitTermination()


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{job.__doc__}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job on a directory of source tables, and show or save its result."""
    result = discover_jobs()[arguments.job](get_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _open(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), arguments.warehouse, arguments.prefix)


def _read_players(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(PLAYER_NAMES_SCHEMA)
    return (
        reader.csv(path, header=True, escape='"', mode="FAILFAST")
        if path.endswith(".csv")
        else reader.parquet(path)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse", help="root folder of the warehouse")
    warehouse_parser.add_argument(
        "--prefix", default="", help="start of the names of its catalog schemas"
    )
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--matches", required=True, help="file, folder or glob of match files"
    )
    source_parser.add_argument(
        "--deliveries", required=True, help="file, folder or glob of ball-by-ball files"
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    build = add_command("build", _build, warehouse_parser, source_parser)
    build.add_argument(
        "--players", help="CSV file or Parquet table of player_name and player_fullname"
    )
    build.add_argument("--variant", choices=VARIANTS, default=STANDARD.name)
    build.add_argument(
        "--date-format", default=ISO_DATE, help="how match dates are written"
    )
    build.add_argument(
        "--ignore-case",
        action="store_true",
        help="give names that differ only in case one key",
    )
    build.add_argument(
        "--quoted",
        action="store_true",
        help="honour CSV quotes and quarantine malformed lines",
    )
    build.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if any constraint is broken",
    )
    refresh = add_command("refresh", _refresh, warehouse_parser, source_parser)
    refresh.add_argument(
        "--gate",
        metavar="PLAYERS",
        help="refuse faulty matches, judging names by this player list",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="fail the whole load if the gate refuses anything",
    )
    add_command("withdraw", _withdraw, warehouse_parser).add_argument(
        "file_id", type=int, help="the number of the drop's files"
    )
    add_command("publish", _publish, warehouse_parser).add_argument(
        "--sql", help="a query to run afterwards"
    )
    compact = add_command("compact", _compact, warehouse_parser)
    compact.add_argument("table", help="such as silver.fact_deliveries")
    compact.add_argument(
        "--order", nargs="*", default=[], help="columns to sort by, such as match_id"
    )
    live = add_command("live", _live, warehouse_parser)
    live.add_argument(
        "--feed", required=True, help="folder in which the feed's Parquet files land"
    )
    live.add_argument(
        "--every", help="keep running at this interval, such as '10 seconds'"
    )
    add_command("jobs", _list_jobs)
    run = add_command("run", _run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of source tables")
    run.add_argument("--output", help="new folder for the result as Parquet")
    return parser
