"""Load ZIP dumps into a warehouse, manage its parent tables, and query it."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from dumpstage.errors import LoadRefused
from dumpstage.operators import loads
from dumpstage.operators.maintenance import compact
from dumpstage.operators.replay import replay_quarantine
from dumpstage.operators.schemas import Evolution
from dumpstage.operators.storing import HAS_FAILED, LoadResult
from dumpstage.session import session_builder
from dumpstage.settings import LoadRules
from dumpstage.sinks.archive_folder import retire_loaded
from dumpstage.sinks.database import load_database
from dumpstage.sources.database import Database
from dumpstage.sources.files import list_folder
from dumpstage.storage.warehouse import ACTIONS, Warehouse

# Exit codes 1 (uncaught exception) and 2 (invalid arguments) are already used by Python.
EXIT_REJECTED = 3
EXIT_UNITS_FAILED = 4

LOAD_MODES = {
    "refresh": loads.refresh,
    "quarantine": loads.refresh_with_quarantine,
    "append": loads.append,
    "widen": partial(loads.append, evolution=Evolution.WIDEN),
    "latest": loads.keep_latest,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.target.startswith("jdbc:"):
        if (
            options.run is not _run_load
            or options.mode != "refresh"
            or options.archive_to
        ):
            parser.error("a database can only be the target of a plain refresh")
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        return options.run(spark, options) or 0
    except LoadRefused as error:
        print(f"refused, nothing was changed: {error}", file=sys.stderr)
        return EXIT_REJECTED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dumpstage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("target", help="the folder of the warehouse")
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _run_load)
    load_parser.add_argument("dumps", help="the folder that holds the ZIP dumps")
    load_parser.add_argument(
        "--rules",
        type=_read_load_rules,
        required=True,
        help="a TOML file of load rules",
    )
    load_parser.add_argument("--mode", choices=LOAD_MODES, default="refresh")
    load_parser.add_argument(
        "--archive-to", help="the folder to move fully loaded dumps to"
    )
    parents_parser = add_command("parents", _run_parents)
    parents_parser.add_argument("action", choices=ACTIONS)
    parents_parser.add_argument(
        "--rules",
        type=_read_load_rules,
        required=True,
        help="a TOML file of load rules",
    )
    parents_parser.add_argument(
        "--only", nargs="+", metavar="PARENT", help="default: all in the rules"
    )
    replay_parser = add_command("replay", _run_replay)
    replay_parser.add_argument(
        "--rules", type=_read_load_rules, required=True, help="the corrected load rules"
    )
    add_command("publish", _run_publish).add_argument(
        "schema", help="the name of the catalog schema"
    )
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    add_command("compact", _run_compact)
    add_command("leftovers", _list_orphaned_folders)
    return parser


def _read_load_rules(path: str) -> LoadRules:
    try:
        return LoadRules.from_toml(Path(path).read_text("utf-8"))
    except (OSError, LookupError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a folder of dumps. The target may also be a JDBC URL."""
    listing = list_folder(spark, options.dumps)
    if options.target.startswith("jdbc:"):
        result = load_database(
            listing, Database(options.target), options.rules, report_only=True
        )
    else:
        warehouse = Warehouse(spark, options.target)
        result = LOAD_MODES[options.mode](listing, warehouse, options.rules)
        if options.archive_to:
            print(
                f"archived {retire_loaded(warehouse, options.dumps, options.archive_to)} dump(s)"
            )
    return _report_result(result)


def _report_result(result: LoadResult) -> int:
    print(f"loaded {result.n_rows} rows in {result.seconds:.1f} s")
    if not result.n_failed:
        return 0
    print(f"{result.n_failed} unit(s) failed, among them:")
    result.report.filter(HAS_FAILED).select("path", "manifest", "status").show(
        truncate=False
    )
    return EXIT_UNITS_FAILED


def _run_parents(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create, recreate or purge parent tables and their version tables."""
    parent_names = options.only or options.rules.parents
    if unknown_names := set(parent_names) - set(options.rules.parents):
        raise LoadRefused(f"the rules have no parent called {min(unknown_names)!r}")
    parents = options.rules.only(*parent_names).parents
    for folder in Warehouse(spark, options.target).apply(options.action, parents):
        print(f"no longer in any table, and left for you to delete: {folder}")


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the parent tables as views in a Spark catalog schema and keep them up to date."""
    Warehouse(spark, options.target).publish_in(options.schema)


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reload quarantined data using corrected rules."""
    return _report_result(
        replay_quarantine(Warehouse(spark, options.target), options.rules)
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the parent and version tables."""
    Warehouse(spark, options.target).create_views()
    spark.sql(options.statement).show(options.rows, truncate=False)


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the folders created by appends in each version table."""
    compact(Warehouse(spark, options.target))


def _list_orphaned_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List folders from earlier runs that are no longer referenced by any table."""
    for folder in Warehouse(spark, options.target).leftovers():
        print(folder)
