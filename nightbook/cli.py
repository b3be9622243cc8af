"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import getpass
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import wraps
from typing import Any

from pyspark.sql import SparkSession

from nightbook.jobs import (
    accounts,
    calendars,
    daily,
    exports,
    feed_steps,
    holdings,
    imports,
    ledger,
    staging,
    upkeep,
)
from nightbook.operators.flatten import LAYOUTS, FeedLayout
from nightbook.run import Run
from nightbook.schemas import TABLES
from nightbook.session import build_session
from nightbook.sources.folders import Folder
from nightbook.sources.landing import Landing
from nightbook.sources.tables import table_path
from nightbook.sources.warehouse import Warehouse

_LAYOUTS = {layout.kind: layout for layout in LAYOUTS}

Assignments = Sequence[tuple[str, str]]


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text}")
    return name, value


def _resolve_layout(kind: str, field_paths: Assignments) -> FeedLayout:
    return _LAYOUTS[kind].with_paths(dict(field_paths))


def _landing(warehouse: Warehouse, folder: str, manifest: str) -> Landing:
    return (
        Landing(folder, warehouse.spark.read.parquet(manifest))
        if manifest
        else Landing(folder)
    )


def _import_file(
    warehouse: Warehouse, run: Run, kind: str, path: str, field: Assignments = ()
) -> None:
    """Stage a single JSON file as pending rows, regardless of its file name."""
    imports.import_file(warehouse, run, path, _resolve_layout(kind, field))


def _import_files(
    warehouse: Warehouse,
    run: Run,
    kind: str,
    folder: str,
    manifest: str = "",
    field: Assignments = (),
) -> None:
    """Stage new JSON files from a landing folder as pending rows."""
    imports.import_files(
        warehouse,
        run,
        _landing(warehouse, folder, manifest),
        _resolve_layout(kind, field),
    )


def _load_files(
    warehouse: Warehouse,
    run: Run,
    kind: str,
    folder: str,
    manifest: str = "",
    field: Assignments = (),
) -> None:
    """Stage new JSON files from a landing folder and load them into the target table."""
    exports.load_files(
        warehouse,
        run,
        _landing(warehouse, folder, manifest),
        _resolve_layout(kind, field),
    )


@wraps(calendars.refresh_calendars)
def _refresh_calendars(
    warehouse: Warehouse, run: Run, preview: bool = False, **options: Any
) -> None:
    result = calendars.refresh_calendars(warehouse, run, preview=preview, **options)
    if preview:
        result.summary.orderBy("calendar_id").show(result.summary.count())


def _set_end_of_week(
    warehouse: Warehouse, run: Run, calendar_id: int, end_of_week: int
) -> None:
    """Set a calendar's last day of the week, from 1 (Sunday) to 7 (Saturday)."""
    calendars.set_calendar_weeks(warehouse, run, {calendar_id: end_of_week})


def _set_default(
    warehouse: Warehouse, _: Run, name: str, column: str, expression: str
) -> None:
    """Set a column's SQL default for future inserts."""
    upkeep.set_defaults(warehouse, TABLES[name], {column: expression})


def _register_tables(warehouse: Warehouse, _: Run, names: Sequence[str]) -> None:
    """Copy tables from their sources into the database."""
    warehouse.name_tables(*(TABLES[name] for name in names))


def _compact(
    warehouse: Warehouse, _: Run, name: str, days: Sequence[date] | None = None
) -> None:
    """Compact a table, or selected date partitions, into fewer files."""
    upkeep.compact_table(warehouse, TABLES[name], days)


def _print_unused_folders(warehouse: Warehouse, _: Run) -> None:
    """List change folders that are no longer referenced by any table."""
    for folder in warehouse.unused_folders():
        print(folder)


_FLAG_ARG = {"action": "store_true"}
_INT_ARG = {"type": int}
_DATE_ARG = {"type": date.fromisoformat}
_PATH_MAPPING_ARG = {
    "action": "append",
    "type": _parse_assignment,
    "metavar": "NAME=PATH",
}
_FEED_OPTIONS = {"kind": {"choices": list(_LAYOUTS)}, "--field": _PATH_MAPPING_ARG}
_MANIFEST_ARG = {
    "help": "Parquet table of file_path, file_id and exported_at; by default the names tell"
}
_FILE_OPTIONS = _FEED_OPTIONS | {"folder": {}, "--manifest": _MANIFEST_ARG}

# Maps each command to its job and options. Options are passed as keyword arguments of the same name.
COMMANDS: dict[str, tuple[Callable[..., object], dict[str, dict[str, Any]]]] = {
    "daily-cycle": (daily.run_daily_cycle, {}),
    "import-file": (_import_file, _FEED_OPTIONS | {"path": {}}),
    "import-files": (_import_files, _FILE_OPTIONS),
    "load-files": (_load_files, _FILE_OPTIONS),
    "load-accounts": (
        accounts.load_accounts,
        {"--reactivate": _FLAG_ARG, "--allow-empty": _FLAG_ARG},
    ),
    "load-holdings": (
        holdings.load_holdings,
        {"--dates": _DATE_ARG | {"nargs": "+"}, "--allow-empty": _FLAG_ARG},
    ),
    "backfill-holdings": (holdings.backfill_holdings, {"--dates-per-commit": _INT_ARG}),
    "upsert-holdings": (holdings.upsert_holdings, {}),
    "purge-staging": (staging.purge_staging, {}),
    "refresh-calendars": (
        _refresh_calendars,
        {
            "--calendar-ids": _INT_ARG | {"nargs": "+"},
            "--start": _DATE_ARG,
            "--end": _DATE_ARG,
            "--zero-date": _DATE_ARG,
            "--end-of-week": _INT_ARG,
            "--preview": _FLAG_ARG,
        },
    ),
    "refresh-listed-calendars": (
        calendars.refresh_listed_calendars,
        {"--days-back": _INT_ARG, "--days-forward": _INT_ARG},
    ),
    "set-week": (_set_end_of_week, {"calendar_id": _INT_ARG, "end_of_week": _INT_ARG}),
    "queue-loads": (
        ledger.queue_loads,
        {
            "--as-of-date": _DATE_ARG,
            "--force": _FLAG_ARG,
            "--feed-id": _INT_ARG,
            "--feed-name": {},
        },
    ),
    "queue-missed-checks": (
        ledger.queue_missed_checks,
        {"--feed-id": _INT_ARG, "--feed-name": {}},
    ),
    "apply-status-updates": (ledger.apply_status_updates, {}),
    "import-downloaded-loads": (
        feed_steps.import_downloaded_loads,
        {"--wait-for-files": _FLAG_ARG},
    ),
    "complete-imported-loads": (feed_steps.complete_imported_loads, {}),
    "set-default": (
        _set_default,
        {"name": {"choices": list(TABLES)}, "column": {}, "expression": {}},
    ),
    "name-tables": (
        _register_tables,
        {"names": {"choices": list(TABLES), "nargs": "+"}},
    ),
    "compact": (
        _compact,
        {"name": {"choices": list(TABLES)}, "--days": _DATE_ARG | {"nargs": "+"}},
    ),
    "unused-folders": (_print_unused_folders, {}),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightbook", description="Run one job on a warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the written tables"
    )
    parser.add_argument(
        "--database",
        help="keep them as named tables in this database; needed only once",
    )
    parser.add_argument(
        "--data-dir", help="folder of <name>.parquet tables to start from"
    )
    parser.add_argument(
        "--table",
        **_PATH_MAPPING_ARG,
        default=[],
        help="one Parquet table to start from",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="time of the run; repeat it to restart",
    )
    parser.add_argument("--user", help="user for the audit columns")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for option, settings in options.items():
            subparser.add_argument(option, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line. Jobs log to the ``nightbook`` logger."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightbook").setLevel(logging.INFO)
    spark = spark or build_session()
    sources = _find_table_paths(spark, options.pop("data_dir")) | dict(
        options.pop("table")
    )
    warehouse = Warehouse(
        spark, options.pop("warehouse"), sources, options.pop("database")
    )
    run = Run(
        options.pop("now") or datetime.now(), options.pop("user") or getpass.getuser()
    )
    job = options.pop("job")
    job(warehouse, run, **options)


def _find_table_paths(spark: SparkSession, data_dir: str | None) -> dict[str, str]:
    paths = {name: table_path(data_dir, name) for name in TABLES} if data_dir else {}
    return {name: path for name, path in paths.items() if Folder(spark, path).exists()}
