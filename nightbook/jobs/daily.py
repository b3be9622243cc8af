"""Orchestrate the daily jobs from a single entry point."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from nightbook import schemas
from nightbook.jobs.accounts import load_accounts
from nightbook.jobs.calendars import refresh_calendars
from nightbook.jobs.holdings import load_holdings
from nightbook.jobs.ledger import apply_status_updates, queue_loads
from nightbook.run import Run
from nightbook.schemas import Table
from nightbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when a daily cycle job fails. Earlier jobs stay committed, and the original error is chained."""


@dataclass(frozen=True)
class StepResult:
    """The number of rows one job affected and the resulting row count of its target table."""

    step_no: int
    step_name: str
    rows_affected: int
    table_rows: int


def _refresh_calendars(warehouse: Warehouse, run: Run) -> int:
    return sum(refresh_calendars(warehouse, run).sessions_loaded.values())


def _load_holdings(warehouse: Warehouse, run: Run) -> int:
    return sum(load.rows_inserted for load in load_holdings(warehouse, run))


def _queue_due_loads(warehouse: Warehouse, run: Run) -> int:
    return queue_loads(warehouse, run).count


# (name, job, target table). Queueing runs last because it needs the refreshed calendars and updated ledger.
STEPS: list[tuple[str, Callable[[Warehouse, Run], int], Table]] = [
    ("refresh_calendars", _refresh_calendars, schemas.CALENDAR_DAYS),
    ("load_accounts", load_accounts, schemas.ACCOUNTS),
    ("load_holdings", _load_holdings, schemas.HOLDINGS),
    ("apply_status_updates", apply_status_updates, schemas.LOADS),
    ("queue_due_loads", _queue_due_loads, schemas.LOADS),
]

INPUTS = (
    schemas.LOOKUPS,
    schemas.STG_SESSIONS,
    schemas.CALENDAR_DAYS,
    schemas.STG_ACCOUNTS,
    schemas.ACCOUNTS,
    schemas.STG_HOLDINGS,
    schemas.HOLDINGS,
    schemas.STATUS_UPDATES,
    schemas.LOADS,
    schemas.FEEDS,
)


def run_daily_cycle(warehouse: Warehouse, run: Run) -> list[StepResult]:
    """Refresh the calendars, load accounts and holdings, update the ledger and queue due loads.

    All inputs are validated against their declared schemas before anything is written. Each job is
    committed atomically with its result, so a restart with the same ``run.now`` skips completed jobs.
    This matters because the holdings load is not idempotent: a rerun would load an older date.
    """
    for table in INPUTS:
        warehouse.schema(table)
    progress_key = f"daily cycle {run.now.isoformat()}"
    results = [StepResult(**result) for result in warehouse.note(progress_key, [])]
    for name, job, target in STEPS[len(results) :]:
        try:
            with warehouse.transaction():
                rows_affected = job(warehouse, run)
                results.append(
                    StepResult(
                        len(results) + 1,
                        name,
                        rows_affected,
                        warehouse.read(target).count(),
                    )
                )
                warehouse.set_note(progress_key, [asdict(result) for result in results])
        except Exception as error:
            raise StepFailedError(f"{name} failed: {error}") from error
        log.info("daily cycle: %s", results[-1])
    return results
