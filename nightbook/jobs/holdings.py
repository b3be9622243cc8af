"""Load staged holdings. Only the partitions for the loaded dates are read or written."""

import logging
from collections.abc import Collection
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.jobs.staging import StagingArea
from nightbook.operators.columns import with_audit_columns
from nightbook.operators.merge import upsert
from nightbook.operators.staging import HOLDING_STAGING
from nightbook.operators.tally import WriteMetrics
from nightbook.operators.trade_dates import previous_close
from nightbook.run import Run
from nightbook.schemas import CALENDAR_DAYS, HOLDING_KEY, HOLDINGS
from nightbook.sources.warehouse import Warehouse, get_partition_dates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DateLoadResult:
    """What replacing one date did. ``warning`` says that it is not the previous close."""

    as_of_date: date
    rows_deleted: int
    rows_inserted: int
    warning: bool


def load_holdings(
    warehouse: Warehouse,
    run: Run,
    dates: Collection[date] | None = None,
    allow_empty: bool = False,
) -> list[DateLoadResult]:
    """Overwrite the holdings for ``dates`` (default: the latest pending date) with the staged rows.

    Staged rows for other dates stay pending. A requested date with no staged rows is skipped and keeps
    its holdings, unless ``allow_empty`` is set. If a load is interrupted between its two table writes,
    restarting with the same ``run.now`` completes the same dates instead of moving on to an older one.
    """

    def load() -> list[tuple]:
        staging_area = StagingArea(warehouse, HOLDING_STAGING, run)
        pending_dates = staging_area.pending_dates()
        requested_dates = set(pending_dates[-1:] if dates is None else dates)
        skipped_dates = (
            set() if allow_empty else requested_dates.difference(pending_dates)
        )
        for day in sorted(skipped_dates):
            log.warning(
                "holdings: no staged row can be loaded for %s; the date stays as it is",
                day,
            )
        results = _load_dates(
            warehouse, run, staging_area, sorted(requested_dates - skipped_dates)
        )
        return [(day.isoformat(), *stats) for day, *stats in map(astuple, results)]

    resume_key = f"load holdings of {dates and sorted(map(str, dates))} at {run.now}"
    return [
        DateLoadResult(date.fromisoformat(day), *stats)
        for day, *stats in warehouse.resumable(resume_key, load)
    ]


def backfill_holdings(
    warehouse: Warehouse, run: Run, dates_per_commit: int = 31
) -> list[DateLoadResult]:
    """Load every pending date, oldest first.

    Dates are loaded in batches of ``dates_per_commit``, each in one pass over the staged rows. An
    interrupted backfill keeps its committed batches, and a rerun loads the rest.
    """
    staging_area = StagingArea(warehouse, HOLDING_STAGING, run)
    pending_dates = staging_area.pending_dates()
    results = []
    for start in range(0, max(len(pending_dates), 1), dates_per_commit):
        with warehouse.transaction():
            results += _load_dates(
                warehouse,
                run,
                staging_area,
                pending_dates[start : start + dates_per_commit],
            )
    return results


def upsert_holdings(warehouse: Warehouse, run: Run) -> list[date]:
    """Upsert all pending staged holdings as corrections and return the affected dates.

    Unlike a load, this keeps existing positions that have no matching staged row.
    """
    with warehouse.transaction():
        corrections_df = StagingArea(warehouse, HOLDING_STAGING, run).take()
        dates = get_partition_dates(HOLDINGS, corrections_df)
        existing_df = warehouse.read(HOLDINGS, dates)
        merged_df = upsert(
            existing_df, corrections_df, HOLDING_KEY, run, folded=["account_number"]
        )
        warehouse.replace_days(HOLDINGS, dates, merged_df)
    log.info("holdings: corrected %d dates", len(dates))
    return dates


def replace_holdings(
    warehouse: Warehouse, run: Run, dates: Collection[date], positions_df: DataFrame
) -> list[DateLoadResult]:
    """Overwrite the holdings partitions for ``dates`` with the typed rows in ``positions_df``.

    A date other than the home calendar's previous close is loaded with a warning.
    """
    if not dates:
        return []
    expected_date = previous_close(warehouse.read(CALENDAR_DAYS), run.today)
    deleted_counts = dict(
        warehouse.read(HOLDINGS, dates).groupBy("as_of_date").count().collect()
    )
    inserted_counts = WriteMetrics(
        **{str(day): F.count_if(F.col("as_of_date") == day) for day in dates}
    )
    warehouse.replace_days(
        HOLDINGS, dates, with_audit_columns(positions_df, run), inserted_counts
    )
    results = [
        DateLoadResult(
            day,
            deleted_counts.get(day, 0),
            inserted_counts[str(day)],
            expected_date not in (None, day),
        )
        for day in dates
    ]
    for result in results:
        log.info("holdings: %s", result)
        if result.warning:
            log.warning(
                "holdings: %s is not the previous close, %s",
                result.as_of_date,
                expected_date,
            )
    return results


def _load_dates(
    warehouse: Warehouse, run: Run, staging_area: StagingArea, dates: list[date]
) -> list[DateLoadResult]:
    positions_df = staging_area.take(
        HOLDING_STAGING.typed_key("as_of_date").isin(dates)
    )
    return replace_holdings(warehouse, run, dates, positions_df)
