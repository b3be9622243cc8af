"""Refresh the trading calendars from downloaded sessions."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.constants import literal_dataframe
from nightbook.jobs.staging import StagingArea
from nightbook.operators import calendars
from nightbook.operators.staging import SESSION_STAGING, typed_fields
from nightbook.reports.calendars import refresh_summary
from nightbook.run import Run
from nightbook.schemas import BIGINT, CALENDAR_DAYS, DATE, LOOKUPS, build_schema
from nightbook.session import materialize
from nightbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_WINDOW_SCHEMA = build_schema(calendar_id=BIGINT, window_start=DATE, window_end=DATE)


@dataclass(frozen=True)
class CalendarRefreshResult:
    """Session counts per calendar, plus the lazily evaluated ``refresh_summary`` and rebuilt ``days``."""

    sessions_loaded: dict[int, int]
    summary: DataFrame
    days: DataFrame


def refresh_calendars(
    warehouse: Warehouse,
    run: Run,
    calendar_ids: Collection[int] | None = None,
    start: date | None = None,
    end: date | None = None,
    zero_date: date | None = None,
    end_of_week: int | None = None,
    preview: bool = False,
) -> CalendarRefreshResult:
    """Merge pending sessions into the stored calendars and recompute their derived columns.

    Sessions outside ``start`` to ``end``, or for calendars not in ``calendar_ids``, stay pending.
    Offsets are relative to ``zero_date``, and weeks end on ``end_of_week`` (1 = Sunday to 7 = Saturday).
    Both settings persist for each refreshed calendar until overridden; other calendars are unchanged.
    With ``preview``, the result is returned without writing any table.
    """
    calendar_filter = (
        F.lit(True)
        if calendar_ids is None
        else F.col("calendar_id").isin(list(calendar_ids))
    )

    def in_range(day: Column) -> Column:
        return F.coalesce(day >= start, F.lit(True)) & F.coalesce(
            day <= end, F.lit(True)
        )

    with warehouse.transaction():
        staging_area = StagingArea(warehouse, SESSION_STAGING, run)
        if preview:
            sessions = materialize(staging_area.loadable().filter(calendar_filter))
        else:
            deduplicated = staging_area.settle(
                calendar_filter & in_range(SESSION_STAGING.typed_date()),
                among=calendar_filter,
            )
            sessions = typed_fields(
                deduplicated.filter(calendar_filter), SESSION_STAGING
            )
        # Collect the windows (one row per calendar) as literals to avoid recomputing them on each use.
        in_range_count = F.count_if(in_range(F.col("as_of_date")))
        window_rows = sorted(
            calendars.clamp_window(sessions, start, end, taken=in_range_count).collect()
        )
        windows = literal_dataframe(
            warehouse.spark, [row.asDict() for row in window_rows], _WINDOW_SCHEMA
        )
        existing = warehouse.read(CALENDAR_DAYS)
        if warehouse.database:
            # Materialize first: the summary compares against these rows after the catalog table is overwritten.
            existing = materialize(existing)
        refreshed = calendars.refresh_calendar(
            existing, sessions, windows, run, zero_date, end_of_week
        )
        if not preview:
            refreshed = warehouse.overwrite(CALENDAR_DAYS, refreshed)
    sessions_loaded = {row.calendar_id: row.taken for row in window_rows if row.taken}
    log.info(
        "calendars: sessions %s per calendar: %s",
        "to load" if preview else "loaded",
        sessions_loaded,
    )
    summary = refresh_summary(existing, refreshed, sessions, windows)
    return CalendarRefreshResult(
        sessions_loaded, summary, refreshed.join(windows, "calendar_id", "semi")
    )


def refresh_listed_calendars(
    warehouse: Warehouse, run: Run, days_back: int = 30, days_forward: int = 730
) -> DataFrame:
    """Run the scheduled refresh, limited to active listed calendars and their download range.

    Returns the ``refresh_summary`` with one row per listed calendar.
    """
    download_windows = calendars.build_refresh_windows(
        warehouse.read(LOOKUPS), run.today, days_back, days_forward
    )
    listed_calendars = download_windows.select("calendar_id").distinct()
    start, end = calendars.get_download_range(run.today, days_back, days_forward)
    calendar_ids = [calendar_id for (calendar_id,) in listed_calendars.collect()]
    summary = refresh_calendars(warehouse, run, calendar_ids, start, end).summary
    return listed_calendars.join(summary, "calendar_id", "left").fillna(0)


def set_calendar_weeks(
    warehouse: Warehouse, run: Run, end_of_week_by_calendar: Mapping[int, int]
) -> None:
    """Set the last day of the week (1 = Sunday to 7 = Saturday) per calendar, without loading sessions."""
    with warehouse.transaction():
        days = calendars.with_end_of_week(
            warehouse.read(CALENDAR_DAYS), end_of_week_by_calendar, run
        )
        warehouse.overwrite(CALENDAR_DAYS, days)
