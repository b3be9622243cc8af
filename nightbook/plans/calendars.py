"""Plans for building and inspecting the trading calendars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightbook.functions.periods import EPOCH, SATURDAY, THURSDAY, WEDNESDAY
from nightbook.jobs import calendars as jobs
from nightbook.operators import calendars
from nightbook.operators.calendars import DAY_COLUMNS, DAY_KEY, DERIVED_COLUMNS
from nightbook.operators.staging import SESSION_STAGING, candidate_rows, loadable_rows
from nightbook.plans.sandbox import (
    DEFAULT_RUN,
    read_loadable,
    read_staging,
    create_sandbox,
)
from nightbook.reports import calendars as reports
from nightbook.run import Run
from nightbook.schemas import (
    CALENDAR_DAYS,
    FEEDS,
    LOOKUPS,
    SHIFT_REQUESTS,
    STG_SESSIONS,
)
from nightbook.sources.tables import read_table, read_tables, stream_table
from nightbook.streaming import calendars as streams

# (calendar_id, zero_date, end_of_week) for each calendar that is refreshed individually.
CONVENTIONS = (
    (6, date(2020, 1, 1), THURSDAY),
    (1, date(2000, 1, 3), WEDNESDAY),
    (9, EPOCH, SATURDAY),
)


def list_calendar_downloads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List the active calendars with the date range to re-download for each."""
    return calendars.build_refresh_windows(
        read_table(spark, data_dir, LOOKUPS), run.today
    )


def derive_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the next business day, period-end flags and offsets for every stored day."""
    calendar_days = read_table(spark, data_dir, CALENDAR_DAYS).select(
        *DAY_KEY, "trade_day"
    )
    return calendars.derive_calendar_columns(calendar_days)


def calendar_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade days and trading time by calendar and month."""
    return reports.month_summary(read_table(spark, data_dir, CALENDAR_DAYS))


def feed_calendar_coverage(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report the missing days and remaining trade days of every calendar that active feeds depend on."""
    return reports.feed_calendar_coverage(
        *read_tables(spark, data_dir, FEEDS, CALENDAR_DAYS), run.today
    )


def refresh_calendars(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load all pending sessions and return the resulting calendar table."""
    warehouse = create_sandbox(spark, data_dir, STG_SESSIONS, CALENDAR_DAYS, LOOKUPS)
    jobs.refresh_calendars(warehouse, run)
    audit_columns = "inserted_at", "modified_at", "active"
    return warehouse.read(CALENDAR_DAYS).select(
        *DAY_COLUMNS, *DERIVED_COLUMNS, *audit_columns
    )


def refresh_listed_calendars(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the scheduled refresh and return a summary for each listed calendar."""
    warehouse = create_sandbox(spark, data_dir, STG_SESSIONS, CALENDAR_DAYS, LOOKUPS)
    return jobs.refresh_listed_calendars(warehouse, run)


def stream_calendar_refresh(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Process the staged sessions as a stream and return the resulting calendars."""
    warehouse = create_sandbox(spark, data_dir, CALENDAR_DAYS, LOOKUPS)
    sessions = stream_table(spark, data_dir, STG_SESSIONS)
    streams.stream_calendar_refresh(warehouse, lambda: run, sessions).awaitTermination()
    calendar_days = warehouse.read(CALENDAR_DAYS)
    if not set(DERIVED_COLUMNS).issubset(calendar_days.columns):
        calendar_days = calendars.derive_calendar_columns(calendar_days)
    return calendar_days.select(*DAY_COLUMNS, *DERIVED_COLUMNS)


def preview_calendar_refresh(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    start: date = date(2024, 2, 1),
    end: date = date(2024, 6, 30),
    zero_date: date = date(2020, 1, 1),
    end_of_week: int = WEDNESDAY,
) -> DataFrame:
    """Return the calendars that a refresh with these parameters would produce, without writing anything."""
    stored_days = read_table(spark, data_dir, CALENDAR_DAYS)
    staged_rows, retention = read_staging(spark, data_dir, SESSION_STAGING)
    windows = calendars.clamp_window(
        candidate_rows(staged_rows, SESSION_STAGING, retention, run), start, end
    )
    sessions = loadable_rows(staged_rows, SESSION_STAGING, retention, run)
    return reports.preview_refresh(
        stored_days, sessions, windows, zero_date, end_of_week
    )


def keep_calendar_conventions(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    conventions: Sequence[tuple[int, date, int]] = CONVENTIONS,
) -> DataFrame:
    """Refresh the given calendars with their own conventions, then evaluate the shift requests."""
    warehouse = create_sandbox(spark, data_dir, STG_SESSIONS, CALENDAR_DAYS, LOOKUPS)
    for calendar_id, zero_date, end_of_week in conventions:
        jobs.refresh_calendars(
            warehouse, run, [calendar_id], zero_date=zero_date, end_of_week=end_of_week
        )
    return reports.shift_by_calendar_weeks(
        read_table(spark, data_dir, SHIFT_REQUESTS), warehouse.read(CALENDAR_DAYS)
    )


def calendar_refresh_changes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List the days that loading the pending sessions would add, close, open or update with new market hours."""
    sessions = read_loadable(spark, data_dir, SESSION_STAGING, run)
    return reports.refresh_changes(read_table(spark, data_dir, CALENDAR_DAYS), sessions)
