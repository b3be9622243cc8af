"""Refresh the trading calendars as downloaded sessions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightbook.operators import calendars, staging
from nightbook.operators.ordering import latest_per_key
from nightbook.operators.staging import SESSION_STAGING
from nightbook.run import Run
from nightbook.schemas import CALENDAR_DAYS, LATEST_SESSIONS, LOOKUPS
from nightbook.sources.warehouse import Warehouse
from nightbook.streaming.batches import Clock, start_batch_stream


def stream_calendar_refresh(
    warehouse: Warehouse,
    clock: Clock,
    sessions_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Refresh the calendars from a stream of staged session rows.

    A micro-batch may contain only part of a download, so a date missing from it is not necessarily a holiday.
    Each affected calendar is therefore rebuilt from all of its sessions received so far.
    """
    return start_batch_stream(
        warehouse,
        "sessions",
        sessions_df,
        lambda df: _refresh_calendar_batch(warehouse, clock(), df),
        trigger_interval,
    )


def _refresh_calendar_batch(
    warehouse: Warehouse, run: Run, batch_df: DataFrame
) -> None:
    retention = staging.retention_days(warehouse.read(LOOKUPS), SESSION_STAGING)
    candidates_df = batch_df.filter(
        staging.is_candidate(SESSION_STAGING, retention, run)
    )
    incoming_df = staging.typed_fields(candidates_df, SESSION_STAGING, keep=["row_id"])
    combined_df = warehouse.read(LATEST_SESSIONS).unionByName(incoming_df)
    sessions_df = warehouse.overwrite(
        LATEST_SESSIONS, latest_per_key(combined_df, calendars.DAY_KEY, "row_id")
    )
    affected_calendars_df = incoming_df.select("calendar_id").distinct()
    windows_df = calendars.clamp_window(sessions_df).join(
        affected_calendars_df, "calendar_id", "semi"
    )
    refreshed_df = calendars.refresh_calendar(
        warehouse.read(CALENDAR_DAYS), sessions_df, windows_df, run
    )
    warehouse.overwrite(CALENDAR_DAYS, refreshed_df)
