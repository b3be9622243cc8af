"""Individual load steps, run in isolation to help trace where rows are added or dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightbook.operators import calendars, flatten, merge, staging
from nightbook.operators.sizing import repartition_if_small
from nightbook.operators.staging import (
    ACCOUNT_STAGING,
    HOLDING_STAGING,
    SESSION_STAGING,
)
from nightbook.plans.sandbox import DEFAULT_RUN, read_loadable, read_staging
from nightbook.run import Run
from nightbook.schemas import (
    CALENDAR_DAYS,
    HOLDING_FIELDS,
    HOLDINGS,
    STAFF_COLUMNS,
    STG_ACCOUNTS,
    STG_HOLDINGS,
)
from nightbook.sources.tables import read_documents, read_table

_STATE_COLUMNS = ("row_id", "row_state", "modified_at", "modified_by")


def flatten_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the account files into string columns without writing to staging."""
    return flatten.flatten_accounts(
        _read_feed_documents(spark, data_dir, flatten.ACCOUNT_LAYOUT.kind)
    )


def flatten_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the holdings files into string columns without writing to staging."""
    return flatten.flatten_holdings(
        _read_feed_documents(spark, data_dir, flatten.HOLDING_LAYOUT.kind)
    )


def recover_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row states of staged holdings after quarantining stale in-progress rows."""
    return staging.recover_stale(read_table(spark, data_dir, STG_HOLDINGS)).select(
        *_STATE_COLUMNS
    )


def reject_inactive(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the row states of staged holdings after rejecting soft-deleted rows."""
    return staging.reject_inactive(
        read_table(spark, data_dir, STG_HOLDINGS), run
    ).select(*_STATE_COLUMNS)


def reject_bad_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the row states of staged holdings after rejecting rows with invalid keys."""
    staging_df = read_table(spark, data_dir, STG_HOLDINGS)
    return staging.reject_bad_keys(staging_df, HOLDING_STAGING, run).select(
        *_STATE_COLUMNS
    )


def mark_duplicates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the row states of staged holdings with valid keys after marking older duplicates."""
    valid_df = read_table(spark, data_dir, STG_HOLDINGS).filter(
        HOLDING_STAGING.has_valid_key()
    )
    return staging.mark_duplicates(valid_df, HOLDING_STAGING, run).select(
        *_STATE_COLUMNS
    )


def mark_complete(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the row states that staged accounts would have after a load."""
    staging_df, retention_days = read_staging(spark, data_dir, ACCOUNT_STAGING)
    return staging.mark_complete(
        staging.clean_staging(staging_df, ACCOUNT_STAGING, retention_days, run), run
    ).select(*_STATE_COLUMNS)


def coerce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the dates, IDs and amounts of all staged holdings. Unparseable values become null."""
    column_types = HOLDING_STAGING.parsed_fields
    staging_df = read_table(spark, data_dir, STG_HOLDINGS).select(
        "row_id", *column_types
    )
    return staging.coerce_columns(staging_df, column_types, fail_on_overflow=False)


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff columns of all staged accounts, replacing dash placeholders with null."""
    staging_df = read_table(spark, data_dir, STG_ACCOUNTS).select(
        "row_id", *STAFF_COLUMNS
    )
    return staging.null_sentinels(staging_df, STAFF_COLUMNS)


def latest_pending_date(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the as-of date that the next holdings load would process."""
    staging_df, retention_days = read_staging(spark, data_dir, HOLDING_STAGING)
    return staging.latest_pending_date(staging_df, HOLDING_STAGING, retention_days, run)


def replace_date(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    as_of_date: date = date(2024, 2, 5),
) -> DataFrame:
    """Return the holdings with the rows for ``as_of_date`` replaced from staging. Nothing is written."""
    existing_df = read_table(spark, data_dir, HOLDINGS).select(*HOLDING_FIELDS)
    return merge.replace_date(
        existing_df, read_loadable(spark, data_dir, HOLDING_STAGING, run), as_of_date
    )


def clamp_window(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the date range covered by each calendar's pending sessions."""
    return calendars.clamp_window(read_loadable(spark, data_dir, SESSION_STAGING, run))


def date_spine(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Build the date spine that a refresh would use for each calendar with pending sessions."""
    existing_df = read_table(spark, data_dir, CALENDAR_DAYS)
    return calendars.build_date_spine(existing_df, clamp_window(spark, data_dir, run))


def overlay_sessions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the trade days of calendars being refreshed, with pending sessions overriding stored ones."""
    existing_df = read_table(spark, data_dir, CALENDAR_DAYS)
    sessions_df = read_loadable(spark, data_dir, SESSION_STAGING, run)
    return calendars.overlay_sessions(
        existing_df, sessions_df, calendars.clamp_window(sessions_df)
    )


def flag_trade_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return every date of the calendars being refreshed, with its trade-day flag and market hours."""
    return calendars.flag_trade_days(
        date_spine(spark, data_dir, run), overlay_sessions(spark, data_dir, run)
    )


def _read_feed_documents(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return repartition_if_small(
        read_documents(spark, data_dir, kind).select("file_id", "file_text"), "file_id"
    )
