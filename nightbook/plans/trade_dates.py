"""Plans that apply trade-date arithmetic and settings lookups to the large tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightbook.functions.periods import THURSDAY, WEDNESDAY
from nightbook.jobs.calendars import set_calendar_weeks
from nightbook.operators import calendars
from nightbook.operators.settings import lookup_value
from nightbook.operators.staging import SESSION_STAGING
from nightbook.operators.trade_dates import roll_dates
from nightbook.plans.sandbox import DEFAULT_RUN, read_loadable, create_sandbox
from nightbook.reports import trade_dates as reports
from nightbook.run import Run
from nightbook.schemas import (
    CALENDAR_DAYS,
    FEEDS,
    HOLDING_KEY,
    HOLDINGS,
    LOADS,
    LOOKUPS,
    SHIFT_REQUESTS,
)
from nightbook.session import materialize, create_scratch_folder
from nightbook.sources.tables import read_table, read_tables, stream_table, table_path
from nightbook.streaming import trade_dates as streams

# Last day of the week by calendar ID, for calendars that override the Saturday default.
ENDS_OF_WEEK = {1: WEDNESDAY, 6: THURSDAY}


def trade_date_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each requested date by trade days, or to a period end, using the request's calendar."""
    requests_df, calendar_df = read_tables(
        spark, data_dir, SHIFT_REQUESTS, CALENDAR_DAYS
    )
    return reports.apply_shift_requests(requests_df, calendar_df).select(
        "request_id", "result_date"
    )


def roll_to_trade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each requested date backward and forward to the nearest trade day."""
    requests_df, calendar_df = read_tables(
        spark, data_dir, SHIFT_REQUESTS, CALENDAR_DAYS
    )
    rolled_df = roll_dates(
        requests_df, calendar_df, F.col("ref_date"), F.col("calendar_id")
    )
    return rolled_df.select("request_id", "rolled_back", "rolled_forward")


def joint_settlement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next two days after each requested date when both its market and the home market are open."""
    return reports.joint_settlement_dates(
        *read_tables(spark, data_dir, SHIFT_REQUESTS, CALENDAR_DAYS)
    )


def shifts_moved_by_refresh(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the requests whose shifted date would change after loading the pending sessions."""
    requests_df, existing_df = read_tables(
        spark, data_dir, SHIFT_REQUESTS, CALENDAR_DAYS
    )
    sessions_df = read_loadable(spark, data_dir, SESSION_STAGING, run)
    refreshed_df = calendars.merge_sessions(
        existing_df, sessions_df, calendars.clamp_window(sessions_df), run
    )
    refreshed_df = materialize(
        refreshed_df.select(*calendars.DAY_KEY, "trade_day", "active")
    )
    return reports.find_changed_shifts(requests_df, existing_df, refreshed_df)


def stream_trade_date_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the shift requests as a stream and return the output table."""
    scratch_dir = create_scratch_folder(spark)
    requests_df = stream_table(spark, data_dir, SHIFT_REQUESTS)
    calendar_df = read_table(spark, data_dir, CALENDAR_DAYS)
    query = streams.stream_trade_date_add(
        requests_df, calendar_df, f"{scratch_dir}/answers", f"{scratch_dir}/checkpoint"
    )
    query.awaitTermination()
    results_df = spark.read.schema(streams.SHIFT_RESULTS.schema).parquet(
        f"{scratch_dir}/answers"
    )
    return results_df.select("request_id", "calendar_id", "ref_date", "result_date")


def tag_period_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each position with the last trade day of its purchase week, month, quarter and year."""
    return reports.purchase_period_ends(
        *read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS)
    )


def settle_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's settlement date from the lag configured for its asset class."""
    return reports.purchase_settlements(
        *read_tables(spark, data_dir, HOLDINGS, LOOKUPS, CALENDAR_DAYS)
    )


def trade_days_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's holding period in trade days."""
    return reports.trade_days_held(
        *read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS)
    )


def order_settlement_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order value by market and settlement month, assuming T+2 settlement."""
    sales_dfs = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("orders", "customer", "nation")
    )
    return reports.settlement_by_month_end(
        *sales_dfs, read_table(spark, data_dir, CALENDAR_DAYS)
    )


def trade_dates_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's reporting dates by calling the date-shift function from Spark SQL."""
    input_dfs = read_tables(spark, data_dir, LOADS, FEEDS, CALENDAR_DAYS, LOOKUPS)
    return reports.load_reporting_dates(*input_dfs)


def weekly_feed_report_from_sql(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    ends_of_week: Mapping[int, int] = ENDS_OF_WEEK,
) -> DataFrame:
    """Aggregate each feed's loads by trading week in Spark SQL, using each calendar's stored week definition."""
    warehouse = create_sandbox(spark, data_dir, CALENDAR_DAYS)
    set_calendar_weeks(warehouse, run, ends_of_week)
    loads_df, feeds_df = read_tables(spark, data_dir, LOADS, FEEDS)
    return reports.weekly_feed_report(loads_df, feeds_df, warehouse.read(CALENDAR_DAYS))


def lookup_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the report group and settlement lag configured for each position's asset class."""
    holdings_df, lookups_df = read_tables(spark, data_dir, HOLDINGS, LOOKUPS)
    asset_class = F.col("asset_class")
    return (
        holdings_df.select(*HOLDING_KEY, asset_class)
        .transform(lookup_value, lookups_df, "ReportGroup", asset_class, "report_group")
        .transform(
            lookup_value,
            lookups_df,
            reports.SETTLEMENT_PROCESS,
            asset_class,
            "settlement_text",
        )
        .drop("asset_class")
    )
