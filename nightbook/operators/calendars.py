"""Build trading calendars, with one row per calendar and date, from lists of trading sessions.

All calendars are built in a single query plan. Every window function is partitioned by ``calendar_id``,
so a partition holds one row per day regardless of how many sessions were downloaded.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightbook.functions import periods
from nightbook.functions.constants import translate
from nightbook.functions.parsing import to_integer
from nightbook.functions.periods import EPOCH, SATURDAY
from nightbook.functions.text import fold
from nightbook.functions.times import timestamp_ntz_literal
from nightbook.operators.columns import update_where
from nightbook.operators.merge import upsert
from nightbook.operators.sizing import repartition_if_small
from nightbook.run import Run

CALENDAR_CODE_PROCESS = "CalendarCode"

DAY_KEY = ["calendar_id", "as_of_date"]
SESSION_COLUMNS = [*DAY_KEY, "market_open", "market_close"]
DAY_COLUMNS = [*DAY_KEY, "trade_day", "market_open", "market_close"]
PERIOD_END_COLUMNS = ["week_end", "month_end", "quarter_end", "year_end"]
OFFSET_COLUMNS = [
    "day_offset",
    "week_offset",
    "month_offset",
    "quarter_offset",
    "year_offset",
]
DERIVED_COLUMNS = ["next_bus_day", *PERIOD_END_COLUMNS, *OFFSET_COLUMNS]
# Columns that store a calendar's conventions, mapped to their default values.
DEFAULT_CONVENTIONS = {"zero_date": EPOCH, "end_of_week": SATURDAY}


def get_download_range(
    today: date, days_back: int = 30, days_forward: int = 730
) -> tuple[date, date]:
    """Return the start and end dates that a scheduled refresh re-downloads."""
    return today - timedelta(days=days_back), today + timedelta(days=days_forward)


def build_refresh_windows(
    lookups: DataFrame,
    today: date,
    days_back: int = 30,
    days_forward: int = 730,
    calendar_id: int | None = None,
    market_code: str | None = None,
) -> DataFrame:
    """Return the active calendars with their market code and the date range to download."""
    start, end = get_download_range(today, days_back, days_forward)
    codes_df = lookups.filter(
        F.col("active") & (fold("process_name") == CALENDAR_CODE_PROCESS.upper())
    )
    windows_df = codes_df.select(
        to_integer("lookup_name").alias("calendar_id"),
        F.col("lookup_value").alias("market_code"),
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
    ).filter(F.isnotnull("calendar_id"))
    if calendar_id is not None:
        windows_df = windows_df.filter(F.col("calendar_id") == calendar_id)
    if market_code is not None:
        windows_df = windows_df.filter(fold("market_code") == fold(F.lit(market_code)))
    return windows_df


def clamp_window(
    sessions_df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    **aggregations: Column
) -> DataFrame:
    """Clamp the requested date range to each calendar's first and last session.

    Returns ``window_start``, ``window_end`` and any extra ``aggregations`` over the sessions. Calendars
    with an empty refresh window are omitted.
    """
    return (
        sessions_df.groupBy("calendar_id")
        .agg(
            F.greatest(F.min("as_of_date"), F.lit(start)).alias("window_start"),
            F.least(F.max("as_of_date"), F.lit(end)).alias("window_end"),
            *(aggregation.alias(name) for name, aggregation in aggregations.items()),
        )
        .filter("window_start <= window_end")
    )


def in_window() -> Column:
    """Return whether ``as_of_date`` is within the joined refresh window; false if there is none."""
    return F.expr("coalesce(as_of_date BETWEEN window_start AND window_end, false)")


def build_date_spine(stored_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Build a contiguous date spine per refreshed calendar, covering its refresh window and stored days."""
    stored_ranges_df = stored_df.groupBy("calendar_id").agg(
        F.min("as_of_date").alias("first_day"), F.max("as_of_date").alias("last_day")
    )
    start = F.least("first_day", "window_start")
    end = F.greatest("last_day", "window_end")
    ranges_df = windows_df.join(stored_ranges_df, "calendar_id", "left")
    return repartition_if_small(
        explode_days(ranges_df, start, end, "as_of_date").select(DAY_KEY), *DAY_KEY
    )


def explode_days(df: DataFrame, start: Column, end: Column, output: str) -> DataFrame:
    """Explode each row into one row per date from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    exploded_df = df.withColumn(
        output, F.explode(F.sequence(F.unix_date(start), F.unix_date(end)))
    )
    return exploded_df.withColumn(output, F.date_from_unix_date(output))


def overlay_sessions(
    stored_df: DataFrame, sessions_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Return each refreshed calendar's sessions: incoming inside its refresh window, stored outside it."""
    incoming_df = sessions_df.select(*SESSION_COLUMNS, F.lit(True).alias("_new"))
    existing_df = stored_df.filter("trade_day").select(
        *SESSION_COLUMNS, F.lit(False).alias("_new")
    )
    combined_df = incoming_df.union(existing_df).join(windows_df, "calendar_id")
    return combined_df.filter(in_window() == F.col("_new")).select(SESSION_COLUMNS)


def flag_trade_days(spine_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Flag the days that have a session and add its open and close times, which are null on closed days."""
    joined_df = spine_df.join(
        sessions_df.withColumn("trade_day", F.lit(True)), DAY_KEY, "left"
    )
    return joined_df.withColumn("trade_day", F.isnotnull("trade_day")).select(
        DAY_COLUMNS
    )


def rebuild_days(
    stored_df: DataFrame, sessions_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Rebuild all days of the refreshed calendars, overlaying the incoming sessions on the stored days."""
    return flag_trade_days(
        build_date_spine(stored_df, windows_df),
        overlay_sessions(stored_df, sessions_df, windows_df),
    )


def merge_sessions(
    stored_df: DataFrame, sessions_df: DataFrame, windows_df: DataFrame, run: Run
) -> DataFrame:
    """Upsert the rebuilt calendars into the stored days. No stored day is deleted."""
    rebuilt_df = rebuild_days(stored_df, sessions_df, windows_df).withColumn(
        "inserted_at", timestamp_ntz_literal(run.now)
    )
    return upsert(stored_df, rebuilt_df, DAY_KEY, run, insert_only=["inserted_at"])


def refresh_calendar(
    stored_df: DataFrame,
    sessions_df: DataFrame,
    windows_df: DataFrame,
    run: Run,
    zero_date: date | None = None,
    end_of_week: int | None = None,
) -> DataFrame:
    """Refresh the calendars in ``windows_df`` and return the full calendar table.

    A single new holiday shifts every later day offset, so derived columns are fully recomputed for the
    refreshed calendars. If given, ``zero_date`` and ``end_of_week`` replace their stored conventions;
    otherwise each keeps its own. All other calendars keep their stored values, and missing values are
    filled using the default conventions.
    """
    if end_of_week is not None:
        periods.validate_end_of_week(end_of_week)
    merged_df = merge_sessions(stored_df, sessions_df, windows_df, run)
    joined_df = merged_df.join(
        windows_df.select("calendar_id", "window_start"), "calendar_id", "left"
    )
    is_refreshed = F.isnotnull("window_start")
    calendar_window = Window.partitionBy("calendar_id")
    conventions = {
        name: F.coalesce(
            F.when(is_refreshed, F.lit(override)),
            (
                F.max(name).over(calendar_window)
                if name in stored_df.columns
                else F.lit(None)
            ),
            F.lit(DEFAULT_CONVENTIONS[name]),
        )
        for name, override in {
            "zero_date": zero_date,
            "end_of_week": end_of_week,
        }.items()
    }
    stored_derived_columns = [
        name for name in DERIVED_COLUMNS if name in stored_df.columns
    ]
    joined_df = repartition_if_small(joined_df, "calendar_id").withColumns(conventions)
    joined_df = joined_df.withColumn(
        "_kept", F.when(~is_refreshed, F.struct(*stored_derived_columns))
    )
    derived_df = _add_derived_columns(
        joined_df, F.col("zero_date"), F.col("end_of_week")
    )
    preserved_values = {
        name: F.coalesce(F.col("_kept")[name], name) for name in stored_derived_columns
    }
    return derived_df.withColumns(preserved_values).drop("window_start", "_kept")


def with_end_of_week(
    days: DataFrame, end_of_week_by_calendar: Mapping[int, int], run: Run
) -> DataFrame:
    """Update ``end_of_week`` for the given calendars and recompute the derived columns."""
    for end_of_week in end_of_week_by_calendar.values():
        periods.validate_end_of_week(end_of_week)
    current_df = repartition_if_small(days, "calendar_id").withColumns(
        {name: stored_convention_or_default(days, name) for name in DEFAULT_CONVENTIONS}
    )
    override = translate(F.col("calendar_id"), end_of_week_by_calendar)
    updated_df = update_where(
        current_df,
        override != F.col("end_of_week"),
        {"end_of_week": override, **run.modified()},
    )
    return _add_derived_columns(updated_df, F.col("zero_date"), F.col("end_of_week"))


def stored_convention_or_default(days: DataFrame, name: str) -> Column:
    """Return the ``zero_date`` or ``end_of_week`` stored by a refresh, falling back to the default."""
    default = F.lit(DEFAULT_CONVENTIONS[name])
    return F.coalesce(name, default) if name in days.columns else default


def preceding_days_window() -> WindowSpec:
    """Return a window over a calendar's days up to and including the current row."""
    date_window = Window.partitionBy("calendar_id").orderBy("as_of_date")
    return date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def following_days_window(include_current: bool) -> WindowSpec:
    """Return a window over a calendar's later days, optionally including the current row.

    Uses descending order because Spark evaluates an unbounded-following frame in quadratic time.
    """
    date_window = Window.partitionBy("calendar_id").orderBy(F.desc("as_of_date"))
    return date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )


def next_business_day(days: DataFrame) -> DataFrame:
    """Add ``next_bus_day``: the next trade day, or the calendar's last day if there is none."""
    next_trade_date = F.min(_trade_date()).over(
        following_days_window(include_current=False)
    )
    last_day = F.max("as_of_date").over(following_days_window(include_current=True))
    return days.withColumn("next_bus_day", F.coalesce(next_trade_date, last_day))


def period_end_flags(days: DataFrame) -> DataFrame:
    """Flag the last trade day of each month, quarter and year. Requires ``next_bus_day``."""
    is_month_end = F.col("trade_day") & (
        F.col("next_bus_day") > F.last_day("as_of_date")
    )
    month = F.month("as_of_date")
    return days.withColumns(
        {
            "month_end": is_month_end,
            "quarter_end": is_month_end & (month % 3 == 0),
            "year_end": is_month_end & (month == 12),
        }
    )


def day_offset(days: DataFrame, zero_date: Column | date = EPOCH) -> DataFrame:
    """Add ``day_offset``: trade days since ``zero_date``. Closed days carry the previous value forward."""
    zero_date_count = F.count_if(
        F.col("trade_day") & (F.col("as_of_date") <= F.lit(zero_date))
    )
    full_window = preceding_days_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.count_if("trade_day").over(
        preceding_days_window()
    ) - zero_date_count.over(full_window)
    return days.withColumn("day_offset", offset.cast("int"))


def week_offset(
    days: DataFrame,
    zero_date: Column | date = EPOCH,
    end_of_week: Column | int = SATURDAY,
) -> DataFrame:
    """Add ``week_offset``, for weeks that end on ``end_of_week`` (1 = Sunday, 7 = Saturday)."""
    weeks = periods.weeks_since(F.col("as_of_date"), zero_date, end_of_week)
    return days.withColumn("week_offset", weeks)


def week_end_flag(days: DataFrame) -> DataFrame:
    """Add ``week_end``, which flags each week's last trade day (not the weekend). Requires ``week_offset``."""
    last_trade_date = F.max(_trade_date()).over(
        Window.partitionBy("calendar_id", "week_offset")
    )
    return days.withColumn("week_end", last_trade_date.eqNullSafe(F.col("as_of_date")))


def period_offsets(days: DataFrame, zero_date: Column | date = EPOCH) -> DataFrame:
    """Add ``month_offset``, ``quarter_offset`` and ``year_offset``."""
    day = F.col("as_of_date")
    return days.withColumns(
        {
            "month_offset": periods.months_since(day, zero_date),
            "quarter_offset": periods.quarters_since(day, zero_date),
            "year_offset": periods.years_since(day, zero_date),
        }
    )


def derive_calendar_columns(
    days: DataFrame, zero_date: date = EPOCH, end_of_week: int = SATURDAY
) -> DataFrame:
    """Add or replace all ``DERIVED_COLUMNS`` in a single shuffle. ``zero_date`` may be any date."""
    return _add_derived_columns(
        repartition_if_small(days, "calendar_id"), zero_date, end_of_week
    )


def _add_derived_columns(
    days: DataFrame, zero_date: Column | date, end_of_week: Column | int
) -> DataFrame:
    derived_df = (
        days.transform(next_business_day)
        .transform(period_end_flags)
        .transform(day_offset, zero_date)
        .transform(week_offset, zero_date, end_of_week)
        .transform(week_end_flag)
        .transform(period_offsets, zero_date)
    )
    base_columns = [name for name in days.columns if name not in DERIVED_COLUMNS]
    return derived_df.select(*base_columns, *DERIVED_COLUMNS)


def _trade_date() -> Column:
    return F.when(F.col("trade_day"), F.col("as_of_date"))
