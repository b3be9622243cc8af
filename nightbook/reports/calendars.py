"""Reports on trading calendar contents and the effects of a refresh."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.functions.periods import EPOCH, SATURDAY
from nightbook.functions.times import SECONDS_PER_DAY, seconds_of_day
from nightbook.operators import calendars
from nightbook.operators.calendar_index import CalendarIndex
from nightbook.operators.calendars import DAY_KEY
from nightbook.operators.trade_dates import trade_date_add


def preview_refresh(
    stored: DataFrame,
    sessions: DataFrame,
    windows: DataFrame,
    zero_date: date = EPOCH,
    end_of_week: int = SATURDAY,
) -> DataFrame:
    """Return the result of a dry-run refresh for the calendars that have a refresh window."""
    rebuilt = calendars.rebuild_days(stored, sessions, windows)
    return calendars.derive_calendar_columns(rebuilt, zero_date, end_of_week)


def shift_by_calendar_weeks(requests: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Shift dates using each ``refreshed`` calendar's week boundaries and join the result's stored offsets."""
    index = CalendarIndex(refreshed, own_weeks=True)
    calendar_id = F.col("calendar_id")
    unit, size, ref_date, adjust = map(
        F.col, ("shift_unit", "shift_size", "ref_date", "adjust")
    )
    shifted = trade_date_add(requests, index, unit, size, ref_date, calendar_id, adjust)
    offsets = refreshed.select(
        *DAY_KEY, "week_end", "day_offset", "week_offset", "month_offset"
    )
    join_keys = {"calendar_id": calendar_id, "as_of_date": F.col("result_date")}
    joined = index.attach(shifted, offsets, join_keys, "_day")
    return joined.select("request_id", "result_date", "_day.*")


def refresh_changes(stored: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the days a refresh would change, labelled ``added``, ``closed``, ``opened`` or ``hours``."""
    rebuilt = calendars.rebuild_days(stored, sessions, calendars.clamp_window(sessions))
    return _diff_calendars(stored, rebuilt).filter(F.isnotnull("change_kind"))


def refresh_summary(
    stored: DataFrame, refreshed: DataFrame, sessions: DataFrame, windows: DataFrame
) -> DataFrame:
    """Summarize each calendar's refresh window, loaded and skipped sessions, and added, closed and trade days."""
    is_in_window = calendars.in_window()
    session_counts = (
        sessions.join(windows, "calendar_id", "left")
        .groupBy("calendar_id", "window_start", "window_end")
        .agg(
            F.count_if(is_in_window).alias("sessions_loaded"),
            F.count_if(~is_in_window).alias("sessions_left"),
        )
    )
    day_counts = (
        _diff_calendars(stored, refreshed)
        .groupBy("calendar_id")
        .agg(
            F.count_if(F.col("change_kind") == "added").alias("days_inserted"),
            F.count_if(F.col("change_kind") == "closed").alias("days_closed"),
            F.count_if("trade_day").alias("trade_days"),
        )
    )
    return session_counts.join(day_counts, "calendar_id", "full").fillna(0)


def _diff_calendars(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    old = stored.select(calendars.DAY_COLUMNS).toDF(
        *DAY_KEY, "was_open", "old_open", "old_close"
    )
    new = refreshed.select(calendars.DAY_COLUMNS).toDF(
        *DAY_KEY, "trade_day", "new_open", "new_close"
    )
    was_open = F.col("was_open")
    is_open = F.col("trade_day")
    same_hours = F.equal_null("old_open", "new_open") & F.equal_null(
        "old_close", "new_close"
    )
    change_kind = (
        F.when(was_open.isNull(), "added")
        .when(was_open & ~is_open, "closed")
        .when(is_open & ~was_open, "opened")
        .when(is_open & ~same_hours, "hours")
    )
    hours_columns = "old_open", "old_close", "new_open", "new_close"
    joined = new.join(old, DAY_KEY, "left")
    return joined.select(
        *DAY_KEY, change_kind.alias("change_kind"), "trade_day", *hours_columns
    )


def month_summary(days: DataFrame) -> DataFrame:
    """Return day counts, first and last trade day, and total trading time per calendar and month.

    A session whose close time is before its open time ends on the next day. Trade days without valid
    open and close times are counted in ``untimed_days``.
    """
    is_open = F.col("trade_day")
    duration = seconds_of_day(F.col("market_close")) - seconds_of_day(
        F.col("market_open")
    )
    with_duration = days.withColumn(
        "seconds", F.when(is_open, F.pmod(duration, SECONDS_PER_DAY))
    )
    trade_date = F.when(is_open, F.col("as_of_date"))
    return with_duration.groupBy(
        "calendar_id", F.trunc("as_of_date", "month").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("stored_days"),
        F.count_if(is_open).cast("int").alias("trade_days"),
        F.min(trade_date).alias("first_trade_day"),
        F.max(trade_date).alias("last_trade_day"),
        F.zeroifnull(F.sum("seconds")).alias("trading_seconds"),
        F.count_if(is_open & F.isnull("seconds")).cast("int").alias("untimed_days"),
    )


def feed_calendar_coverage(feeds: DataFrame, days: DataFrame, today: date) -> DataFrame:
    """Report date gaps and remaining trade days for each calendar used by an active feed.

    On a day missing from its calendar, a feed is silently never due and its loads are assigned no dates.
    """
    as_of_date = F.col("as_of_date")
    active_feeds = feeds.filter(F.col("active") & F.isnotnull("calendar_id"))
    coverage = days.groupBy("calendar_id").agg(
        F.max(as_of_date).alias("last_day"),
        (F.datediff(F.max(as_of_date), F.min(as_of_date)) + 1 - F.count("*")).alias(
            "missing_days"
        ),
        F.count_if(~F.col("active")).alias("inactive_days"),
        F.count_if(F.col("trade_day") & (as_of_date > F.lit(today))).alias(
            "trade_days_left"
        ),
        F.bool_or(as_of_date == F.lit(today)).alias("covers_today"),
    )
    feed_counts = active_feeds.groupBy("calendar_id").agg(
        F.count("*").alias("feed_count")
    )
    return feed_counts.join(coverage, "calendar_id", "left").fillna(0).fillna(False)
