"""Lookup tables that express trade-day calculations as equi-joins."""

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from nightbook.functions import periods
from nightbook.operators import calendars
from nightbook.operators.joins import join_salted
from nightbook.operators.sizing import repartition_if_small

# About 55 calendars of a century each, or 200 MB as a hash table.
MAX_BROADCAST_DAYS = 2_000_000
NUM_SALT_BUCKETS = 32


class CalendarIndex:
    """Lookup tables built from stored calendar days, for joining to DataFrames of any size.

    The number of days the calendars span is computed once and cached. Up to ``max_broadcast_days``,
    the lookups are broadcast and the input DataFrame is never shuffled. Above that, a salted join is
    used because the keys are skewed: most rows reference the home calendar and the current date.

    A day's ``number`` is the running count of the calendar's trade days, active or not, up to and
    including that day. Weeks end on Saturday or, with ``own_weeks``, on the weekday that a refresh
    has stored for each calendar.
    """

    def __init__(
        self,
        days: DataFrame,
        max_broadcast_days: int = MAX_BROADCAST_DAYS,
        own_weeks: bool = False,
    ):
        end_of_week = (
            calendars.stored_convention_or_default(days, "end_of_week")
            if own_weeks
            else F.lit(periods.SATURDAY)
        )
        self.days = days.select(
            *calendars.DAY_KEY, "trade_day", "active", end_of_week.alias("end_of_week")
        )
        self._max_broadcast_days = max_broadcast_days
        self._extents: dict[int | None, Row] = {}

    @classmethod
    def of(cls, calendar: "DataFrame | CalendarIndex") -> "CalendarIndex":
        return calendar if isinstance(calendar, cls) else cls(calendar)

    def fits_broadcast(self, calendar_id: int | None = None) -> bool:
        """Return whether ``positions`` is within the broadcast limit, for one calendar or for all."""
        return self._extent(calendar_id).days <= self._max_broadcast_days

    @cached_property
    def spans(self) -> DataFrame:
        """Exclusive bounds of each calendar's stored date range: ``day_before`` and ``day_after``."""
        return self.days.groupBy("calendar_id").agg(
            F.date_sub(F.min("as_of_date"), 1).alias("day_before"),
            F.date_add(F.max("as_of_date"), 1).alias("day_after"),
        )

    @cached_property
    def positions(self) -> DataFrame:
        """Gap-filled lookup with one row per calendar and date from ``day_before`` to ``day_after``.

        Out-of-range dates are clamped to those two boundary rows. The non-key columns are:

        * ``number``, ``trade_day`` and ``active``; both flags are false for a date with no stored row
        * ``inside``: whether the date is within the stored date range
        * ``back_date`` and ``back_number``: the latest active trade day on or before the date
        * ``forward_date`` and ``forward_number``: the earliest active trade day on or after the date
        * ``end_of_week``: the weekday on which the calendar's weeks end
        """
        stored_day = F.col("stored_day")
        day = F.col("as_of_date")
        date_window = Window.partitionBy("calendar_id").orderBy("stored_day")
        stored_df = repartition_if_small(self.days, "calendar_id").withColumnRenamed(
            "as_of_date", "stored_day"
        )
        adjacent_days_df = stored_df.withColumns(
            {
                "before": F.lag(stored_day).over(date_window),
                "after": F.lead(stored_day).over(date_window),
            }
        )
        fill_start = F.when(F.isnull("before"), stored_day - 1).otherwise(stored_day)
        fill_end = F.coalesce(F.date_sub("after", 1), stored_day + 1)
        is_stored = day == stored_day
        gap_filled_df = calendars.explode_days(
            adjacent_days_df, fill_start, fill_end, "as_of_date"
        ).select(
            *calendars.DAY_KEY,
            (is_stored & F.col("trade_day")).alias("trade_day"),
            (is_stored & F.col("active")).alias("active"),
            day.between(stored_day, F.coalesce("after", stored_day)).alias("inside"),
            "end_of_week",
        )
        preceding = calendars.preceding_days_window()
        following = calendars.following_days_window(include_current=True)
        is_active_trade_day = F.col("trade_day") & F.col("active")
        active_date = F.when(is_active_trade_day, day)
        active_number = F.when(is_active_trade_day, F.col("number"))
        return (
            gap_filled_df.withColumn("number", _trade_day_number())
            .withColumns(
                {
                    "back_date": F.max(active_date).over(preceding),
                    "back_number": F.max(active_number).over(preceding),
                }
            )
            .withColumns(
                {
                    "forward_date": F.min(active_date).over(following),
                    "forward_number": F.min(active_number).over(following),
                }
            )
        )

    @cached_property
    def targets(self) -> DataFrame:
        """Lookup for date shifts: the active trade day that ends each ``period`` of each ``unit``.

        The period is the trade day number for the ``DAY`` unit, and the offset from 1970 for other units.
        """
        day = F.col("as_of_date")
        date_window = Window.partitionBy("calendar_id").orderBy("as_of_date")
        full_window = date_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        stored_df = repartition_if_small(self.days, "calendar_id").withColumn(
            "last_stored", F.max(day).over(full_window)
        )
        trade_days_df = stored_df.filter("trade_day").withColumns(
            {"number": _trade_day_number(), "next_open": F.lead(day).over(date_window)}
        )
        week, next_open_week = (
            periods.weeks_since(date_col, end_of_week=F.col("end_of_week"))
            for date_col in (day, "next_open")
        )
        is_month_end = F.coalesce("next_open", "last_stored") > F.last_day(day)
        ended_periods = F.array(
            "number",
            F.when(~week.eqNullSafe(next_open_week), week),
            F.when(is_month_end, periods.months_since(day)),
            F.when(is_month_end & (F.month(day) % 3 == 0), periods.quarters_since(day)),
            F.when(is_month_end & (F.month(day) == 12), periods.years_since(day)),
        ).cast("array<bigint>")
        return (
            trade_days_df.filter("active")
            .select(
                *calendars.DAY_KEY, F.posexplode(ended_periods).alias("unit", "period")
            )
            .filter(F.isnotnull("period"))
        )

    @cached_property
    def trade_days(self) -> DataFrame:
        """All trade days, active or not, with their ``number``."""
        return self.days.filter("trade_day").select(
            *calendars.DAY_KEY, _trade_day_number().alias("number")
        )

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Mapping[str, Column | int | date],
        output: str,
        how: str = "left",
    ) -> DataFrame:
        """Join a lookup and add its non-key columns as the struct ``output``, null for unmatched rows.

        ``lookup_df`` must be one of this index's lookups, or no larger than them. ``keys`` maps each
        of its join key columns to a column of ``df`` or a constant.
        """
        lookup_types = dict(lookup_df.dtypes)
        key_aliases = {key: f"{output}_{key}" for key in keys}
        for key, value in keys.items():
            if not isinstance(value, Column):
                lookup_df = lookup_df.filter(F.col(key) == F.lit(value))
        entries_df = lookup_df.select(
            *(F.col(key).alias(alias) for key, alias in key_aliases.items()),
            F.struct(*(name for name in lookup_types if name not in keys)).alias(
                output
            ),
        )
        keyed_df = df.withColumns(
            {
                key_aliases[key]: F.lit(keys[key]).try_cast(lookup_types[key])
                for key in keys
            }
        )
        join_keys = list(key_aliases.values())
        calendar_id = keys["calendar_id"]
        if self.fits_broadcast(
            None if isinstance(calendar_id, Column) else calendar_id
        ):
            return keyed_df.join(F.broadcast(entries_df), join_keys, how).drop(
                *join_keys
            )
        return join_salted(keyed_df, entries_df, join_keys, how, NUM_SALT_BUCKETS).drop(
            *join_keys
        )

    def locate(
        self, df: DataFrame, day: Column | date, calendar_id: Column | int, output: str
    ) -> DataFrame:
        """Add the matching ``positions`` row as ``output``; null for a null date or an unknown calendar."""
        day = F.lit(day).try_cast("date")
        if isinstance(calendar_id, Column):
            df = self.attach(df, self.spans, {"calendar_id": calendar_id}, "_span")
            min_date = F.col("_span.day_before")
            max_date = F.col("_span.day_after")
        else:
            extent = self._extent(calendar_id)
            min_date, max_date = (
                F.date_from_unix_date(F.lit(bound))
                for bound in (extent.earliest, extent.latest)
            )
        clamped_date = F.when(
            day.isNotNull(), F.least(F.greatest(day, min_date), max_date)
        )
        keys = {"calendar_id": calendar_id, "as_of_date": clamped_date}
        return self.attach(df, self.positions, keys, output).drop("_span")

    def _extent(self, calendar_id: int | None) -> Row:
        """Return the row count and date range (in epoch days) of ``positions``, for one calendar or for all."""
        if calendar_id not in self._extents:
            spans_df = self.spans
            if calendar_id is not None:
                spans_df = spans_df.filter(F.col("calendar_id") == calendar_id)
            self._extents[calendar_id] = spans_df.agg(
                F.zeroifnull(F.sum(F.datediff("day_after", "day_before") + 1)).alias(
                    "days"
                ),
                F.unix_date(F.min("day_before")).alias("earliest"),
                F.unix_date(F.max("day_after")).alias("latest"),
            ).first()
        return self._extents[calendar_id]


def _trade_day_number() -> Column:
    return F.count_if("trade_day").over(calendars.preceding_days_window()).cast("int")
