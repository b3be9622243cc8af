"""Trade-date arithmetic on DataFrames.

``calendar`` is the calendar days table, or a ``CalendarIndex`` built from it for reuse across calls. The
other arguments may each be a ``Column`` or a literal; a plain string is treated as a literal. Unless stated
otherwise, each input row produces one output row, and invalid or out-of-range arguments yield null.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions import periods
from nightbook.operators.calendar_index import CalendarIndex
from nightbook.schemas import HOME_CALENDAR

ROLL_BACK, NO_ROLL, ROLL_FORWARD = -1, 0, 1

Calendar = DataFrame | CalendarIndex


@dataclass(frozen=True)
class Shift:
    """A date shift of ``size`` units, applied after rolling the start date according to ``adjust``."""

    unit: Column | str
    size: Column | int
    adjust: Column | int | None = ROLL_BACK


def trade_date_add(
    df: DataFrame,
    calendar: Calendar,
    unit: Column | str,
    size: Column | int,
    day: Column | date,
    calendar_id: Column | int,
    adjust: Column | int | None = ROLL_BACK,
    output: str = "result_date",
) -> DataFrame:
    """Shift ``day`` by a number of trade days, or to the last trade day of another period.

    ``unit`` is Day, Week, Month, Quarter or Year, or its first letter. A size of 0 with Month returns
    the last trade day of the same month. Weeks run from Sunday to Saturday, unless ``calendar`` is an
    index with ``own_weeks``.

    A non-trading day is first rolled to the nearest active trade day: back if ``adjust`` is -1 and
    forward if it is 1. With 0 or null it is not rolled and must have an active calendar row. With 0,
    one day back from a Saturday is Friday; with -1 or null it is Thursday.

    The result is always an active trade day, or null.
    """
    return shift_dates(
        df, calendar, day, calendar_id, {output: Shift(unit, size, adjust)}
    )


def shift_trade_days(
    df: DataFrame,
    calendar: Calendar,
    size: Column | int,
    day: Column | date,
    calendar_id: Column | int,
    adjust: Column | int | None = ROLL_BACK,
    output: str = "result_date",
) -> DataFrame:
    """Shift ``day`` by ``size`` trade days."""
    return trade_date_add(df, calendar, "Day", size, day, calendar_id, adjust, output)


def shift_to_period_end(
    df: DataFrame,
    calendar: Calendar,
    unit: Column | str,
    day: Column | date,
    calendar_id: Column | int,
    size: Column | int = 0,
    adjust: Column | int | None = ROLL_BACK,
    output: str = "result_date",
) -> DataFrame:
    """Add the last trade day of the period containing ``day``, offset by ``size`` periods."""
    return trade_date_add(df, calendar, unit, size, day, calendar_id, adjust, output)


def with_month_end(
    df: DataFrame,
    calendar: Calendar,
    trade_day: Column,
    calendar_id: Column | int,
    output: str,
) -> DataFrame:
    """Add the last trade day in the month of ``trade_day``, which must be active because the roll lookup is skipped."""
    index = CalendarIndex.of(calendar)
    month = periods.months_since(trade_day)
    join_keys = {
        "calendar_id": calendar_id,
        "unit": F.lit(periods.MONTH),
        "period": month,
    }
    joined = index.attach(df, index.targets, join_keys, "_end")
    return joined.withColumn(output, F.col("_end.as_of_date")).drop("_end")


def shift_dates(
    df: DataFrame,
    calendar: Calendar,
    day: Column | date,
    calendar_id: Column | int,
    shifts: Mapping[str, Shift],
) -> DataFrame:
    """Add one column per named shift of the same ``day``, which is looked up only once."""
    index = CalendarIndex.of(calendar)
    joined = index.locate(df, day, calendar_id, "_start")
    target_aliases = {output: f"_landing{i}" for i, output in enumerate(shifts)}
    join_keys = {
        "calendar_id": calendar_id,
        "unit": F.col("_unit"),
        "period": _target_period(),
    }
    for output, shift in shifts.items():
        with_basis = joined.withColumns(
            _shift_basis_columns(F.lit(day).try_cast("date"), shift)
        )
        joined = index.attach(
            with_basis, index.targets, join_keys, target_aliases[output]
        )
    shifted_dates = {
        output: F.col(f"{alias}.as_of_date") for output, alias in target_aliases.items()
    }
    return joined.withColumns(shifted_dates).select(
        *dict.fromkeys([*df.columns, *shifts])
    )


def _shift_basis_columns(day: Column, shift: Shift) -> dict[str, Column]:
    """Return columns for the shift's unit and size, and for the date and day number it starts from."""
    start = F.col("_start")
    size = F.lit(shift.size).try_cast("bigint")
    adjust = F.lit(shift.adjust)
    rolls_back = (adjust == ROLL_BACK) & F.isnotnull("_start.back_date")
    rolls_forward = (adjust == ROLL_FORWARD) & F.isnotnull("_start.forward_date")
    is_valid_unrolled = (
        F.zeroifnull(adjust).between(ROLL_BACK, ROLL_FORWARD) & start["active"]
    )

    def apply_roll(field: str, unrolled: Column) -> Column:
        return (
            F.when(rolls_back, start[f"back_{field}"])
            .when(rolls_forward, start[f"forward_{field}"])
            .when(is_valid_unrolled, unrolled)
        )

    # A non-trading day has the same number as the previous trade day, which must count as the first step back.
    from_non_trading_day = (size < 0) & adjust.eqNullSafe(NO_ROLL) & ~start["trade_day"]
    return {
        "_unit": periods.parse_period_unit(F.lit(shift.unit)),
        "_size": size,
        "_basis_date": apply_roll("date", day),
        "_basis_number": apply_roll(
            "number", start["number"] + from_non_trading_day.cast("int")
        ),
    }


def _target_period() -> Column:
    unit = F.col("_unit")
    basis_date = F.col("_basis_date")
    basis_period = (
        F.when(unit == periods.DAY, F.col("_basis_number"))
        .when(
            unit == periods.WEEK,
            periods.weeks_since(basis_date, end_of_week=F.col("_start.end_of_week")),
        )
        .when(unit == periods.MONTH, periods.months_since(basis_date))
        .when(unit == periods.QUARTER, periods.quarters_since(basis_date))
        .when(unit == periods.YEAR, periods.years_since(basis_date))
    )
    return F.try_add(basis_period, "_size")


def roll_dates(
    df: DataFrame, calendar: Calendar, day: Column | date, calendar_id: Column | int
) -> DataFrame:
    """Add ``rolled_back`` and ``rolled_forward``: the nearest active trade days, with no distance limit."""
    joined = CalendarIndex.of(calendar).locate(df, day, calendar_id, "_at")
    rolled_dates = {
        "rolled_back": F.col("_at.back_date"),
        "rolled_forward": F.col("_at.forward_date"),
    }
    return joined.withColumns(rolled_dates).drop("_at")


def roll_back(
    df: DataFrame,
    calendar: Calendar,
    day: Column | date,
    calendar_id: Column | int,
    output: str = "rolled_back",
) -> DataFrame:
    """Add the latest active trade day on or before ``day``."""
    joined = CalendarIndex.of(calendar).locate(df, day, calendar_id, "_at")
    return joined.withColumn(output, F.col("_at.back_date")).drop("_at")


def roll_forward(
    df: DataFrame,
    calendar: Calendar,
    day: Column | date,
    calendar_id: Column | int,
    output: str = "rolled_forward",
) -> DataFrame:
    """Add the earliest active trade day on or after ``day``."""
    joined = CalendarIndex.of(calendar).locate(df, day, calendar_id, "_at")
    return joined.withColumn(output, F.col("_at.forward_date")).drop("_at")


def trade_days_between(
    df: DataFrame,
    calendar: Calendar,
    start: Column | date,
    end: Column | date,
    calendar_id: Column | int,
    output: str,
    inside_only: bool = True,
) -> DataFrame:
    """Count the trade days from ``start`` (exclusive) to ``end`` (inclusive); negative if ``end`` is earlier.

    With ``inside_only``, a date outside the stored calendar range yields null. Otherwise such dates are
    treated as non-trading days.
    """
    index = CalendarIndex.of(calendar)
    joined = index.locate(
        index.locate(df, start, calendar_id, "_from"), end, calendar_id, "_to"
    )
    count = F.col("_to.number") - F.col("_from.number")
    if inside_only:
        count = F.when(F.col("_from.inside") & F.col("_to.inside"), count)
    return joined.withColumn(output, count).drop("_from", "_to")


def filter_trade_days(
    df: DataFrame, calendar: Calendar, calendar_id: Column | int = HOME_CALENDAR
) -> DataFrame:
    """Keep the rows whose ``as_of_date`` is a trade day and add its ``day_number``.

    Consecutive trade days have consecutive numbers.
    """
    index = CalendarIndex.of(calendar)
    join_keys = {"calendar_id": calendar_id, "as_of_date": F.col("as_of_date")}
    joined = index.attach(df, index.trade_days, join_keys, "_day", "inner")
    return joined.withColumn("day_number", F.col("_day.number")).drop("_day")


def with_trade_date(
    df: DataFrame,
    calendar: Calendar,
    day_number: Column,
    output: str,
    calendar_id: Column | int = HOME_CALENDAR,
) -> DataFrame:
    """Add the date of the trade day with the given ``day_number``, whether or not it is active."""
    index = CalendarIndex.of(calendar)
    join_keys = {"calendar_id": calendar_id, "number": day_number}
    joined = index.attach(df, index.trade_days, join_keys, "_day")
    return joined.withColumn(output, F.col("_day.as_of_date")).drop("_day")


def check_freshness(
    df: DataFrame,
    calendar: Calendar,
    today: Column | date,
    calendar_id: int = HOME_CALENDAR,
) -> DataFrame:
    """Add ``expected_date``, the previous close as of ``today``, and a ``warning`` flag.

    The flag is true where ``as_of_date`` differs from ``expected_date``, and false if either date is null.
    """
    with_expected_date = shift_trade_days(
        df, calendar, -1, today, calendar_id, NO_ROLL, "expected_date"
    )
    return with_expected_date.withColumn(
        "warning", F.expr("coalesce(as_of_date <> expected_date, false)")
    )


def previous_close(
    calendar_days: DataFrame, today: date, calendar_id: int = HOME_CALENDAR
) -> date | None:
    """Return the trade day before ``today``, without rolling, for callers that need only this single date."""
    day = F.col("as_of_date")
    is_candidate = (day == F.lit(today)) | ((day < F.lit(today)) & F.col("trade_day"))
    candidates = calendar_days.filter(
        (F.col("calendar_id") == calendar_id) & is_candidate
    )
    match candidates.select(day, "active").orderBy(day.desc()).take(2):
        case [(latest_date, True), (close_date, True)] if latest_date == today:
            return close_date
    return None
