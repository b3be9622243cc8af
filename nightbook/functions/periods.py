"""Week, month, quarter and year offsets in the civil calendar.

Each offset is the number of periods from the one containing ``zero_date`` to the one containing ``day``.
``zero_date`` and ``end_of_week`` may be constants or columns.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightbook.functions.constants import translate
from nightbook.functions.text import fold

EPOCH = date(1970, 1, 1)
SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)

UNITS = ("Day", "Week", "Month", "Quarter", "Year")
DAY, WEEK, MONTH, QUARTER, YEAR = range(len(UNITS))


def parse_period_unit(name: Column) -> Column:
    """Map a unit name or initial, normalised with ``fold``, to ``DAY`` through ``YEAR``; null if unknown."""
    unit_codes = {
        alias: code
        for code, unit in enumerate(UNITS)
        for alias in (unit[0], unit.upper())
    }
    return translate(fold(name), unit_codes)


def validate_end_of_week(end_of_week: int) -> None:
    if not SUNDAY <= end_of_week <= SATURDAY:
        raise ValueError(
            f"end_of_week must be 1 (Sunday) to 7 (Saturday), not {end_of_week}"
        )


def weeks_since(
    day: Column, zero_date: Column | date = EPOCH, end_of_week: Column | int = SATURDAY
) -> Column:
    """Return the week offset, for weeks ending on ``end_of_week`` (1 = Sunday to 7 = Saturday)."""
    if not isinstance(end_of_week, Column):
        validate_end_of_week(end_of_week)
    zero_date_col = F.lit(zero_date)
    days_to_week_end = F.pmod(F.lit(end_of_week) - F.dayofweek(zero_date_col), F.lit(7))
    return F.ceil((F.datediff(day, zero_date_col) - days_to_week_end) / 7).cast("int")


def months_since(day: Column, zero_date: Column | date = EPOCH) -> Column:
    """Return the calendar month offset. For example, 1 February is one month after 31 January."""
    return years_since(day, zero_date) * 12 + F.month(day) - F.month(F.lit(zero_date))


def quarters_since(day: Column, zero_date: Column | date = EPOCH) -> Column:
    """Return the calendar quarter offset."""
    return (
        years_since(day, zero_date) * 4 + F.quarter(day) - F.quarter(F.lit(zero_date))
    )


def years_since(day: Column, zero_date: Column | date = EPOCH) -> Column:
    """Return the calendar year offset."""
    return F.year(day) - F.year(F.lit(zero_date))
