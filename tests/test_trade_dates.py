import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from nightbook.operators import calendars, trade_dates
from nightbook.operators.calendar_index import CalendarIndex
from nightbook.operators.settings import lookup_value
from nightbook.operators.sql_functions import (
    register_lookup_value,
    register_trade_date_add,
)
from nightbook.reports.trade_dates import apply_shift_requests
from nightbook.schemas import CALENDAR_DAYS, LOOKUPS, SHIFT_REQUESTS
from nightbook.session import materialize
from tests.builders import (
    RUN,
    calendar_rows,
    day,
    date_range,
    make_df,
    lookup_row,
    make_table_df,
    values,
)

# Unit, size and start date, followed by the expected dates for adjust = -1, 0 and 1.
KNOWN_SHIFTS = [
    ("D", 0, "2022-01-01", "2021-12-31", "2021-12-31", "2022-01-03"),
    ("D", 0, "2022-04-30", "2022-04-29", "2022-04-29", "2022-05-02"),
    ("D", 0, "2022-11-19", "2022-11-18", "2022-11-18", "2022-11-21"),
    ("D", 0, "2022-11-22", "2022-11-22", "2022-11-22", "2022-11-22"),
    ("D", 0, "2022-11-24", "2022-11-23", "2022-11-23", "2022-11-25"),
    ("D", 1, "2022-11-21", "2022-11-22", "2022-11-22", "2022-11-22"),
    ("D", 10, "2022-11-19", "2022-12-05", "2022-12-05", "2022-12-06"),
    ("D", -10, "2022-11-19", "2022-11-04", "2022-11-07", "2022-11-07"),
    ("W", 0, "2022-04-15", "2022-04-14", "2022-04-14", "2022-04-22"),
    ("W", 1, "2022-04-30", "2022-05-06", "2022-05-06", "2022-05-13"),
    ("W", 1, "2022-11-21", "2022-12-02", "2022-12-02", "2022-12-02"),
    ("W", 5, "2022-11-19", "2022-12-23", "2022-12-23", "2022-12-30"),
    ("W", -1, "2022-05-01", "2022-04-22", "2022-04-29", "2022-04-29"),
    ("W", -5, "2022-11-19", "2022-10-14", "2022-10-14", "2022-10-21"),
    ("M", 1, "2022-04-30", "2022-05-31", "2022-05-31", "2022-06-30"),
    ("M", 1, "2022-05-01", "2022-05-31", "2022-06-30", "2022-06-30"),
    ("M", 1, "2022-11-21", "2022-12-30", "2022-12-30", "2022-12-30"),
    ("M", 10, "2022-11-21", "2023-09-29", "2023-09-29", "2023-09-29"),
    ("M", -10, "2022-11-21", "2022-01-31", "2022-01-31", "2022-01-31"),
    ("Q", 1, "2022-01-01", "2022-03-31", "2022-06-30", "2022-06-30"),
    ("Q", 1, "2022-11-21", "2023-03-31", "2023-03-31", "2023-03-31"),
    ("Q", 4, "2022-11-21", "2023-12-29", "2023-12-29", "2023-12-29"),
    ("Q", -4, "2022-11-21", "2021-12-31", "2021-12-31", "2021-12-31"),
    ("Y", 0, "2022-01-01", "2021-12-31", "2022-12-30", "2022-12-30"),
    ("Y", 1, "2022-11-21", "2023-12-29", "2023-12-29", "2023-12-29"),
    ("Y", 2, "2022-11-21", "2024-12-31", "2024-12-31", "2024-12-31"),
    ("Y", -2, "2022-11-21", "2020-12-31", "2020-12-31", "2020-12-31"),
]
MONDAY = day("2022-11-21")


@pytest.fixture(scope="module")
def market(spark):
    """Index five years of weekdays, excluding Good Friday and Thanksgiving 2022, via an initial refresh."""
    calendar_df = make_table_df(
        spark,
        CALENDAR_DAYS,
        calendar_rows("2020-01-02", "2025-01-31", ["2022-04-15", "2022-11-24"]),
    )
    sessions_df = calendar_df.filter("trade_day")
    refreshed_df = calendars.refresh_calendar(
        calendar_df.limit(0), sessions_df, calendars.clamp_window(sessions_df), RUN
    )
    return CalendarIndex(materialize(refreshed_df))


def make_shift_requests(spark, shift_args):
    return make_df(
        spark,
        SHIFT_REQUESTS.schema.toDDL(),
        [(n, *row) for n, row in enumerate(shift_args)],
    )


def assert_shifts(spark, index, cases):
    actual = values(
        apply_shift_requests(make_shift_requests(spark, cases), index),
        "request_id",
        "result_date",
    )
    assert dict(zip(cases, (result for _, result in actual), strict=True)) == cases


def test_known_shifts(spark, market):
    cases = {
        (unit, size, day(start), 1, adjust): day(result)
        for unit, size, start, *results in KNOWN_SHIFTS
        for adjust, result in zip((-1, 0, 1), results)
    }
    assert_shifts(spark, market, cases)


def test_unit_spellings(spark, market):
    expected = dict.fromkeys(["Day", "dAy", "Day ", "d"], day("2022-11-22"))
    expected |= {"Week": day("2022-12-02"), "Month": day("2022-12-30")}
    expected |= {"Quarter": day("2023-03-31"), "Year": day("2023-12-29")}
    expected |= dict.fromkeys(["Fortnight", "Days", " Day", "D ay", "", None])
    assert_shifts(
        spark,
        market,
        {(unit, 1, MONDAY, 1, 0): result for unit, result in expected.items()},
    )


def test_invalid_and_out_of_range_arguments_return_null(spark, market):
    cases = [("D", 1, MONDAY, 1, adjust) for adjust in (-2, 2)]
    cases += [
        ("D", 1, start, 1, 0) for start in (day("1900-01-01"), day("2100-01-01"), None)
    ]
    cases += [
        ("D", 1, MONDAY, calendar_id, 0) for calendar_id in (999_999, -999_999, 0, None)
    ]
    cases += [
        (unit, size, MONDAY, 1, 0)
        for unit in "DY"
        for size in (2**31 - 1, -(2**31), None)
    ]
    cases += [("D", 0, None, 1, adjust) for adjust in (-1, 1)]
    assert_shifts(spark, market, dict.fromkeys(cases))


def test_accepts_literal_arguments_and_rolls_back_by_default(spark, market):
    saturday = day("2022-11-19")
    result_df = (
        spark.range(1)
        .transform(trade_dates.trade_date_add, market, "Day", -1, saturday, 1)
        .transform(
            trade_dates.shift_to_period_end,
            market,
            "Month",
            saturday,
            1,
            output="month_end",
        )
        .transform(trade_dates.roll_back, market, day("2100-01-01"), 1)
        .transform(trade_dates.roll_forward, market, day("1900-01-01"), 1)
    )
    assert values(result_df) == [
        (0, day("2022-11-17"), day("2022-11-30"), day("2025-01-31"), day("2020-01-02"))
    ]


def test_shift_can_overwrite_input_column(spark, market):
    dates_df = make_df(spark, "as_of_date date, calendar_id int", [(MONDAY, 1)])
    shifted_df = trade_dates.shift_trade_days(
        dates_df,
        market,
        1,
        F.col("as_of_date"),
        F.col("calendar_id"),
        output="as_of_date",
    )
    assert values(shifted_df) == [(day("2022-11-22"), 1)]


def generate_irregular_calendars(rng):
    """Generate calendar rows with missing dates, inactive rows and closures of arbitrary length."""
    return [
        {
            "calendar_id": calendar_id,
            "as_of_date": as_of_date,
            "trade_day": rng.random() < trade_day_probability,
            "active": rng.random() < 0.85,
        }
        for calendar_id, trade_day_probability in enumerate([0.0, 0.7, 0.05])
        for as_of_date in date_range("2022-11-01", "2024-01-31")
        if rng.random() < 0.9
    ]


def brute_force_shift(rows_by_date, unit, size, start, adjust):
    """Compute the expected shift result with a linear scan of the calendar."""
    trade_days = sorted(dt for dt, row in rows_by_date.items() if row["trade_day"])
    active_trade_days = [dt for dt in trade_days if rows_by_date[dt]["active"]]
    base_date = {
        -1: max((dt for dt in active_trade_days if dt <= start), default=start),
        1: min((dt for dt in active_trade_days if dt >= start), default=start),
    }.get(adjust, start)
    if not rows_by_date.get(base_date, {}).get("active"):
        return None
    if unit == "D":
        backward_from_non_trade_day = (
            size < 0 and adjust == 0 and base_date not in trade_days
        )
        target_offset = (
            sum(dt <= base_date for dt in trade_days)
            + size
            + backward_from_non_trade_day
        )
        candidates = [
            dt for offset, dt in enumerate(trade_days, 1) if offset == target_offset
        ]
    elif unit == "W":
        week_start = base_date + timedelta(days=7 * size - base_date.isoweekday() % 7)
        candidates = [dt for dt in trade_days if 0 <= (dt - week_start).days < 7]
    else:
        period_months = {"M": 1, "Q": 3, "Y": 12}[unit]
        year, month = divmod(
            ((base_date.year * 12 + base_date.month - 1) // period_months + size + 1)
            * period_months,
            12,
        )
        period_end = date(year, month + 1, 1) - timedelta(days=1)
        candidates = [
            dt
            for dt in trade_days
            if period_end.replace(day=1) <= dt <= period_end < max(rows_by_date)
        ]
    return (
        candidates[-1]
        if candidates and rows_by_date[candidates[-1]]["active"]
        else None
    )


@pytest.fixture(scope="module")
def ragged(spark):
    """Return a DataFrame of irregular calendars and a mapping of random shifts to their expected results."""
    rng = random.Random(7)
    rows = generate_irregular_calendars(rng)
    start_dates = date_range("2022-10-20", "2024-02-10")
    calendars_by_id = [
        {row["as_of_date"]: row for row in rows if row["calendar_id"] == n}
        for n in range(4)
    ]
    cases = {}
    for _ in range(3000):
        unit = rng.choice("DDWMQY")
        size = rng.randint(-3, 3)
        start = rng.choice(start_dates)
        calendar_id = rng.choice([0, 1, 1, 2, 2, 3])
        adjust = rng.choice([-1, 0, 1, None])
        cases[unit, size, start, calendar_id, adjust] = brute_force_shift(
            calendars_by_id[calendar_id], unit, size, start, adjust
        )
    return materialize(make_table_df(spark, CALENDAR_DAYS, rows)), cases


@pytest.mark.parametrize("broadcast_limit", [10_000, 0])
def test_shifts_match_brute_force(spark, ragged, broadcast_limit):
    calendar_df, cases = ragged
    index = CalendarIndex(calendar_df, broadcast_limit)
    assert index.fits_broadcast() == (broadcast_limit > 0)
    assert_shifts(spark, index, cases)


@pytest.mark.parametrize("broadcast_limit", [10_000, 0])
def test_sql_function_matches_brute_force(spark, ragged, broadcast_limit):
    calendar_df, cases = ragged
    register_trade_date_add(CalendarIndex(calendar_df, broadcast_limit))
    shift_expr = "trade_date_add(shift_unit, shift_size, ref_date, calendar_id, adjust) AS result"
    result_df = spark.sql(
        f"SELECT request_id, {shift_expr} FROM {{rows}}",
        rows=make_shift_requests(spark, cases),
    )
    assert values(result_df) == list(enumerate(cases.values()))


def test_sql_function_uses_per_calendar_weeks_and_works_in_filters(spark, ragged):
    calendar_df, cases = ragged
    custom_weeks_df = materialize(
        calendars.with_end_of_week(calendar_df, {1: 4, 2: 1}, RUN)
    )
    index = CalendarIndex(custom_weeks_df, own_weeks=True)
    requests_df = make_shift_requests(spark, cases)
    expected = values(
        apply_shift_requests(requests_df, index).dropna(subset="result_date"),
        "request_id",
        "result_date",
    )
    assert not set(expected) <= set(enumerate(cases.values()))

    register_trade_date_add(index)
    shift_expr = "trade_date_add(shift_unit, shift_size, ref_date, calendar_id, adjust)"
    query = f"SELECT request_id, max({shift_expr}) AS result FROM {{rows}} WHERE {shift_expr} IS NOT NULL GROUP BY 1"
    assert values(spark.sql(query, rows=requests_df)) == expected


def test_previous_close_shifts_back_one_trade_day_without_rolling(ragged):
    calendar_df, _ = ragged
    rows_by_date = {
        row.as_of_date: row.asDict()
        for row in calendar_df.filter("calendar_id = 1").collect()
    }
    for as_of_date in date_range("2022-10-31", "2022-11-12"):
        assert trade_dates.previous_close(calendar_df, as_of_date) == brute_force_shift(
            rows_by_date, "D", -1, as_of_date, 0
        )


def test_trade_days_between_is_signed_and_null_outside_calendar(spark, market):
    expected = {
        "2022-11-19": 1,
        "2022-11-21": 0,
        "2022-11-25": -3,
        "2020-01-02": 751,
        "2020-01-01": None,
    }
    start_dates_df = make_df(spark, "start string", [(start,) for start in expected])
    result_df = trade_dates.trade_days_between(
        start_dates_df, market, F.col("start"), MONDAY, 1, "days"
    )
    assert dict(result_df.collect()) == expected


def test_lookup_value_matches_normalized_keys_and_returns_minimum(spark):
    rows = [
        lookup_row("Lag", "Bond ", "3"),
        lookup_row("LAG", "bond", "2", active=False),
        lookup_row("lag", "BOND", None),
    ]
    lookups_df = make_table_df(spark, LOOKUPS, rows)
    names_df = make_df(spark, "name string", [("bOnd  ",), (" bond",), (None,)])
    expected = [(None, None), (" bond", None), ("bOnd  ", "2")]
    assert values(lookup_value(names_df, lookups_df, "lag ", F.col("name"))) == expected
    register_lookup_value(lookups_df)
    assert (
        values(names_df.selectExpr("name", "lookup_value('lag ', name) AS found"))
        == expected
    )
