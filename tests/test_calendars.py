import pytest

from nightbook import cli
from nightbook.functions.periods import WEDNESDAY
from nightbook.jobs.calendars import refresh_calendars, refresh_listed_calendars
from nightbook.operators import calendars
from nightbook.reports.calendars import month_summary
from nightbook.schemas import CALENDAR_DAYS, LOOKUPS, STG_SESSIONS
from tests.builders import (
    EARLIER_TIMESTAMP,
    RUN,
    calendar_rows,
    day,
    make_df,
    reopen_warehouse,
    session,
    lookup_row,
    make_table_df,
    values,
)


def derive_columns(spark, trade_days, **options):
    rows = [(1, day(date_str), is_open) for date_str, is_open in trade_days.items()]
    days = make_df(
        spark, "calendar_id bigint, as_of_date date, trade_day boolean", rows
    )
    return (
        calendars.derive_calendar_columns(days, **options)
        .orderBy("as_of_date")
        .toArrow()
        .to_pydict()
    )


def get_trade_days(warehouse, calendar_id=1):
    days = warehouse.read(CALENDAR_DAYS).filter(
        f"trade_day AND calendar_id = {calendar_id}"
    )
    return [as_of_date.day for (as_of_date,) in values(days, "as_of_date")]


def test_last_trade_day_is_week_end_but_not_month_end(spark):
    columns = derive_columns(
        spark, {"2024-03-24": False, "2024-03-28": True, "2024-03-31": False}
    )
    assert columns["next_bus_day"] == [
        day("2024-03-28"),
        day("2024-03-31"),
        day("2024-03-31"),
    ]
    assert columns["week_end"] == [False, True, False]
    assert columns["month_end"] == [False, False, False]


def test_period_end_flags_are_set_before_closure_of_exactly_one_year(spark):
    columns = derive_columns(spark, {"2022-12-15": True, "2023-12-15": True})
    assert (
        columns["month_end"]
        == columns["quarter_end"]
        == columns["year_end"]
        == [True, False]
    )


@pytest.mark.parametrize(
    ("zero", "offsets"),
    [("2024-01-10", [-1, 0, 0, 1]), ("2030-01-01", [-2, -1, -1, 0])],
)
def test_day_offsets_are_relative_to_zero_date(spark, zero, offsets):
    days = {
        "2024-01-09": True,
        "2024-01-10": True,
        "2024-01-11": False,
        "2024-01-12": True,
    }
    assert derive_columns(spark, days, zero_date=day(zero))["day_offset"] == offsets


def test_supports_weeks_ending_on_wednesday(spark):
    days = dict.fromkeys(["2024-01-09", "2024-01-10", "2024-01-11", "2024-01-18"], True)
    columns = derive_columns(
        spark, days, zero_date=day("2024-01-10"), end_of_week=WEDNESDAY
    )
    assert columns["week_offset"] == [0, 0, 1, 2]
    assert columns["week_end"] == [False, True, True, True]


def test_refresh_marks_holidays_within_window_and_fills_date_gaps(warehouse_with):
    existing_rows = calendar_rows("2024-01-08", "2024-01-12") + calendar_rows(
        "2024-01-08", "2024-01-09", calendar_id=2
    )
    existing_rows[0]["active"] = False
    sessions = [
        session(1, "2024-01-10"),
        session(2, "01/12/2024"),
        session(3, "2024-01-03", calendar_id=2),
    ]
    warehouse = warehouse_with(calendar_days=existing_rows, stg_sessions=sessions)

    assert refresh_calendars(warehouse, RUN).sessions_loaded == {1: 2, 2: 1}

    assert (get_trade_days(warehouse, 1), get_trade_days(warehouse, 2)) == (
        [8, 9, 10, 12],
        [3, 8, 9],
    )
    days = warehouse.read(CALENDAR_DAYS)
    audit_counts = days.groupBy(
        "calendar_id", "active", "inserted_at", "modified_at"
    ).count()
    assert values(audit_counts) == [
        (1, False, EARLIER_TIMESTAMP, RUN.now, 1),
        (1, True, EARLIER_TIMESTAMP, RUN.now, 4),
        (2, True, EARLIER_TIMESTAMP, RUN.now, 2),
        (2, True, RUN.now, RUN.now, 5),
    ]
    assert refresh_calendars(warehouse, RUN).sessions_loaded == {}
    assert values(warehouse.read(CALENDAR_DAYS)) == values(days)


def test_scheduled_refresh_leaves_out_of_scope_sessions_pending(warehouse_with):
    warehouse = warehouse_with(
        lookups=[
            lookup_row("CalendarCode", "1", "AAA"),
            lookup_row("CalendarCode", "3", None),
        ],
        stg_sessions=[
            session(1, "2024-01-05"),
            session(2, "2024-01-08"),
            session(3, "2024-01-08", 2),
        ],
    )
    assert values(refresh_listed_calendars(warehouse, RUN)) == [
        (1, day("2024-01-07"), day("2024-01-08"), 1, 1, 2, 0, 1),
        (3, None, None, 0, 0, 0, 0, 0),
    ]
    assert values(warehouse.read(STG_SESSIONS), "row_id", "row_state") == [
        (1, None),
        (2, "C"),
        (3, None),
    ]


def test_failed_refresh_leaves_sessions_pending(warehouse_with):
    warehouse = warehouse_with(stg_sessions=[session(1, "2024-01-08")])
    with pytest.raises(ValueError, match="end_of_week"):
        refresh_calendars(warehouse, RUN, end_of_week=9)
    assert values(reopen_warehouse(warehouse).read(STG_SESSIONS), "row_state") == [
        (None,)
    ]
    assert get_trade_days(reopen_warehouse(warehouse)) == []


def test_refresh_windows_filter_by_calendar_id_and_market_code(spark):
    rows = [lookup_row("calendarcode ", name, "AAA") for name in ("1", " 02", "x")]
    lookups = make_table_df(
        spark, LOOKUPS, [*rows, lookup_row("CalendarCode", "3", "AAA", active=False)]
    )

    def collect_windows(**options):
        return values(
            calendars.build_refresh_windows(lookups, day("2024-02-06"), 1, 2, **options)
        )

    assert collect_windows(calendar_id=2) == [
        (2, "AAA", day("2024-02-05"), day("2024-02-08"))
    ]
    assert [row[0] for row in collect_windows(market_code="aaa ")] == [1, 2]
    assert collect_windows(market_code="ZZZ") == collect_windows(calendar_id=3) == []


def test_trading_seconds_include_overnight_sessions_and_skip_invalid_times(spark):
    days = calendar_rows("2024-01-08", "2024-01-10")
    days[1] |= {"market_open": "23:00:00", "market_close": "01:00:00"}
    days[2] |= {"market_close": "24:00:00"}
    summary = month_summary(make_table_df(spark, CALENDAR_DAYS, days))
    assert values(summary, "trade_days", "trading_seconds", "untimed_days") == [
        (3, 23_400 + 7_200, 1)
    ]


@pytest.fixture
def two_calendars(warehouse_with):
    days = calendar_rows("2024-01-08", "2024-01-12") + calendar_rows(
        "2024-01-08", "2024-01-12", calendar_id=2
    )
    sessions = [
        session(n, "2024-01-08", calendar_id)
        for n, calendar_id in enumerate([1, 1, 2, 2])
    ]
    return warehouse_with(calendar_days=days, stg_sessions=sessions)


def test_preview_returns_rebuilt_calendar_without_writing(two_calendars, capsys):
    version = two_calendars.version
    preview = refresh_calendars(
        two_calendars, RUN, [2], end_of_week=WEDNESDAY, preview=True
    )
    cli_args = ["--warehouse", two_calendars.root, "--now", RUN.now.isoformat()]
    cli.main([*cli_args, "refresh-calendars", "--preview"], two_calendars.spark)
    assert "sessions_loaded" in capsys.readouterr().out
    assert (
        reopen_warehouse(two_calendars).version == version
        and two_calendars.unused_folders() == []
    )

    refreshed = refresh_calendars(two_calendars, RUN, [2], end_of_week=WEDNESDAY)
    assert preview.sessions_loaded == refreshed.sessions_loaded == {2: 1}
    assert values(preview.days, *refreshed.days.columns) == values(refreshed.days)
