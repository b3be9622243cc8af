"""Tests for the calendar and settlement reports, using small datasets with hand-computed results."""

from datetime import datetime

import pytest

from nightbook.plans import calendars, trade_dates
from nightbook.reports.trade_dates import settlement_by_month_end
from nightbook.schemas import CALENDAR_DAYS
from tests.builders import (
    calendar_rows,
    day,
    make_df,
    holding_row,
    session,
    lookup_row,
    make_table_df,
    values,
)


def shift_request_row(request_id, ref_date, calendar_id=1, unit="Day", size=1):
    shift_fields = {"shift_unit": unit, "shift_size": size, "adjust": -1}
    return {
        "request_id": request_id,
        "ref_date": ref_date and day(ref_date),
        "calendar_id": calendar_id,
    } | shift_fields


@pytest.mark.parametrize("large_customers", [False, True])
def test_orders_are_aggregated_by_settlement_month(spark, request, large_customers):
    if large_customers:
        request.getfixturevalue("no_broadcasts")
    calendar_days = calendar_rows("2024-01-22", "2024-03-05") + calendar_rows(
        "2024-01-22", "2024-03-05", ["2024-01-31"], 2
    )
    orders = [
        (1, datetime(2024, 1, 29, 23, 59), 10.0),
        (1, datetime(2024, 1, 28), 20.0),
        (1, datetime(2024, 1, 28), float("nan")),
        (1, datetime(2024, 1, 30), 40.0),
        (2, datetime(2024, 1, 26), None),
        (2, datetime(2024, 1, 29), 80.0),
        (1, datetime(2024, 2, 28), 160.0),
        (404, datetime(2024, 1, 29), 320.0),
    ]
    settlements_df = settlement_by_month_end(
        make_df(
            spark,
            "o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
            orders,
        ),
        make_df(spark, "c_custkey bigint, c_nationkey int", [(1, 10), (2, 20)]),
        make_df(spark, "n_nationkey int, n_regionkey int", [(10, 0), (20, 1)]),
        make_table_df(spark, CALENDAR_DAYS, calendar_days),
    )
    assert values(settlements_df) == [
        (1, day("2024-01-31"), 3, 30),
        (1, day("2024-02-29"), 1, 40),
        (2, day("2024-01-30"), 1, 0),
        (2, day("2024-02-29"), 1, 80),
    ]


def test_refresh_preview_applies_its_date_range_and_week_convention(plan_on):
    sessions = [
        session(1, "2024-01-30"),
        session(2, "2024-02-02"),
        session(3, "2024-01-30", calendar_id=2),
    ]
    preview_df = plan_on(
        calendars.preview_calendar_refresh,
        calendar_days=calendar_rows("2024-01-30", "2024-02-01"),
        stg_sessions=sessions,
    )
    columns = (
        "as_of_date",
        "trade_day",
        "week_end",
        "month_end",
        "day_offset",
        "week_offset",
        "month_offset",
    )
    assert values(preview_df, *columns) == [
        (day("2024-01-30"), True, False, False, 1, 213, 48),
        (day("2024-01-31"), True, True, True, 2, 213, 48),
        (day("2024-02-01"), False, False, False, 2, 214, 49),
        (day("2024-02-02"), True, True, False, 3, 214, 49),
    ]


REFRESH_TABLES = {
    "calendar_days": calendar_rows("2024-01-08", "2024-01-12", ["2024-01-10"])
    + calendar_rows("2024-01-08", "2024-01-12", [], 2),
    "stg_sessions": [
        session(1, "2024-01-08"),
        session(2, "2024-01-10"),
        session(3, "2024-01-11", market_close=None),
        session(4, "2024-01-12"),
        session(5, "2024-01-14"),
    ],
}


def test_refresh_reports_closed_opened_and_added_days_and_changed_hours(plan_on):
    changes_df = plan_on(calendars.calendar_refresh_changes, **REFRESH_TABLES)
    assert values(
        changes_df, "as_of_date", "change_kind", "trade_day", "old_close", "new_close"
    ) == [
        (day("2024-01-09"), "closed", False, "16:00:00", None),
        (day("2024-01-10"), "opened", True, None, "16:00:00"),
        (day("2024-01-11"), "hours", True, "16:00:00", None),
        (day("2024-01-13"), "added", False, None, None),
        (day("2024-01-14"), "added", True, None, "16:00:00"),
    ]


def test_refresh_reports_changed_and_newly_resolved_shift_results(plan_on):
    requests = [
        shift_request_row(1, "2024-01-08"),
        shift_request_row(2, "2024-01-08", size=2),
        shift_request_row(3, "2024-01-12"),
    ]
    changed_shifts_df = plan_on(
        trade_dates.shifts_moved_by_refresh,
        shift_requests=[*requests, shift_request_row(4, "2024-01-08", 2)],
        **REFRESH_TABLES
    )
    assert values(
        changed_shifts_df, "request_id", "old_date", "new_date", "days_moved"
    ) == [
        (1, day("2024-01-09"), day("2024-01-10"), 1),
        (3, None, day("2024-01-14"), None),
    ]


def test_week_conventions_apply_only_to_calendars_refreshed_with_sessions(plan_on):
    result_df = plan_on(
        calendars.keep_calendar_conventions,
        calendar_days=[
            row
            for calendar_id in (1, 2, 6)
            for row in calendar_rows("2024-01-08", "2024-01-19", [], calendar_id)
        ],
        stg_sessions=[session(1, "2024-01-08", 1), session(2, "2024-01-13", 2)],
        shift_requests=[
            shift_request_row(calendar_id, "2024-01-08", calendar_id, "Week", 0)
            for calendar_id in (1, 2, 6, 404)
        ],
    )
    assert values(result_df) == [
        (1, day("2024-01-10"), True, 3, 1253, 288),
        (2, day("2024-01-12"), True, 5, 2819, 648),
        (6, day("2024-01-12"), True, 5, 2819, 648),
        (404, None, None, None, None, None),
    ]


def test_joint_settlement_skips_holidays_of_both_markets(plan_on):
    calendar_days = calendar_rows(
        "2024-01-08", "2024-01-15", ["2024-01-09"]
    ) + calendar_rows("2024-01-08", "2024-01-19", ["2024-01-11"], 2)
    request_args = [
        ("2024-01-08", 1),
        ("2024-01-08", 2),
        ("2023-06-01", 2),
        ("2024-01-13", 2),
        ("2024-01-08", 404),
        (None, 2),
    ]
    requests = [shift_request_row(n, *args) for n, args in enumerate(request_args)]
    settlements_df = plan_on(
        trade_dates.joint_settlement_dates,
        calendar_days=calendar_days,
        shift_requests=requests,
    )
    assert values(
        settlements_df, "request_id", "next_joint_day", "settlement_date"
    ) == [
        (0, day("2024-01-10"), day("2024-01-11")),
        (1, day("2024-01-10"), day("2024-01-12")),
        (2, day("2024-01-08"), day("2024-01-10")),
        (3, day("2024-01-15"), None),
        (4, None, None),
        (5, None, None),
    ]


def test_holiday_purchase_uses_period_ends_of_previous_trade_day(plan_on):
    purchase_dates = [day("2024-01-01"), day("2024-01-02"), None]
    tagged_df = plan_on(
        trade_dates.tag_period_ends,
        calendar_days=calendar_rows(
            "2023-12-27", "2024-04-02", ["2024-01-01", "2024-03-29"]
        ),
        holdings=[
            holding_row("2024-02-01", "A", n, purchase_date=purchase_date, active=False)
            for n, purchase_date in enumerate(purchase_dates)
        ],
    )
    assert values(
        tagged_df,
        "entity_id",
        "week_end_date",
        "month_end_date",
        "quarter_end_date",
        "year_end_date",
    ) == [
        (0, *[day("2023-12-29")] * 4),
        (1, day("2024-01-05"), day("2024-01-31"), day("2024-03-28"), None),
        (2, None, None, None, None),
    ]


def test_purchase_rolls_forward_and_uses_asset_class_settlement_days(plan_on):
    purchases = [
        ("equity ", "2024-02-01"),
        ("Equity", "2024-02-03"),
        ("Bond", "2024-02-01"),
        (None, "2024-02-01"),
    ]
    positions = [
        holding_row(
            "2024-02-05",
            "A",
            n,
            asset_class=asset_class,
            purchase_date=day(purchase_date),
        )
        for n, (asset_class, purchase_date) in enumerate(purchases)
    ]
    settlements_df = plan_on(
        trade_dates.settle_purchases,
        holdings=[*positions, holding_row("2024-02-05", "A", 9, asset_class="Equity")],
        lookups=[
            lookup_row("SettlementDays", "EQUITY", "2"),
            lookup_row("SettlementDays", "Bond", "T+1"),
        ],
        calendar_days=calendar_rows("2024-02-01", "2024-02-09"),
    )
    assert values(
        settlements_df, "entity_id", "settlement_days", "settlement_date", "unsettled"
    ) == [
        (0, 2, day("2024-02-05"), False),
        (1, 2, day("2024-02-07"), True),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_coverage_reports_date_gaps_and_missing_calendars(plan_on):
    calendar_days = calendar_rows("2024-02-01", "2024-02-05") + calendar_rows(
        "2024-02-08", "2024-02-12"
    )
    calendar_days[0]["active"] = False
    feeds = [
        {"feed_id": n, "calendar_id": calendar_id}
        for n, calendar_id in enumerate([1, 1, 7, None])
    ]
    feeds.append({"feed_id": 9, "calendar_id": 3, "active": False})
    assert values(
        plan_on(
            calendars.feed_calendar_coverage, feeds=feeds, calendar_days=calendar_days
        )
    ) == [
        (1, 2, day("2024-02-12"), 2, 1, 3, False),
        (7, 1, None, 0, 0, 0, False),
    ]
