"""Tests for the load, file and ledger reports, using small datasets with hand-computed results."""

from datetime import datetime
from decimal import Decimal

from nightbook.plans import ledger, loads, portfolio, quality
from tests.builders import (
    EARLIER_TIMESTAMP,
    account_document,
    calendar_rows,
    day,
    document,
    holding_row,
    holding_document,
    load,
    session,
    lookup_row,
    staged_holding_row,
    update,
    values,
)


def export_file_row(file_id, day_of_month, file_text, hour=17, **overrides):
    row = {"file_id": file_id, "file_path": f"{file_id}.json", "file_text": file_text}
    return row | {"kind": "accounts", "exported_at": at(day_of_month, hour)} | overrides


def at(day_of_month, hour=17):
    return datetime(2024, 2, day_of_month, hour)


def test_merge_actions_count_soft_deletes_and_unchanged_accounts_as_updates(plan_on):
    tables = {
        "accounts": [
            {"entity_id": 1},
            {"entity_id": 2},
            {"entity_id": 3, "active": False},
        ],
        "lookups": [lookup_row("Retention", "accounts", "10")],
    }
    ineligible_rows = [
        {"row_id": 1, "entity_id": "2", "row_state": "C"},
        {"row_id": 2, "entity_id": "5", "active": False},
        {"row_id": 3, "entity_id": "6", "created_at": datetime(2024, 1, 27, 18, 59)},
        {"row_id": 4, "entity_id": "7.0"},
    ]
    eligible_rows = [
        {"row_id": 10 + n, "entity_id": entity_id}
        for n, entity_id in enumerate(["1", "4", "004"])
    ]
    actions_df = plan_on(
        loads.account_merge_actions,
        stg_accounts=ineligible_rows + eligible_rows,
        **tables,
    )
    assert values(
        actions_df, "entity_id", "merge_action", "old_entity_id", "soft_delete"
    ) == [
        (1, "UPDATE", 1, False),
        (2, "UPDATE", 2, True),
        (3, "UPDATE", 3, True),
        (4, "INSERT", None, False),
    ]
    assert (
        values(
            plan_on(loads.account_merge_actions, stg_accounts=ineligible_rows, **tables)
        )
        == []
    )


def test_freshness_check_expects_last_close_before_staging_date(plan_on):
    staged_rows = [
        staged_holding_row(1, "2024-02-02", "A", "1"),
        staged_holding_row(2, "20240202", None, "x", row_state="E", active=False),
        staged_holding_row(3, "2024-02-01", "A", "1"),
        staged_holding_row(4, "2024-02-05", "A", "1"),
        staged_holding_row(5, "2024-02-02", "A", "1", created_at=at(3)),
        staged_holding_row(6, "2024-02-02", "A", "1", created_at=at(20)),
        staged_holding_row(7, "soon", "A", "1"),
    ]
    freshness_df = plan_on(
        loads.holdings_freshness_check,
        stg_holdings=staged_rows,
        calendar_days=calendar_rows("2024-02-01", "2024-02-09"),
    )
    friday = day("2024-02-02")
    monday = day("2024-02-05")
    assert values(
        freshness_df, "staged_on", "as_of_date", "row_count", "expected_date", "warning"
    ) == [
        (day("2024-02-03"), friday, 1, friday, False),
        (monday, day("2024-02-01"), 1, friday, True),
        (monday, friday, 2, friday, False),
        (monday, monday, 1, friday, True),
        (day("2024-02-20"), friday, 1, None, False),
    ]


def test_restatement_diff_compares_parsed_values_for_restated_dates_only(plan_on):
    quantities = {1: 5, 2: 5, 3: 5, 4: None}
    stored_rows = [
        holding_row("2024-02-01", "a", n, quantity=q and Decimal(q))
        for n, q in quantities.items()
    ]
    stored_rows += [
        holding_row("2024-02-01", "a ", 1, quantity=Decimal(9)),
        holding_row("2024-01-31", "a", 1),
    ]
    restated_quantities = [
        ("1", "7"),
        ("01", "5.0"),
        ("2", "6"),
        ("4", "0"),
        ("5", "1"),
    ]
    staged_rows = [
        staged_holding_row(n, "20240201", "A", entity_id, quantity=q)
        for n, (entity_id, q) in enumerate(restated_quantities)
    ]
    diff_df = plan_on(
        loads.holdings_restatement_diff, holdings=stored_rows, stg_holdings=staged_rows
    )
    assert values(
        diff_df,
        "account_key",
        "entity_id",
        "change_kind",
        "old_quantity",
        "new_quantity",
    ) == [
        ("A", 2, "changed", 5, 6),
        ("A", 3, "removed", 5, None),
        ("A", 4, "changed", None, 0),
        ("A", 5, "added", None, 1),
    ]


def test_rejected_row_is_counted_under_first_reason_only(plan_on):
    reasons_df = plan_on(
        loads.staging_rejection_reasons,
        stg_accounts=[
            {"row_id": 1, "active": False},
            {"row_id": 2, "row_state": "E"},
            {"row_id": 3, "entity_id": "3"},
        ],
        stg_holdings=[
            staged_holding_row(4, "never", None, "x"),
            staged_holding_row(5, "never", "A" * 21, "1"),
            staged_holding_row(6, "2024-02-01", None, "1"),
        ],
        stg_sessions=[session(7, "2024-02-30")],
    )
    assert values(reasons_df) == [
        ("stg_accounts", "inactive", 1, 1),
        ("stg_holdings", "bad_account_number", 2, 5),
        ("stg_holdings", "bad_entity_id", 1, 4),
        ("stg_sessions", "bad_as_of_date", 1, 7),
    ]


def test_trade_days_with_only_failed_or_inactive_loads_are_reported_missing(plan_on):
    feeds = [
        {"feed_id": 1, "calendar_id": 1},
        {"feed_id": 2, "calendar_id": 1, "active": False},
        {"feed_id": 3},
    ]
    load_rows = [
        load(1, 99, on="2024-01-31"),
        load(2, 20, on="2024-01-31"),
        load(3, 99, on="2024-02-01"),
        load(4, 99, on="2024-02-01", modified_at=at(2)),
        load(5, 50, on="2024-02-02", active=False),
    ]
    missing_df = plan_on(
        ledger.missing_loads,
        feeds=feeds,
        loads=load_rows,
        calendar_days=calendar_rows("2024-01-29", "2024-02-09"),
    )
    assert values(
        missing_df, "feed_id", "as_of_date", "failed_attempts", "last_failed_at"
    ) == [
        (1, day("2024-02-01"), 2, EARLIER_TIMESTAMP),
        (1, day("2024-02-02"), 0, None),
        (1, day("2024-02-05"), 0, None),
    ]


def test_feed_reliability_is_computed_after_applying_status_updates(plan_on):
    load_rows = [
        load(1, 40, on="2024-01-31"),
        load(2, 99, on="2024-02-01"),
        load(3, 20, on="2024-02-01"),
    ]
    load_rows += [
        load(4, 50, active=False),
        load(5, 10, feed_id=2),
        load(6, 10, feed_id=404),
    ]
    report_df = plan_on(
        ledger.feed_reliability,
        feeds=[
            {"feed_id": 1, "calendar_id": 1},
            {"feed_id": 2, "calendar_id": 8},
            {"feed_id": 3, "calendar_id": 1},
        ],
        loads=load_rows,
        status_updates=[update(1, 1, 50), update(2, 3, 50, details="not a count")],
        calendar_days=calendar_rows("2024-01-29", "2024-02-09"),
    )
    count_columns = (
        "load_count",
        "completed_count",
        "failed_count",
        "open_count",
        "repeated_dates",
    )
    assert values(
        report_df,
        "feed_id",
        *count_columns,
        "last_completed_date",
        "overdue_trade_days",
    ) == [
        (1, 3, 1, 1, 1, 1, day("2024-01-31"), 3),
        (2, 1, 0, 0, 1, 0, None, None),
        (3, 0, 0, 0, 0, 0, None, None),
    ]


def test_latest_accepted_import_count_overrides_ledger_count(plan_on):
    files = [
        export_file_row(1, 1, account_document(one=1, again=1), load_id=1),
        export_file_row(
            2,
            1,
            holding_document("A", "2024-02-01", {1: 1, 2: 1, 3: 1}),
            load_id=2,
            kind="holdings",
        ),
        export_file_row(3, 1, "made-up reply that is not JSON", load_id=3),
    ]
    updates = [
        update(1, 1, 40, details="7"),
        update(2, 1, 40, details="2"),
        update(3, 1, 40, details="x"),
    ]
    load_rows = [
        load(1, 40, details="9"),
        load(2, 40, details=" 4"),
        load(3, 50, details="0"),
    ]
    counts_df = plan_on(
        quality.reconcile_import_counts,
        feed_files=files,
        loads=load_rows,
        status_updates=updates,
    )
    assert values(counts_df) == [
        (1, 1, 2, 2, "match"),
        (2, 2, 3, 4, "mismatch"),
        (3, 3, 0, None, "unreported"),
    ]


def account_record(entity_id, advisor, account_number="N"):
    return {
        "entity_id": entity_id,
        "columns": {"senior_advisor": advisor, "account_number": account_number},
    }


EXPORTS = [
    export_file_row(1, 1, document(account_record(1, "-"), account_record(2, "Kim"))),
    export_file_row(3, 2, document(account_record("001", None))),
    export_file_row(2, 2, document(account_record(1, "superseded"))),
    export_file_row(4, 3, document(account_record("unreadable", "Kim"))),
    export_file_row(
        5,
        4,
        document(
            account_record(1, "Lee"), account_record(2, "Kim"), account_record(3, "Kim")
        ),
    ),
]


def test_validity_period_ends_when_value_changes_or_account_is_missing(plan_on):
    history_df = plan_on(portfolio.account_history, feed_files=EXPORTS)
    assert values(
        history_df, "entity_id", "valid_from", "valid_to", "senior_advisor"
    ) == [
        (1, at(1), at(4), None),
        (1, at(4), None, "Lee"),
        (2, at(1), at(2), "Kim"),
        (2, at(4), None, "Kim"),
        (3, at(4), None, "Kim"),
    ]


def test_turnover_distinguishes_new_from_returning_accounts(plan_on):
    turnover_df = plan_on(portfolio.account_export_turnover, feed_files=EXPORTS)
    assert values(turnover_df) == [
        (at(1), 2, 2, 0, 1),
        (at(2), 1, 0, 0, 0),
        (at(4), 3, 1, 1, 0),
    ]


def test_holdings_join_to_account_number_owner_as_of_holding_date(plan_on):
    files = [
        export_file_row(
            1,
            1,
            document(account_record(1, "Kim"), account_record(2, "Lee", "n ")),
            hour=9,
        ),
        export_file_row(
            2,
            1,
            document(account_record(1, "Ali"), account_record(5, "Ali", "LATE")),
            hour=23,
        ),
        export_file_row(3, 3, document(account_record(1, "Ali", "MOVED"))),
    ]
    positions = [
        holding_row(as_of_date, account_number, 1)
        for as_of_date in ("2024-01-31", "2024-02-01", "2024-02-05")
        for account_number in ("n", "late")
    ]
    positions += [
        holding_row("2024-02-05", "N", 2, notional=Decimal(4)),
        holding_row("2024-02-05", "N", 3, active=False),
    ]
    owners_df = plan_on(
        portfolio.holdings_owner_as_of, feed_files=files, holdings=positions
    ).drop("relationship")
    assert values(owners_df) == [
        (day("2024-01-31"), "LATE", 1, 0, None, None, None, None),
        (day("2024-01-31"), "N", 1, 0, 2, "Lee", at(1, 9), True),
        (day("2024-02-01"), "LATE", 1, 0, 5, "Ali", at(1, 23), False),
        (day("2024-02-01"), "N", 1, 0, 1, "Ali", at(1, 23), False),
        (day("2024-02-05"), "LATE", 1, 0, 5, "Ali", at(1, 23), False),
        (day("2024-02-05"), "N", 2, 4, 1, "Ali", at(1, 23), False),
    ]
