from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from nightbook.jobs.accounts import load_accounts
from nightbook.jobs.holdings import (
    DateLoadResult,
    backfill_holdings,
    load_holdings,
    upsert_holdings,
)
from nightbook.operators.merge import replace_date
from nightbook.reports.staging import holdings_progress
from nightbook.schemas import ACCOUNTS, HOLDINGS, STG_ACCOUNTS, STG_HOLDINGS
from tests.builders import (
    RUN,
    calendar_rows,
    day,
    holding_row,
    reopen_warehouse,
    staged_holding_row,
    make_table_df,
    values,
)

FRIDAY, MONDAY = "2024-02-02", "2024-02-05"


def get_row_states(warehouse, table=STG_HOLDINGS):
    return [
        state
        for _, state in values(
            reopen_warehouse(warehouse).read(table), "row_id", "row_state"
        )
    ]


def positions(warehouse):
    rows = values(
        reopen_warehouse(warehouse).read(HOLDINGS),
        "as_of_date",
        "entity_id",
        "quantity",
    )
    return [(as_of_date.isoformat(), *rest) for as_of_date, *rest in rows]


@pytest.mark.parametrize("reactivate", [False, True])
def test_account_snapshot_upserts_and_deactivates(warehouse_with, reactivate):
    warehouse = warehouse_with(
        accounts=[
            {"entity_id": 1, "account_name": "changed"},
            {"entity_id": 2, "account_name": "vanished"},
            {"entity_id": 3, "account_name": "closed", "active": False},
        ],
        stg_accounts=[
            {"row_id": 1, "entity_id": "1", "account_name": "superseded"},
            {"row_id": 2, "entity_id": "01"},
            {"row_id": 3, "entity_id": "3", "account_name": "returned"},
            {"row_id": 4, "entity_id": "4", "account_name": "new"},
            {"row_id": 5, "entity_id": "2", "row_state": "I"},
        ],
    )
    expected = [
        (1, None, "earlier", "loader", True),
        (2, "vanished", "earlier", "loader", False),
        (3, "returned", "earlier", "loader", reactivate),
        (4, "new", "loader", "loader", True),
    ]
    columns = "entity_id", "account_name", "created_by", "modified_by", "active"

    assert load_accounts(warehouse, RUN, reactivate) == 4
    assert values(warehouse.read(ACCOUNTS), *columns) == expected
    assert get_row_states(warehouse, STG_ACCOUNTS) == ["D", "C", "C", "C", "P"]
    assert warehouse.read(STG_ACCOUNTS).columns == STG_ACCOUNTS.schema.names

    assert load_accounts(warehouse, replace(RUN, user="second")) == 0
    assert values(warehouse.read(ACCOUNTS), *columns) == expected


def test_empty_snapshot_deactivates_accounts_with_allow_empty(warehouse_with):
    warehouse = warehouse_with(accounts=[{"entity_id": 1}])
    assert load_accounts(warehouse, RUN, allow_empty=True) == 1
    assert values(warehouse.read(ACCOUNTS), "active") == [(False,)]


def test_failed_account_load_leaves_tables_unchanged(warehouse_with):
    overflow_row = {"row_id": 1, "entity_id": "2", "account_value": "1e15"}
    warehouse = warehouse_with(accounts=[{"entity_id": 1}], stg_accounts=[overflow_row])
    with pytest.raises(PySparkException, match="too large"):
        load_accounts(warehouse, RUN)
    assert values(
        reopen_warehouse(warehouse).read(ACCOUNTS), "entity_id", "active"
    ) == [(1, True)]
    assert get_row_states(warehouse, STG_ACCOUNTS) == [None]


@pytest.fixture
def two_dates_with(warehouse_with):
    """Return a factory for a warehouse with stored and pending holdings on Friday and Monday.

    The factory takes the quantity of Monday's latest staged row.
    """
    return lambda quantity: warehouse_with(
        calendar_days=calendar_rows("2024-02-01", "2024-02-09"),
        holdings=[
            holding_row(FRIDAY, "A", 1),
            holding_row(MONDAY, "A", 1),
            holding_row(MONDAY, "A", 2, active=False),
        ],
        stg_holdings=[
            staged_holding_row(1, FRIDAY, "A", "3", quantity="30"),
            staged_holding_row(2, MONDAY, "A", "1", quantity="1e30"),
            staged_holding_row(3, "02/05/2024", "a ", "1", quantity=quantity),
        ],
    )


def test_each_holdings_load_replaces_latest_pending_date(two_dates_with, caplog):
    warehouse = two_dates_with("11")

    assert load_holdings(warehouse, RUN) == [
        DateLoadResult(day(MONDAY), 2, 1, warning=False)
    ]
    assert positions(warehouse) == [(FRIDAY, 1, None), (MONDAY, 1, 11)]
    assert get_row_states(warehouse) == [None, "D", "C"]
    monday_files = set(warehouse.read(HOLDINGS, [day(MONDAY)]).inputFiles())

    assert load_holdings(warehouse, RUN) == [
        DateLoadResult(day(FRIDAY), 1, 1, warning=True)
    ]
    assert "not the previous close" in caplog.text
    assert monday_files < set(warehouse.read(HOLDINGS).inputFiles())

    assert load_holdings(warehouse, RUN) == []
    assert positions(warehouse) == [(FRIDAY, 3, 30), (MONDAY, 1, 11)]


def test_date_without_staged_rows_is_cleared_only_with_allow_empty(warehouse_with):
    warehouse = warehouse_with(
        holdings=[holding_row(FRIDAY, "A", 1), holding_row(MONDAY, "A", 1)]
    )
    assert load_holdings(warehouse, RUN, [day(FRIDAY)]) == []
    assert load_holdings(warehouse, RUN, [day(FRIDAY)], allow_empty=True) == [
        DateLoadResult(day(FRIDAY), 1, 0, False)
    ]
    assert positions(warehouse) == [(MONDAY, 1, None)]


def test_backfill_keeps_dates_committed_before_failure(two_dates_with):
    warehouse = two_dates_with("1e18")
    with pytest.raises(PySparkException, match="too large"):
        backfill_holdings(warehouse, RUN, dates_per_commit=1)
    assert positions(warehouse) == [
        (FRIDAY, 3, 30),
        (MONDAY, 1, None),
        (MONDAY, 2, None),
    ]
    assert get_row_states(warehouse) == ["C", "D", None]


def test_retry_after_interrupted_holdings_write_matches_uninterrupted_load(
    warehouse_with, monkeypatch
):
    staged = [
        staged_holding_row(n, as_of, "A", "1")
        for n, as_of in enumerate([FRIDAY, MONDAY, MONDAY, "never"])
    ]
    staged.append(staged_holding_row(4, MONDAY, "A", "2", row_state="I"))
    tables = {
        "stg_holdings": staged,
        "holdings": [holding_row(FRIDAY, "A", 9), holding_row(MONDAY, "A", 9)],
    }
    interrupted = warehouse_with(**tables)
    baseline = warehouse_with(**tables)
    replace_days = interrupted.replace_days

    def write_then_interrupt(table, *args):
        result = replace_days(table, *args)
        if table is HOLDINGS:
            raise InterruptedError
        return result

    monkeypatch.setattr(interrupted, "replace_days", write_then_interrupt)
    with pytest.raises(InterruptedError):
        load_holdings(interrupted, RUN)
    assert any("/holdings/" in folder for folder in interrupted.unused_folders())
    restarted = reopen_warehouse(interrupted)
    assert load_holdings(restarted, RUN) == load_holdings(baseline, RUN)

    for table in (HOLDINGS, STG_HOLDINGS):
        assert values(restarted.read(table)) == values(baseline.read(table))
    assert values(
        holdings_progress(restarted.read(HOLDINGS), restarted.read(STG_HOLDINGS))
    ) == [
        (day(FRIDAY), 1, 1, 0, 0, 0, 0),
        (day(MONDAY), 1, 0, 1, 1, 0, 1),
    ]


def test_upsert_updates_all_normalized_key_matches_without_deleting(warehouse_with):
    warehouse = warehouse_with(
        holdings=[
            holding_row(MONDAY, "A", 1, symbol="OLD"),
            holding_row(MONDAY, "a ", 1, active=False),
            holding_row(MONDAY, "A", 2, symbol="KEPT"),
        ],
        stg_holdings=[
            staged_holding_row(1, MONDAY, "a", "1", quantity="5"),
            staged_holding_row(2, FRIDAY, "b", "1"),
        ],
    )
    assert upsert_holdings(warehouse, RUN) == [day(FRIDAY), day(MONDAY)]
    assert upsert_holdings(warehouse, RUN) == []
    columns = (
        "account_number",
        "entity_id",
        "symbol",
        "quantity",
        "created_by",
        "modified_by",
        "active",
    )
    assert values(warehouse.read(HOLDINGS), *columns) == [
        ("A", 1, None, 5, "earlier", "loader", True),
        ("A", 2, "KEPT", None, "earlier", "earlier", True),
        ("a ", 1, None, 5, "earlier", "loader", False),
        ("b", 1, None, None, "loader", "loader", True),
    ]


def test_replace_date_ignores_other_source_dates(spark):
    target_df = make_table_df(
        spark, HOLDINGS, [holding_row(FRIDAY, "A", 1), holding_row(MONDAY, "A", 2)]
    )
    source_df = make_table_df(
        spark, HOLDINGS, [holding_row(FRIDAY, "A", 3), holding_row(MONDAY, "A", 4)]
    )
    assert values(replace_date(target_df, source_df, day(MONDAY)), "entity_id") == [
        (1,),
        (4,),
    ]
