from datetime import timedelta

import pytest

from nightbook.jobs.staging import PurgeResult, purge_staging
from nightbook.operators import staging
from nightbook.operators.staging import ACCOUNT_STAGING, HOLDING_STAGING
from nightbook.reports.staging import profile_cast_failures
from nightbook.schemas import LOOKUPS, STG_ACCOUNTS, STG_HOLDINGS
from tests.builders import (
    RUN,
    day,
    lookup_row,
    staged_holding_row,
    make_table_df,
    values,
)


def test_clean_staging_rejects_invalid_rows_before_deduplicating(spark):
    rows = [
        {"row_id": 1, "entity_id": "7"},
        {"row_id": 2, "entity_id": "007"},
        {"row_id": 3, "entity_id": "7", "active": False},
        {"row_id": 4, "entity_id": "x9"},
        {"row_id": 5, "entity_id": None},
        {"row_id": 6, "entity_id": "8", "row_state": "I"},
        {"row_id": 7, "entity_id": "7", "row_state": "C"},
    ]
    cleaned_df = staging.clean_staging(
        make_table_df(spark, STG_ACCOUNTS, rows), ACCOUNT_STAGING, None, RUN
    )
    assert values(cleaned_df, "row_id", "row_state", "modified_by") == [
        (1, "D", "loader"),
        (2, None, "earlier"),
        (3, "E", "loader"),
        (4, "E", "loader"),
        (5, "E", "loader"),
        (6, "P", "earlier"),
        (7, "C", "earlier"),
    ]
    assert values(
        staging.clean_staging(cleaned_df, ACCOUNT_STAGING, None, RUN)
    ) == values(cleaned_df)


def test_holding_keys_are_cast_and_normalized_before_comparison(spark):
    rows = [
        staged_holding_row(1, "2024-02-05", "a-1", "5"),
        staged_holding_row(2, "02/05/2024", "A-1  ", "+5"),
        staged_holding_row(3, "20231231", "x" * 20 + " ", "5"),
        staged_holding_row(4, "2024-02-09", "x" * 21, "5"),
        staged_holding_row(5, "2024-02-09", None, "5"),
        staged_holding_row(6, "2024-02-30", "A-1", "5"),
    ]
    staged_df = make_table_df(spark, STG_HOLDINGS, rows)
    states = values(
        staging.clean_staging(staged_df, HOLDING_STAGING, None, RUN),
        "row_id",
        "row_state",
    )
    assert [state for _, state in states] == ["D", None, None, "E", "E", "E"]
    loadable_df = staging.loadable_rows(staged_df, HOLDING_STAGING, None, RUN)
    assert values(loadable_df, "account_number") == [("A-1  ",), ("x" * 20 + " ",)]
    assert values(
        staging.latest_pending_date(staged_df, HOLDING_STAGING, None, RUN)
    ) == [(day("2024-02-05"),)]


def test_dash_placeholder_becomes_null_only_in_staff_columns(spark):
    row = {
        "row_id": 1,
        "entity_id": "1",
        "account_name": "-",
        "pcs": " - ",
        "market_leader": " A-B ",
    }
    typed_df = staging.typed_fields(
        make_table_df(spark, STG_ACCOUNTS, [row]), ACCOUNT_STAGING
    )
    assert values(typed_df, "account_name", "pcs", "market_leader") == [
        ("-", None, " A-B ")
    ]


@pytest.mark.parametrize(
    ("retention", "kept"),
    [
        (" 2", [1]),
        ("never", [1, 2]),
        (None, [1, 2]),
        (str(2**62), [1, 2]),
        (str(-(2**62)), []),
    ],
)
def test_purge_keeps_row_exactly_at_retention_cutoff(spark, retention, kept):
    cutoff = RUN.now - timedelta(days=2)
    rows = [
        {"row_id": 1, "created_at": cutoff},
        {"row_id": 2, "created_at": cutoff - timedelta.resolution},
    ]
    lookups_df = make_table_df(
        spark, LOOKUPS, [lookup_row("RETENTION", "Accounts ", retention)]
    )
    retention_days = staging.retention_days(lookups_df, ACCOUNT_STAGING)
    remaining_df = staging.purge_expired(
        make_table_df(spark, STG_ACCOUNTS, rows), retention_days, RUN
    )
    assert [row_id for (row_id,) in values(remaining_df, "row_id")] == kept


def test_purge_removes_expired_rows_and_leaves_others_unchanged(warehouse_with):
    expired_ts = RUN.now - timedelta(days=9)
    warehouse = warehouse_with(
        lookups=[lookup_row("Retention", "accounts", "5")],
        stg_accounts=[
            {"row_id": 1, "created_at": expired_ts},
            {"row_id": 2},
            {"row_id": 3, "row_state": "I"},
        ],
    )
    rows_before = values(warehouse.read(STG_ACCOUNTS))
    assert set(purge_staging(warehouse, RUN)) == {
        PurgeResult("stg_accounts", "pending", 5, rows_purged=1, rows_kept=1),
        PurgeResult("stg_accounts", "I", 5, rows_purged=0, rows_kept=1),
    }
    assert values(warehouse.read(STG_ACCOUNTS)) == rows_before[1:]


def test_cast_failure_profile_counts_overflows_and_handles_empty_table(spark):
    prices = [None, "1", "1e30", "-", "1e30", "-"]
    staged_df = make_table_df(
        spark,
        STG_HOLDINGS,
        [{"row_id": n, "price": text} for n, text in enumerate(prices)],
    )
    report_df = profile_cast_failures(staged_df, HOLDING_STAGING).filter(
        "column_name = 'price'"
    )
    assert values(report_df) == [("stg_holdings", "price", 1, 1, 4, "-")]
    empty_report_df = profile_cast_failures(staged_df.limit(0), HOLDING_STAGING).drop(
        "table_name", "column_name"
    )
    assert values(empty_report_df) == [(0, 0, 0, None)] * 6
