from datetime import timedelta

import pytest

from nightbook.jobs import daily, feed_steps
from nightbook.jobs.ledger import (
    apply_status_updates,
    queue_loads,
    write_ledger_changes,
)
from nightbook.operators import ledger, statuses
from nightbook.reports.ledger import step_durations
from nightbook.schemas import (
    APPLIED_UPDATES,
    CALENDAR_DAYS,
    FEEDS,
    HOLDINGS,
    LOADS,
    STATUS_UPDATES,
    STG_ACCOUNTS,
)
from nightbook.sources.tables import SchemaError
from nightbook.sources.warehouse import Warehouse
from tests.builders import (
    EARLIER_TIMESTAMP,
    RUN,
    account_document,
    calendar_rows,
    day,
    make_df,
    load,
    reopen_warehouse,
    session,
    staged_holding_row,
    make_table_df,
    update,
    values,
    write_tables,
)

CALENDAR_ROWS = calendar_rows("2024-01-29", "2024-02-09") + calendar_rows(
    "2024-02-06", "2024-02-06", ["2024-02-06"], 2
)


def feed_row(feed_id, **overrides):
    schedule = {"calendar_id": 1, "start_time": "06:00:00.000"}
    return {"feed_id": feed_id, "feed_name": f"Feed {feed_id}", **schedule, **overrides}


SCHEDULED_FEEDS = [
    feed_row(1),
    feed_row(2, start_time="19:00:00.000"),
    feed_row(3, start_time=None),
    feed_row(4, calendar_id=2),
    feed_row(5, calendar_id=None),
    feed_row(6),
    feed_row(7),
    feed_row(8, active=False),
]
EARLIER_LOADS = [
    load(1, 50, 6),
    load(2, 99, 7),
    load(3, 50, 7, active=False),
    load(4, 50, 1, on="2024-02-05"),
]


@pytest.mark.parametrize(
    ("options", "due"),
    [
        ({}, [1, 7]),
        ({"as_of_date": day("2024-02-06")}, [1, 2, 3, 4, 5, 7]),
        ({"as_of_date": day("2024-02-05")}, [2, 3, 4, 5, 6, 7]),
        ({"force": True}, [1, 2, 3, 4, 5, 6, 7]),
        ({"feed_id": 7}, [7]),
        ({"feed_name": "FEED 1 "}, [1]),
        ({"feed_id": 7, "feed_name": "Feed 1"}, []),
    ],
)
def test_due_loads_selects_expected_feeds(spark, options, due):
    tables = (
        (FEEDS, SCHEDULED_FEEDS),
        (LOADS, EARLIER_LOADS),
        (CALENDAR_DAYS, CALENDAR_ROWS),
    )
    due_df = ledger.due_loads(
        *(make_table_df(spark, *table) for table in tables), RUN, **options
    )
    assert [feed_id for (feed_id,) in values(due_df, "feed_id")] == due


def test_queue_loads_is_idempotent(warehouse_with):
    warehouse = warehouse_with(
        feeds=SCHEDULED_FEEDS, loads=EARLIER_LOADS, calendar_days=CALENDAR_ROWS
    )
    assert values(queue_loads(warehouse, RUN).rows, "load_id", "feed_id") == [
        (5, 1),
        (6, 7),
    ]
    assert queue_loads(warehouse, RUN).count == 0
    assert reopen_warehouse(warehouse).read(LOADS).count() == 6


def test_open_loads_include_next_step_and_argument(spark):
    steps = {
        "relative_end": -1,
        "import_step": "import",
        "load_step": "load",
        "load_parameter": "day",
    }
    feeds = [
        feed_row(
            1,
            relative_start=-2,
            request_template="__StartDate__..__EndDate__/__EndDate__",
            **steps,
        ),
        feed_row(2, relative_end=0, request_template="__EndDate__"),
    ]
    loads = [
        load(code, code, details="as stored") for code in (10, 20, 30, 40, 50, 70, 99)
    ]
    loads += [
        load(1, 10, 2),
        load(2, 40, 2),
        load(3, 10, 404),
        load(4, 10, active=False),
    ]
    tables = (
        make_table_df(spark, LOADS, loads),
        make_table_df(spark, FEEDS, feeds),
        make_table_df(spark, CALENDAR_DAYS, CALENDAR_ROWS),
    )

    assert values(
        ledger.render_parameters(ledger.open_loads(*tables)),
        "load_id",
        "next_step",
        "argument",
    ) == [
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (10, None, "2024-02-02..2024-02-05/2024-02-05"),
        (20, None, "as stored"),
        (30, "import", "as stored"),
        (40, "load", "2024-02-05"),
    ]
    assert values(ledger.open_loads(*tables, feed_id=2, status_code=40), "load_id") == [
        (2,)
    ]
    assert values(
        ledger.open_loads(*tables, load_id=3), "feed_name", "status_name"
    ) == [(None, "Queued")]


def test_status_update_validation_reports_each_rejection_reason(spark):
    cases = [
        (update(0, 404, None), None, "no_status"),
        (update(1, 1, 70), None, "unknown_status"),
        (update(2, 1, 20, status_name="Error"), None, "unknown_status"),
        (update(3, 1, 20, status_name=""), None, "unknown_status"),
        (update(4, 404, None, status_name="queued"), 10, "back_to_queued"),
        (update(5, 404, 40, details="2147483648"), 40, "bad_details"),
        (update(6, 404, 30), 30, "unknown_load"),
        (update(7, None, 30), 30, "unknown_load"),
        (update(8, 1, 99, status_name="ERROR  ", details=None), 99, "accepted"),
    ]
    updates_df = make_table_df(spark, STATUS_UPDATES, [row for row, _, _ in cases] * 2)
    validated_df = statuses.validate_status_updates(
        updates_df, make_table_df(spark, LOADS, [load(1, 50, active=False)])
    )
    expected = [(row["update_id"], target, outcome) for row, target, outcome in cases]
    assert values(validated_df, "update_id", "target_status", "outcome") == expected


def test_latest_accepted_update_is_applied_exactly_once(spark, warehouse_with, caplog):
    updates = [
        update(1, 1, 50),
        update(2, 1, 30, details=None),
        update(3, 1, 10),
        update(4, 404, 30),
    ]
    warehouse = warehouse_with(
        loads=[load(1, 40, details="7"), load(2, 10)], status_updates=updates
    )
    columns = "load_id", "status_code", "details", "modified_by"

    assert apply_status_updates(warehouse, RUN) == 1
    assert values(warehouse.read(LOADS), *columns) == [
        (1, 30, None, "loader"),
        (2, 10, None, "earlier"),
    ]
    assert "refused updates" in caplog.text

    write_ledger_changes(
        warehouse, RUN, make_df(spark, "load_id bigint, status_code int", [(1, 40)])
    )
    assert apply_status_updates(warehouse, RUN) == 0
    assert values(warehouse.read(LOADS), *columns) == [
        (1, 40, None, "loader"),
        (2, 10, None, "earlier"),
    ]
    outcomes = values(warehouse.read(APPLIED_UPDATES), "update_id", "outcome")
    assert outcomes == [
        (1, "accepted"),
        (2, "accepted"),
        (3, "back_to_queued"),
        (4, "unknown_load"),
    ]


def test_step_durations_of_skewed_load_are_computed_across_partitions(spark):
    sent_times = [
        EARLIER_TIMESTAMP + timedelta(seconds=n * (n + 1) // 2, microseconds=-n)
        for n in range(201)
    ]
    updates_df = make_table_df(
        spark,
        STATUS_UPDATES,
        [update(-n, 1, 20, sent_at=time) for n, time in enumerate(sent_times)],
    )
    durations_df = step_durations(
        updates_df, make_table_df(spark, LOADS, [load(1, 10)])
    )
    assert values(durations_df) == [
        (EARLIER_TIMESTAMP.date(), 20, 20, 200, 99, 189, 199)
    ]


def test_import_downloaded_loads_is_idempotent(warehouse_with):
    # The truncated file is synthetic test data.
    texts = {
        "good": account_document(first=1, second=2),
        "cut": '{"data": {',
        "empty": "{}",
    }
    warehouse = warehouse_with(
        feeds=[
            feed_row(1, import_step="import_accounts", active=False),
            feed_row(2, import_step="import_fees"),
        ],
        loads=[
            load(n, 30, details=path)
            for n, path in enumerate(["good", "good", "cut", "empty", "GOOD"])
        ]
        + [load(9, 30, 2, details="good")],
        feed_files=[
            {
                "file_id": n,
                "file_path": path,
                "kind": "holdings",
                "exported_at": EARLIER_TIMESTAMP,
                "file_text": text,
            }
            for n, (path, text) in enumerate(texts.items())
        ],
    )
    assert feed_steps.import_downloaded_loads(warehouse, RUN).count() == 5
    assert feed_steps.import_downloaded_loads(warehouse, RUN).count() == 0
    assert values(warehouse.read(LOADS), "load_id", "status_code", "details") == [
        (0, 40, "2"),
        (1, 40, "2"),
        (2, 99, "File is not valid JSON"),
        (3, 40, "0"),
        (4, 99, "File not found"),
        (9, 30, "good"),
    ]
    staged = values(warehouse.read(STG_ACCOUNTS), "row_id", "entity_id", "row_state")
    assert staged == [(1, "1", None), (2, "2", None), (3, "1", None), (4, "2", None)]


def stop(*_):
    raise InterruptedError("stopped by the test")


def test_complete_imported_loads_resumes_after_interruption(
    warehouse_with, monkeypatch
):
    dated_load_config = {"load_step": "load_holdings", "load_parameter": "day"}
    warehouse = warehouse_with(
        calendar_days=CALENDAR_ROWS,
        feeds=[
            feed_row(1, load_step="load_accounts"),
            feed_row(2, load_step="load_holdings"),
            feed_row(3, relative_end=-2, **dated_load_config),
            feed_row(4, relative_end=-3, **dated_load_config),
            feed_row(5, **dated_load_config),
        ],
        loads=[load(n, 40, n) for n in range(1, 6)],
        stg_accounts=[{"row_id": 1, "entity_id": "1"}],
        stg_holdings=[
            staged_holding_row(n, f"2024-02-0{d}", "A", str(n))
            for n, d in enumerate([2, 5, 5])
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feed_steps, "load_holdings", stop)
        feed_steps.complete_imported_loads(warehouse, RUN)

    warehouse = reopen_warehouse(warehouse)
    assert feed_steps.complete_imported_loads(warehouse, RUN).count() == 4
    assert values(warehouse.read(LOADS), "load_id", "status_code", "details") == [
        (1, 50, "1"),
        (2, 50, "2"),
        (3, 50, "1"),
        (4, 99, "Nothing to load"),
        (5, 99, "Nothing to load"),
    ]


def test_restarted_daily_cycle_skips_completed_jobs(warehouse_with, monkeypatch):
    warehouse = warehouse_with(
        stg_sessions=[session(1, "2024-02-06")],
        stg_accounts=[{"row_id": 1, "entity_id": "1"}],
        stg_holdings=[
            staged_holding_row(1, "2024-02-02", "A", "1"),
            staged_holding_row(2, "2024-02-05", "A", "1"),
        ],
        feeds=[feed_row(1)],
        loads=[load(1, 20)],
        status_updates=[update(1, 1, 99)],
    )
    expected_failure = pytest.raises(
        daily.StepFailedError, match="queue_due_loads failed: stopped"
    )
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(daily, "queue_loads", stop)
        daily.run_daily_cycle(warehouse, RUN)

    warehouse = reopen_warehouse(warehouse)
    results = daily.run_daily_cycle(warehouse, RUN)

    assert [(step.rows_affected, step.table_rows) for step in results] == [
        (1, 1)
    ] * 4 + [(1, 2)]
    assert values(warehouse.read(HOLDINGS), "as_of_date") == [(day("2024-02-05"),)]
    assert daily.run_daily_cycle(reopen_warehouse(warehouse), RUN) == results


def test_daily_cycle_validates_all_schemas_before_writing(spark, tmp_path):
    sources = write_tables(tmp_path, stg_sessions=[session(1, "2024-02-06")], loads=[])
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), sources | {"feeds": sources["loads"]}
    )
    with pytest.raises(
        SchemaError, match="feeds: feed_name should be string but is missing"
    ):
        daily.run_daily_cycle(warehouse, RUN)
    assert not reopen_warehouse(warehouse).exists(CALENDAR_DAYS)
