"""Test streaming queries across restarts with late, duplicate and out-of-order input."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nightbook import Warehouse
from nightbook.jobs.ledger import apply_status_updates
from nightbook.operators.flatten import ACCOUNT_LAYOUT, HOLDING_LAYOUT
from nightbook.plans.ledger import stream_ledger_driven_loads
from nightbook.plans.ledger_sql import APPLY_STATUS_UPDATES, IMPORT_DOWNLOADED_LOADS
from nightbook.schemas import (
    ACCOUNTS,
    APPLIED_UPDATES,
    CALENDAR_DAYS,
    DOWNLOAD_MATCHES,
    FEED_FILES,
    FILE_LOG,
    HOLDINGS,
    HOURLY_STATUS_COUNTS,
    LOADS,
    REFUSED_UPDATES,
    SHIFT_REQUESTS,
    STATUS_UPDATES,
    STG_ACCOUNTS,
    STG_SESSIONS,
)
from nightbook.session import get_shared_folder
from nightbook.sources.folders import Folder
from nightbook.sources.tables import stream_table
from nightbook.streaming import feed_cycle, stalls, statuses
from nightbook.streaming.batches import start_batch_stream
from nightbook.streaming.calendars import stream_calendar_refresh
from nightbook.streaming.downloads import stream_match_downloads
from nightbook.streaming.files import incremental_load
from nightbook.streaming.trade_dates import stream_trade_date_add
from tests.builders import (
    EARLIER_TIMESTAMP,
    RUN,
    account_document,
    calendar_rows,
    day,
    holding_row,
    holding_document,
    write_landing_file,
    load,
    reopen_warehouse,
    session,
    make_table_df,
    update,
    values,
    write_tables,
)
from tests.comparison import run_sql


def clock():
    return RUN


def at(hour, minute=0):
    return datetime(2024, 2, 6, hour, minute)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a helper that appends rows to a table's source directory and reads it as a stream."""

    def append_and_stream(table, rows):
        write_tables(tmp_path, **{table.name: rows})
        return stream_table(spark, str(tmp_path), table)

    return append_and_stream


def test_batch_replayed_after_commit_is_skipped(warehouse_with, arriving, monkeypatch):
    warehouse = warehouse_with()
    updates = arriving(STATUS_UPDATES, [update(1, 1, 20)])
    publish_text = Folder.publish_text

    def publish_then_fail(*args):
        publish_text(*args)
        raise InterruptedError

    def run_stream():
        reopened = reopen_warehouse(warehouse)
        query = start_batch_stream(
            reopened,
            "copy",
            updates,
            lambda batch: reopened.append(STATUS_UPDATES, batch),
        )
        query.awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        run_stream()
    run_stream()
    assert values(reopen_warehouse(warehouse).read(STATUS_UPDATES), "update_id") == [
        (1,)
    ]


def test_late_file_reactivates_missing_account(warehouse_with, tmp_path):
    warehouse = warehouse_with(
        accounts=[{"entity_id": entity_id} for entity_id in (1, 2, 3)]
    )

    def ingest_files(*files):
        for file in files:
            write_landing_file(tmp_path, *file)
        incremental_load(
            reopen_warehouse(warehouse), clock, str(tmp_path), ACCOUNT_LAYOUT
        ).awaitTermination()
        return values(
            reopen_warehouse(warehouse).read(ACCOUNTS),
            "entity_id",
            "account_name",
            "active",
        )

    initial_rows = ingest_files((2, 5, account_document(newest=1, resent=3, joins=4)))
    assert initial_rows == [
        (1, "newest", True),
        (2, None, False),
        (3, "resent", True),
        (4, "joins", True),
    ]
    final_rows = ingest_files(
        (2, 4, account_document(lower_file=1, late=2)),
        (2, 6, account_document(resent=3)),
        (1, 9, account_document(older_export=1, also_older=2)),
        (3, 7, "made-up reply that is not JSON"),
    )
    assert final_rows == [
        (1, "newest", True),
        (2, "late", True),
        (3, "resent", False),
        (4, "joins", True),
    ]
    assert values(
        reopen_warehouse(warehouse).read(FILE_LOG).filter("NOT readable"), "file_id"
    ) == [(7,)]


def test_holdings_keep_all_files_of_latest_export_per_date(warehouse_with, tmp_path):
    warehouse = warehouse_with(
        holdings=[
            holding_row("2024-01-31", "kept", 9),
            holding_row("2024-02-01", "gone", 9),
        ]
    )
    batches = [
        [
            (3, 5, holding_document("A", "2024-02-01", {1: 5})),
            (3, 6, holding_document("restated", "2024-02-02", {1: 6})),
        ],
        [
            (3, 4, holding_document("a ", "2024-02-01", {1: 4, 2: 4})),
            (2, 9, holding_document("too old", "2024-02-01", {1: 9})),
            (4, 1, holding_document("B", "2024-02-02", {3: 1})),
        ],
    ]
    for files in batches:
        for file in files:
            write_landing_file(tmp_path, *file)
        incremental_load(
            reopen_warehouse(warehouse), clock, str(tmp_path), HOLDING_LAYOUT
        ).awaitTermination()
    holdings = values(
        reopen_warehouse(warehouse).read(HOLDINGS),
        "entity_id",
        "account_number",
        "quantity",
    )
    assert holdings == [(1, "A", 5), (2, "a ", 4), (3, "B", 1), (9, "kept", None)]


def test_calendar_refresh_window_spans_sessions_from_all_batches(
    warehouse_with, arriving
):
    warehouse = warehouse_with(calendar_days=calendar_rows("2024-01-08", "2024-01-12"))
    batches = [
        [session(5, "2024-01-11", market_close="13:00:00")],
        [
            session(1, "2024-01-09"),
            session(2, "20240111"),
            session(9, "2024-01-10", active=False),
        ],
    ]
    for rows in batches:
        stream_calendar_refresh(
            reopen_warehouse(warehouse), clock, arriving(STG_SESSIONS, rows)
        ).awaitTermination()
    days = values(
        reopen_warehouse(warehouse).read(CALENDAR_DAYS),
        "as_of_date",
        "market_close",
        "day_offset",
    )
    expected = [
        ("16:00:00", 1),
        ("16:00:00", 2),
        (None, 2),
        ("13:00:00", 3),
        ("16:00:00", 4),
    ]
    assert [row[1:] for row in days] == expected


def test_shift_requests_are_processed_exactly_once(spark, arriving, tmp_path):
    calendar_df = make_table_df(
        spark, CALENDAR_DAYS, calendar_rows("2024-02-01", "2024-02-09")
    )
    path = str(tmp_path / "answers")
    checkpoint = str(tmp_path / "checkpoint")
    valid_request = {
        "request_id": 1,
        "shift_unit": "D",
        "shift_size": 1,
        "ref_date": day("2024-02-02"),
        "calendar_id": 1,
    }
    for request in (valid_request, {"request_id": 2}):
        stream_trade_date_add(
            arriving(SHIFT_REQUESTS, [request]), calendar_df, path, checkpoint
        ).awaitTermination()
    assert values(spark.read.parquet(path), "request_id", "result_date") == [
        (1, day("2024-02-05")),
        (2, None),
    ]


def test_late_or_duplicate_update_does_not_revert_load_status(warehouse_with, arriving):
    warehouse = warehouse_with(loads=[load(1, 10), load(2, 10, on="2024-02-05")])
    completed = update(5, 1, 50, details="12")
    for rows in (
        [completed, completed],
        [completed, update(2, 1, 20, sent_at=at(9)), update(7, 1, 10)],
    ):
        updates = arriving(STATUS_UPDATES, rows)
        statuses.stream_status_updates(
            reopen_warehouse(warehouse), clock, updates
        ).awaitTermination()
    warehouse = reopen_warehouse(warehouse)
    columns = "load_id", "status_code", "details", "last_update_id", "updates_applied"
    assert values(warehouse.read(LOADS), *columns) == [
        (1, 50, "12", 5, 2),
        (2, 10, None, None, None),
    ]
    assert values(warehouse.read(REFUSED_UPDATES), "update_id", "outcome") == [
        (7, "back_to_queued")
    ]
    assert not warehouse.exists(APPLIED_UPDATES)


@pytest.mark.parametrize("published", [False, True])
def test_restarted_stream_matches_batch_on_out_of_order_duplicate_updates(
    spark, warehouse_with, tmp_path, monkeypatch, published
):
    rng = random.Random(1)
    loads = [load(n, 10, on=f"2024-02-0{n % 3 + 1}") for n in range(20)]
    updates = [
        update(n, rng.randrange(24), rng.choice([10, 20, 30, 50, 70]), details=str(n))
        for n in range(150)
    ]
    stream_warehouse = warehouse_with(loads=loads)
    batch_warehouse = warehouse_with(loads=loads, status_updates=updates)
    events = rng.sample(updates * 2, 300)
    for start in range(0, 300, 100):
        write_tables(tmp_path, status_updates=events[start : start + 100])
    stream = stream_table(spark, str(tmp_path), STATUS_UPDATES, 1)
    publish_text = Folder.publish_text

    def fail_on_second_batch(folder, name, text):
        is_second_batch = '"stream status_updates": 1' in text
        if published or not is_second_batch:
            publish_text(folder, name, text)
        if is_second_batch:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", fail_on_second_batch)
        statuses.stream_status_updates(
            stream_warehouse, clock, stream
        ).awaitTermination()
    stream_warehouse = reopen_warehouse(stream_warehouse)
    query = statuses.stream_status_updates(stream_warehouse, clock, stream)
    query.awaitTermination()

    apply_status_updates(batch_warehouse, RUN)
    assert values(stream_warehouse.read(LOADS)) == values(batch_warehouse.read(LOADS))
    rejected_df = batch_warehouse.read(APPLIED_UPDATES).filter("outcome <> 'accepted'")
    assert values(stream_warehouse.read(REFUSED_UPDATES)) == values(rejected_df)
    assert query.lastProgress.stateOperators[0].numRowsTotal == len(updates)


def test_download_match_is_updated_when_file_or_status_arrives_late(
    warehouse_with, arriving
):
    warehouse = warehouse_with(
        loads=[
            load(1, 30, details="stored", active=False),
            load(2, 20),
            load(3, 50),
            load(4, 30),
        ]
    )

    def run_matching(updates, *files):
        file_rows = [
            dict(zip(("file_path", "file_id", "load_id", "received_at"), file))
            for file in files
        ]
        streams = arriving(STATUS_UPDATES, updates), arriving(FEED_FILES, file_rows)
        stream_match_downloads(reopen_warehouse(warehouse), *streams).awaitTermination()
        return values(
            reopen_warehouse(warehouse).read(DOWNLOAD_MATCHES).drop("seen_on")
        )

    reported = update(1, 2, 30, details="late", sent_at=at(9))
    first_batch = [
        reported,
        reported,
        update(2, 404, 30, details="unknown load"),
        update(3, 2, 30, details=None),
    ]
    assert run_matching(first_batch, ("early", 7, 2, at(8)), ("old", 8, 3, at(8))) == [
        ("early", 0, None, None, 7, at(8), "unreported"),
        ("late", 1, 2, at(9), None, None, "no_file"),
        ("old", 0, None, None, 8, at(8), "handled"),
        ("stored", 1, 1, EARLIER_TIMESTAMP, None, None, "no_file"),
    ]
    next_year = at(9) + timedelta(days=365)
    second_batch = [
        reported,
        update(4, 3, 30, details="early"),
        update(5, 2, 30, details="stored", sent_at=at(1)),
    ]
    assert run_matching(
        second_batch, ("late", 9, None, next_year), ("old", 6, None, at(9))
    ) == [
        ("early", 1, 3, None, 7, at(8), "matched"),
        ("late", 1, 2, at(9), 9, next_year, "matched"),
        ("old", 0, None, None, 8, at(8), "handled"),
        ("stored", 2, 1, EARLIER_TIMESTAMP, None, None, "no_file"),
    ]


def test_hourly_counts_deduplicate_updates_and_use_event_time(warehouse_with, arriving):
    warehouse = warehouse_with(loads=[load(1, 10)])
    completed = update(1, 1, 50, sent_at=at(9, 59))
    last_month = at(9) - timedelta(days=30)
    late_updates = [
        update(2, 404, 50, sent_at=at(9)),
        update(3, 1, 99, sent_at=last_month),
        update(4, 1, 99),
    ]
    for rows in ([completed], [completed, *late_updates]):
        updates = arriving(STATUS_UPDATES, rows)
        statuses.stream_hourly_status_counts(
            reopen_warehouse(warehouse), updates
        ).awaitTermination()
    counts = values(reopen_warehouse(warehouse).read(HOURLY_STATUS_COUNTS))
    assert counts == [(last_month, 1, 0, 0, 1), (at(9), 2, 1, 1, 0)]


def test_late_update_retracts_or_corrects_stall(warehouse_with, arriving):
    warehouse = warehouse_with(loads=[load(1, 10), load(2, 10, on="2024-02-05")])

    def detect_stalls(*rows):
        stalls.stream_stalled_loads(
            reopen_warehouse(warehouse), arriving(STATUS_UPDATES, rows)
        ).awaitTermination()
        return values(
            stalls.read_stalls(reopen_warehouse(warehouse), RUN.now),
            "update_id",
            "resumed_at",
        )

    posted = update(1, 1, 20, sent_at=at(9, 30))
    imported = update(3, 1, 40, sent_at=at(11, 30))
    assert detect_stalls(posted, imported, update(9, 2, 20, sent_at=at(18))) == [
        (1, at(11, 30)),
        (3, None),
    ]
    late_updates = update(2, 1, 30, sent_at=at(10, 30)), update(
        4, 1, 50, sent_at=at(12, 31)
    )
    assert detect_stalls(posted, *late_updates) == [(3, at(12, 31))]
    assert values(
        stalls.read_stalls(reopen_warehouse(warehouse), at(19, 1)), "update_id"
    ) == [(3,), (9,)]


def test_feed_cycle_handles_updates_and_files_in_either_order(warehouse_with, arriving):
    warehouse = warehouse_with(
        feeds=[
            {
                "feed_id": 1,
                "import_step": "import_accounts",
                "load_step": "load_accounts",
            }
        ],
        loads=[load(load_id, 20) for load_id in (1, 2, 3)],
        accounts=[{"entity_id": 1}, {"entity_id": 2}],
    )

    def run_feed_cycle(downloaded_load_ids, file_texts):
        updates = [update(n, n, 30, details=f"branch-{n}") for n in downloaded_load_ids]
        files = [
            {
                "file_id": n,
                "file_path": f"branch-{n}",
                "kind": "accounts",
                "exported_at": at(17),
                "file_text": text,
            }
            for n, text in file_texts.items()
        ]
        streams = arriving(STATUS_UPDATES, updates), arriving(FEED_FILES, files)
        feed_cycle.stream_feed_cycle(
            reopen_warehouse(warehouse), clock, *streams
        ).awaitTermination()
        return values(reopen_warehouse(warehouse).read(LOADS), "load_id", "status_code")

    early_files = {1: account_document(north=1), 3: "made-up reply that is not JSON"}
    assert run_feed_cycle([1, 2], early_files) == [(1, 50), (2, 30), (3, 20)]
    assert run_feed_cycle([1, 3], {2: account_document(south=2, new=3)}) == [
        (1, 50),
        (2, 50),
        (3, 99),
    ]

    warehouse = reopen_warehouse(warehouse)
    accounts = values(warehouse.read(ACCOUNTS), "entity_id", "account_name", "active")
    assert accounts == [(1, "north", True), (2, "south", True), (3, "new", True)]
    assert values(feed_cycle.summarize_work_per_load(warehouse)) == [
        (1, 2, 1, 1),
        (2, 2, 2, 2),
        (3, 1, None, None),
    ]


def test_feed_cycle_respects_load_step_and_date_per_feed(warehouse_with, arriving):
    holdings_feed = {"import_step": "import_holdings", "load_step": "load_holdings"}
    warehouse = warehouse_with(
        feeds=[
            {"feed_id": 1, "import_step": "import_accounts"},
            {
                "feed_id": 2,
                "import_step": "import_accounts",
                "load_step": "load_accounts",
            },
            {
                "feed_id": 3,
                **holdings_feed,
                "load_parameter": "date",
                "calendar_id": 1,
                "relative_end": -1,
            },
            {"feed_id": 4, **holdings_feed},
        ],
        loads=[load(n, 20, feed_id) for n, feed_id in enumerate([1, 2, 3, 3, 4])],
        calendar_days=calendar_rows("2024-01-29", "2024-02-09"),
        accounts=[{"entity_id": 1}],
        holdings=[holding_row("2024-01-31", "stored", 1)],
    )
    file_texts = [
        account_document(without_load_step=2),
        '{"errors": []}',
        holding_document("wrong date", "2024-01-31", {1: 1}),
        holding_document("own date", "2024-02-05", {1: 1, 2: 1}).replace(
            "02-05", "01-31", 1
        ),
        holding_document("latest date", "2024-02-02", {1: 1, 2: 1}).replace(
            "02-02", "01-31", 1
        ),
    ]
    files = [
        {
            "file_id": n,
            "file_path": str(n),
            "exported_at": at(17),
            "file_text": file_texts[n],
        }
        for n in range(5)
    ]
    updates = [update(n, n, 30, details=str(n)) for n in range(5)]
    streams = arriving(STATUS_UPDATES, updates), arriving(FEED_FILES, files)

    feed_cycle.stream_feed_cycle(warehouse, clock, *streams).awaitTermination()

    assert values(warehouse.read(LOADS), "load_id", "status_code", "details") == [
        (0, 40, "1"),
        (1, 99, "Nothing to load"),
        (2, 99, "Nothing to load"),
        (3, 50, "1"),
        (4, 50, "1"),
    ]
    assert values(warehouse.read(ACCOUNTS), "entity_id", "active") == [(1, True)]
    assert values(warehouse.read(STG_ACCOUNTS), "row_state") == [(None,)]
    assert values(warehouse.read(HOLDINGS), "as_of_date", "account_number") == [
        (day("2024-01-31"), "stored"),
        (day("2024-02-02"), "latest date"),
        (day("2024-02-05"), "own date"),
    ]


def test_feed_cycle_imports_every_load_with_importable_file(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    importable_sql = f"""
        WITH updated AS ({APPLY_STATUS_UPDATES})
        SELECT load_id, rows_imported, load_step IN ('load_accounts', 'load_holdings') IS TRUE AS has_step
        FROM (WITH loads AS (SELECT * FROM updated) SELECT * FROM ({IMPORT_DOWNLOADED_LOADS})) imported
        JOIN loads USING (load_id) JOIN feeds USING (feed_id)
        WHERE imported.status_code = 40 ORDER BY load_id"""
    expected = [
        tuple(row.values()) for row in run_sql(importable_sql, data_dir).to_pylist()
    ]
    imported_df = stream_ledger_driven_loads(spark, data_dir).filter(
        "rows_imported IS NOT NULL"
    )
    assert (
        values(
            imported_df.selectExpr(
                "load_id", "rows_imported", "status_code > 40 AS ended"
            )
        )
        == expected
    )
    assert not imported_df.filter("status_code = 50").isEmpty()
    assert imported_df.filter(
        "(status_code = 50) <> coalesce(rows_processed BETWEEN 1 AND rows_imported, false)"
    ).isEmpty()


def count_rows_written(root, table):
    return sum(
        pq.read_metadata(file).num_rows
        for file in (root / "changes" / table.name).rglob("*.parquet")
    )


def count_folders_read(warehouse, table):
    return len({Path(file).parent for file in warehouse.read(table).inputFiles()})


def test_small_update_batch_rewrites_only_affected_date_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "firm"))
    num_batches = 5
    loads = [load(n, 10, on=f"2024-01-{n // 100 + 1:02}") for n in range(2000)]
    warehouse.overwrite(LOADS, make_table_df(spark, LOADS, loads))
    for n in range(num_batches):
        write_tables(tmp_path, status_updates=[update(n, n * 150, 20)])
    temp_entries_before = Folder(spark, get_shared_folder(spark)).names()

    updates = stream_table(spark, str(tmp_path), STATUS_UPDATES, files_per_batch=1)
    statuses.stream_status_updates(warehouse, clock, updates).awaitTermination()

    assert values(
        reopen_warehouse(warehouse).read(LOADS).groupBy("status_code").count()
    ) == [(10, 2000 - num_batches), (20, num_batches)]
    assert count_rows_written(tmp_path / "firm", LOADS) - 2000 == 100 * num_batches
    assert count_folders_read(warehouse, LOADS) == 20
    assert Folder(spark, get_shared_folder(spark)).names() == temp_entries_before


@pytest.mark.parametrize(
    "layout, table", [(ACCOUNT_LAYOUT, ACCOUNTS), (HOLDING_LAYOUT, HOLDINGS)]
)
def test_additional_export_files_upsert_without_modifying_other_rows(
    spark, tmp_path, layout, table
):
    warehouse = Warehouse(spark, str(tmp_path / "firm"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_id, entity_ids in enumerate([range(500), [500], [7, 501]]):
        accounts_json = account_document(**{f"account {n}": n for n in entity_ids})
        holdings_json = holding_document(
            "A", "2024-02-05", dict.fromkeys(entity_ids, 1)
        )
        write_landing_file(
            landing_dir,
            5,
            file_id,
            accounts_json if table is ACCOUNTS else holdings_json,
        )
        run = replace(RUN, now=RUN.now + timedelta(days=file_id))
        incremental_load(
            warehouse, lambda: run, str(landing_dir), layout
        ).awaitTermination()
    assert values(warehouse.read(table), "entity_id", "active") == [
        (n, True) for n in range(502)
    ]
    assert values(
        warehouse.read(table).filter("day(modified_at) > 6"), "entity_id"
    ) == [(7,), (500,), (501,)]
    assert count_rows_written(tmp_path / "firm", layout.staging.table) == 2 * 503
