"""Tests for jobs on catalog tables: external readers and writers, and recovery after a failure or restart."""

import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from nightbook import Warehouse, cli
from nightbook.jobs import upkeep
from nightbook.jobs.accounts import load_accounts
from nightbook.jobs.calendars import refresh_calendars
from nightbook.jobs.holdings import DateLoadResult, load_holdings
from nightbook.jobs.ledger import apply_status_updates, queue_loads
from nightbook.jobs.upkeep import ColumnChange, NewColumn
from nightbook.operators.flatten import HOLDING_LAYOUT
from nightbook.schemas import (
    ACCOUNTS,
    FEEDS,
    HOLDINGS,
    LOADS,
    SHIFT_REQUESTS,
    STG_HOLDINGS,
)
from nightbook.sources.catalog import Database
from nightbook.sources.folders import Folder
from nightbook.streaming.files import incremental_load
from tests.builders import (
    RUN,
    calendar_rows,
    day,
    holding_row,
    holding_document,
    write_landing_file,
    load,
    physical_plan,
    reopen_warehouse,
    session,
    staged_holding_row,
    make_table_df,
    update,
    values,
)

DATES = THURSDAY, FRIDAY, MONDAY = "2024-02-01", "2024-02-02", "2024-02-05"


def run_sql_in_new_session(warehouse, statement):
    """Run a statement against the warehouse's database in a new Spark session and return the sorted rows."""
    new_session = warehouse.spark.newSession()
    new_session.catalog.setCurrentDatabase(warehouse.database)
    return sorted(map(tuple, new_session.sql(statement).collect()))


def get_table_folder(warehouse, table):
    return Path(
        Folder(warehouse.spark, f"{warehouse.root}/tables/{table.name}").bare_path
    )


def get_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def simulate_restart(warehouse):
    """Drop the catalog entries and reopen the warehouse, simulating a restart with an in-memory catalog."""
    for table in warehouse.spark.catalog.listTables(warehouse.database):
        if not table.isTemporary:
            warehouse.spark.sql(f"DROP TABLE {warehouse.database}.{table.name}")
    return reopen_warehouse(warehouse)


@pytest.fixture
def three_dates(named_warehouse_with):
    warehouse = named_warehouse_with(
        holdings=[holding_row(as_of, "A", n) for n, as_of in enumerate(DATES)],
        stg_holdings=[
            staged_holding_row(1, THURSDAY, "A", "10"),
            staged_holding_row(2, MONDAY, "A", "12"),
        ],
    )
    warehouse.name_tables(HOLDINGS, STG_HOLDINGS)
    return warehouse


def test_replaced_and_cleared_partitions_are_visible_to_sql_and_parquet_readers(
    three_dates,
):
    folder = get_table_folder(three_dates, HOLDINGS)
    thursday_mtimes = get_file_mtimes(folder / f"as_of_date={THURSDAY}")

    results = load_holdings(
        three_dates, RUN, [day(FRIDAY), day(MONDAY)], allow_empty=True
    )

    assert results == [
        DateLoadResult(day(FRIDAY), 1, 0, False),
        DateLoadResult(day(MONDAY), 1, 1, False),
    ]
    assert run_sql_in_new_session(three_dates, "SELECT entity_id FROM holdings") == [
        (0,),
        (12,),
    ]
    assert sorted(ds.dataset(folder).to_table()["entity_id"].to_pylist()) == [0, 12]
    assert run_sql_in_new_session(
        three_dates, "SELECT row_id, row_state FROM stg_holdings"
    ) == [(1, None), (2, "C")]
    assert (
        thursday_mtimes
        and get_file_mtimes(folder / f"as_of_date={THURSDAY}") == thursday_mtimes
    )
    assert "PartitionFilters: [isnotnull(as_of_date" in physical_plan(
        three_dates.read(HOLDINGS, [day(MONDAY)])
    )


def test_single_load_replaces_and_clears_multiple_partitions(three_dates):
    load_holdings(three_dates, RUN, [day(as_of) for as_of in DATES], allow_empty=True)
    assert run_sql_in_new_session(
        simulate_restart(three_dates), "SELECT entity_id FROM holdings"
    ) == [(10,), (12,)]


def test_load_interrupted_between_table_writes_resumes_same_date(
    three_dates, monkeypatch
):
    overwrite_day = Database.overwrite_day

    def interrupt_staging_write(database, table, partition_date, df):
        overwrite_day(
            database,
            table,
            partition_date,
            df.limit(0) if table.name == STG_HOLDINGS.name else df,
        )
        if table.name == STG_HOLDINGS.name:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Database, "overwrite_day", interrupt_staging_write)
        load_holdings(three_dates, RUN)
    assert run_sql_in_new_session(three_dates, "SELECT entity_id FROM holdings") == [
        (0,),
        (1,),
        (12,),
    ]

    restarted = simulate_restart(three_dates)
    assert load_holdings(restarted, RUN) == [DateLoadResult(day(MONDAY), 1, 1, False)]
    assert run_sql_in_new_session(
        restarted, "SELECT row_id, row_state FROM stg_holdings"
    ) == [(1, None), (2, "C")]
    assert load_holdings(restarted, RUN) == [DateLoadResult(day(THURSDAY), 1, 1, False)]
    assert load_holdings(restarted, RUN) == []


def test_temporary_files_from_aborted_insert_are_not_committed(three_dates):
    folder = get_table_folder(three_dates, HOLDINGS)
    partition = f"as_of_date={MONDAY}"
    shutil.copytree(
        folder / partition,
        folder / "_temporary" / "0" / "task_1_0000_m_000000" / partition,
    )
    load_holdings(three_dates, RUN)
    assert run_sql_in_new_session(three_dates, "SELECT entity_id FROM holdings") == [
        (0,),
        (1,),
        (12,),
    ]


@pytest.mark.parametrize(
    "table, ids, inserted",
    [(LOADS, [1, 1, 2], 0), (LOADS, [2, 2, 3], 1), (FEEDS, [1, 2], 2)],
)
def test_interrupted_append_is_applied_exactly_once_without_rewriting_files(
    spark, named_warehouse_with, monkeypatch, table, ids, inserted
):
    warehouse = named_warehouse_with(**{table.name: [load(1, 10, 1)]})
    append = Database.append
    warehouse.name_tables(table)
    mtimes_before = get_file_mtimes(get_table_folder(warehouse, table))

    def interrupt_append(database, target, df):
        append(database, target, df.limit(inserted))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Database, "append", interrupt_append)
        warehouse.append(
            table, make_table_df(spark, table, [load(n, 10, n) for n in ids])
        )

    assert values(warehouse.read(table), "feed_id") == [(n,) for n in [1, *ids]]
    assert run_sql_in_new_session(
        reopen_warehouse(warehouse), f"SELECT count(*) FROM {table.name}"
    ) == [(len(ids) + 1,)]
    assert (
        get_file_mtimes(get_table_folder(warehouse, table)).items()
        > mtimes_before.items()
    )


def test_failed_load_leaves_catalog_tables_unchanged(named_warehouse_with):
    warehouse = named_warehouse_with(
        holdings=[holding_row(MONDAY, "A", 1)],
        stg_holdings=[staged_holding_row(1, MONDAY, "A", "2", quantity="1e30")],
    )
    warehouse.name_tables(HOLDINGS, STG_HOLDINGS)
    mtimes_before = get_file_mtimes(get_table_folder(warehouse, HOLDINGS).parent)
    with pytest.raises(PySparkException, match="too large"):
        load_holdings(warehouse, RUN)
    assert (
        get_file_mtimes(get_table_folder(reopen_warehouse(warehouse), HOLDINGS).parent)
        == mtimes_before
    )


def test_externally_staged_rows_are_loaded_unless_in_wrong_partition(three_dates):
    upkeep.set_defaults(three_dates, STG_HOLDINGS, upkeep.AUDIT_DEFAULTS)
    insert = "INSERT INTO stg_holdings (row_id, as_of_date, account_number, entity_id, created_at_day)"
    run_sql_in_new_session(
        three_dates, f"{insert} VALUES (3, '{MONDAY}', 'A', '13', current_date())"
    )
    assert load_holdings(three_dates, RUN) == [DateLoadResult(day(MONDAY), 1, 2, False)]
    run_sql_in_new_session(
        three_dates, f"{insert} VALUES (4, '{MONDAY}', 'A', '14', NULL)"
    )
    with pytest.raises(
        PySparkException, match="created_at_day must be the day of created_at"
    ):
        load_holdings(three_dates, RUN)


def test_defaults_apply_to_sql_inserts_without_changing_existing_rows(
    named_warehouse_with,
):
    warehouse = named_warehouse_with(loads=[load(1, 50)])
    warehouse.name_tables(LOADS)
    mtimes_before = get_file_mtimes(get_table_folder(warehouse, LOADS))
    custom_defaults = {
        "DETAILS": "'Created'",
        "as_of_date": "DATE '2024-03-01'",
        "priority": "0",
    }
    upkeep.set_defaults(warehouse, LOADS, upkeep.AUDIT_DEFAULTS | custom_defaults)
    upkeep.set_defaults(warehouse, FEEDS, {"feed_name": "'none'"})
    skipped_columns = upkeep.add_columns(warehouse, FEEDS, [NewColumn("desk", "int")])
    assert skipped_columns == {"desk": "there is no such table"}
    assert get_file_mtimes(
        get_table_folder(warehouse, LOADS)
    ) == mtimes_before and not warehouse.exists(FEEDS)

    warehouse = simulate_restart(warehouse)
    ((before_inserts,),) = run_sql_in_new_session(warehouse, "SELECT localtimestamp()")
    run_sql_in_new_session(warehouse, "INSERT INTO loads (load_id) VALUES (2)")
    run_sql_in_new_session(
        warehouse,
        "INSERT INTO loads (load_id, details, active) VALUES (3, NULL, false)",
    )

    assert values(
        warehouse.read(LOADS), "load_id", "as_of_date", "details", "active"
    ) == [
        (1, day("2024-02-06"), None, True),
        (2, day("2024-03-01"), "Created", True),
        (3, day("2024-03-01"), None, False),
    ]
    _, (second_created_at,), (third_created_at,) = values(
        warehouse.read(LOADS), "created_at"
    )
    assert before_inserts < second_created_at < third_created_at


@pytest.mark.parametrize("default", ["'many'", "feed_id + 1", "not ( sql"])
def test_default_rejected_by_spark_is_not_committed(named_warehouse_with, default):
    warehouse = named_warehouse_with(loads=[load(1, 50)])
    with pytest.raises(PySparkException):
        upkeep.set_defaults(warehouse, LOADS, {"status_code": default})
    assert values(reopen_warehouse(warehouse).read(LOADS), "status_code") == [(50,)]


def test_new_table_populates_audit_columns_for_external_inserts(named_warehouse_with):
    warehouse = named_warehouse_with()
    assert upkeep.create_table(warehouse, RUN, SHIFT_REQUESTS, {"adjust": "-1"})
    run_sql_in_new_session(
        warehouse, "INSERT INTO shift_requests (request_id) VALUES (1)"
    )
    assert not upkeep.create_table(reopen_warehouse(warehouse), RUN, SHIFT_REQUESTS)
    query = "SELECT adjust, created_by = current_user(), modified_at IS NOT NULL, active FROM shift_requests"
    assert run_sql_in_new_session(warehouse, query) == [(-1, True, True, True)]


def test_columns_are_added_without_rewrite_and_survive_later_changes(three_dates):
    mtimes_before = get_file_mtimes(get_table_folder(three_dates, HOLDINGS))
    upkeep.add_columns(
        three_dates, HOLDINGS, [NewColumn("desk", "string", default="'main'")]
    )
    assert get_file_mtimes(get_table_folder(three_dates, HOLDINGS)) == mtimes_before
    run_sql_in_new_session(
        three_dates, "ALTER TABLE holdings ADD COLUMNS (lot DOUBLE DEFAULT 2.5)"
    )
    upkeep.set_defaults(three_dates, HOLDINGS, {"desk": "'new'"})

    warehouse = simulate_restart(three_dates)
    load_holdings(warehouse, RUN)
    assert (
        upkeep.alter_columns(warehouse, HOLDINGS, [ColumnChange("lot", "decimal(5,1)")])
        == {}
    )

    desks = {0: "main", 1: "main", 12: "new"}
    actual = run_sql_in_new_session(
        warehouse, "SELECT entity_id, desk, lot FROM holdings"
    )
    assert actual == [(*desk, Decimal("2.5")) for desk in desks.items()] and isinstance(
        actual[0][2], Decimal
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_merge_does_not_shuffle_bucketed_accounts(named_warehouse_with, monkeypatch):
    warehouse = named_warehouse_with(
        accounts=[{"entity_id": n} for n in range(200)],
        stg_accounts=[{"row_id": n, "entity_id": str(n)} for n in range(100, 300)],
    )
    warehouse.name_tables(ACCOUNTS)
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert load_accounts(simulate_restart(warehouse), RUN) == 300

    before_target_scan, _, after_target_scan = plans[-1].partition("FileScan")
    assert "FullOuter" in before_target_scan and "Exchange" not in before_target_scan
    assert (
        "Bucketed: true" in after_target_scan.splitlines()[0]
        and after_target_scan.count("Exchange") == 1
    )
    assert len(get_file_mtimes(get_table_folder(warehouse, ACCOUNTS))) == 3
    actual = run_sql_in_new_session(
        warehouse, "SELECT count_if(active), count_if(entity_id = 7) FROM accounts"
    )
    assert actual == [(200, 1)]
    assert run_sql_in_new_session(
        warehouse, "SELECT active FROM accounts WHERE entity_id = 299"
    ) == [(True,)]


def test_refresh_summary_is_readable_after_table_overwrite(
    named_warehouse_with, warehouse_with
):
    tables = {
        "calendar_days": calendar_rows(THURSDAY, FRIDAY),
        "stg_sessions": [session(1, MONDAY)],
    }
    warehouse = named_warehouse_with(**tables)
    cli.main(
        ["--warehouse", warehouse.root, "name-tables", "calendar_days"], warehouse.spark
    )
    summaries = (
        refresh_calendars(wh, RUN).summary
        for wh in (reopen_warehouse(warehouse), warehouse_with(**tables))
    )
    assert values(next(summaries)) == values(next(summaries))


def test_stream_updates_catalog_table_and_leaves_no_unused_folders(
    named_warehouse_with, tmp_path
):
    warehouse = named_warehouse_with()
    for file_id in (1, 2):
        write_landing_file(
            tmp_path, 5, file_id, holding_document("A", MONDAY, {file_id: 1})
        )
        incremental_load(
            warehouse, lambda: RUN, str(tmp_path), HOLDING_LAYOUT
        ).awaitTermination()
    exported_at = datetime(2024, 2, 5, 17)
    actual = run_sql_in_new_session(
        warehouse, "SELECT entity_id, exported_at FROM holdings"
    )
    assert actual == [(1, exported_at), (2, exported_at)]
    assert warehouse.unused_folders() == []


def test_warehouse_rejects_databases_and_tables_it_does_not_own(
    spark, named_warehouse_with, tmp_path
):
    warehouse = named_warehouse_with()
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, str(tmp_path), database=warehouse.database)
    with pytest.raises(ValueError, match="belong to the database"):
        Warehouse(spark, warehouse.root, database="another")
    run_sql_in_new_session(
        warehouse, "CREATE TABLE loads USING parquet AS SELECT 1 AS theirs"
    )
    with pytest.raises(ValueError, match="was not made by this warehouse"):
        queue_loads(warehouse, RUN)
