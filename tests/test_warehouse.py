from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from nightbook import cli
from nightbook.jobs.upkeep import compact_table
from nightbook.schemas import FEEDS, HOLDINGS, LOADS, STG_ACCOUNTS
from nightbook.session import create_scratch_folder, scratch_scope, get_shared_folder
from nightbook.sources.folders import Folder
from nightbook.sources.warehouse import Warehouse
from tests.builders import (
    account_document,
    day,
    holding_row,
    write_landing_file,
    physical_plan,
    reopen_warehouse,
    make_table_df,
    values,
    write_tables,
)


def feeds(spark, *feed_ids):
    return make_table_df(spark, FEEDS, [{"feed_id": feed_id} for feed_id in feed_ids])


def test_transaction_commits_atomically(spark, warehouse_with):
    warehouse = warehouse_with(feeds=[{"feed_id": 1}])
    with pytest.raises(InterruptedError), warehouse.transaction():
        warehouse.append(FEEDS, feeds(spark, 2))
        warehouse.set_note("progress", 1)
        assert values(warehouse.read(FEEDS), "feed_id") == [(1,), (2,)]
        assert values(reopen_warehouse(warehouse).read(FEEDS), "feed_id") == [(1,)]
        raise InterruptedError
    assert (values(warehouse.read(FEEDS), "feed_id"), warehouse.note("progress")) == (
        [(1,)],
        None,
    )

    with warehouse.transaction():
        warehouse.overwrite(FEEDS, feeds(spark, 3))
        warehouse.set_note("progress", 2)
    reopened = reopen_warehouse(warehouse)
    assert (values(reopened.read(FEEDS), "feed_id"), reopened.note("progress")) == (
        [(3,)],
        2,
    )


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, warehouse_with):
    first_writer = warehouse_with(feeds=[])
    second_writer = reopen_warehouse(first_writer)
    first_writer.append(FEEDS, feeds(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.append(FEEDS, feeds(spark, 2))
    assert values(reopen_warehouse(first_writer).read(FEEDS), "feed_id") == [(1,)]


def test_table_source_can_be_replaced_only_before_first_write(
    spark, warehouse_with, tmp_path
):
    original_warehouse = warehouse_with(feeds=[{"feed_id": 1}])
    new_source_warehouse = Warehouse(
        spark, original_warehouse.root, write_tables(tmp_path, feeds=[{"feed_id": 2}])
    )
    new_source_warehouse.append(FEEDS, feeds(spark, 3))
    assert values(new_source_warehouse.read(FEEDS), "feed_id") == [(2,), (3,)]
    with pytest.raises(ValueError, match="feeds has been written"):
        Warehouse(
            spark, original_warehouse.root, write_tables(tmp_path / "other", feeds=[])
        )


def test_replace_days_preserves_other_partitions_and_earlier_snapshots(
    spark, warehouse_with
):
    dates = ["2024-02-01", "2024-02-02", "2024-02-05"]
    warehouse = warehouse_with(
        holdings=[holding_row(date_str, "source", 1) for date_str in dates]
    )

    def replace_partitions(partition_dates, account_number, row_dates):
        df = make_table_df(
            spark,
            HOLDINGS,
            [holding_row(date_str, account_number, 1) for date_str in row_dates],
        )
        warehouse.replace_days(
            HOLDINGS, [day(date_str) for date_str in partition_dates], df
        )

    replace_partitions(dates[1:], "first", dates[1:])
    snapshot_df = warehouse.read(HOLDINGS)
    replace_partitions(dates[2:], "second", [])

    assert values(warehouse.read(HOLDINGS), "account_number") == [
        ("first",),
        ("source",),
    ]
    assert values(warehouse.read(HOLDINGS, [day(dates[1])]), "account_number") == [
        ("first",)
    ]
    assert values(snapshot_df, "account_number") == [
        ("first",),
        ("first",),
        ("source",),
    ]
    unused_paths = [
        Path(urlparse(folder).path) for folder in warehouse.unused_folders()
    ]
    replaced_partition_path, empty_write_path = sorted(
        unused_paths, key=lambda folder: folder.name
    )
    assert replaced_partition_path.name == "as_of_date=2024-02-05"
    assert not list(empty_write_path.rglob("*.parquet"))
    partition_df = warehouse.read(HOLDINGS).filter(F.col("as_of_date") == day(dates[1]))
    assert "PartitionFilters: [isnotnull(as_of_date" in physical_plan(partition_df)


def test_replace_days_rejects_rows_outside_target_partitions(spark, warehouse_with):
    warehouse = warehouse_with(holdings=[holding_row("2024-02-01", "source", 1)])
    other_partition_df = make_table_df(
        spark, HOLDINGS, [holding_row("2024-02-02", "stray", 1)]
    )
    with pytest.raises(ValueError, match="2024-02-02 are not among"):
        warehouse.replace_days(HOLDINGS, [day("2024-02-01")], other_partition_df)
    assert values(warehouse.read(HOLDINGS), "account_number") == [("source",)]


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    unscoped_folder = Folder(spark, create_scratch_folder(spark))
    with pytest.raises(InterruptedError), scratch_scope():
        scoped_folder = Folder(spark, create_scratch_folder(spark))
        raise InterruptedError
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_schema_evolution_adds_new_columns_but_not_temporary_columns(
    spark, warehouse_with
):
    warehouse = warehouse_with(feeds=[{"feed_id": 1}])
    written_df = warehouse.append(
        FEEDS, feeds(spark, 2).withColumns({"_mine": F.lit(7), "owner": F.lit("ops")})
    )
    assert values(written_df, "_mine") == [(7,)]
    assert warehouse.read(FEEDS).columns == [*FEEDS.schema.names, "owner"]
    compact_table(warehouse, FEEDS)
    assert values(reopen_warehouse(warehouse).read(FEEDS), "feed_id", "owner") == [
        (1, None),
        (2, "ops"),
    ]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_cli_passes_options_to_job(spark, tmp_path):
    write_tables(tmp_path / "data", feeds=[{"feed_id": 1}, {"feed_id": 2}])
    write_landing_file(tmp_path, 1, 1, account_document(north=1))
    root = str(tmp_path / "_warehouse")
    common_args = [
        "--warehouse",
        root,
        "--now",
        "2024-02-06T19:00",
        "--user",
        "scheduler",
    ]

    cli.main(
        [
            *common_args,
            "--data-dir",
            str(tmp_path / "data"),
            "queue-loads",
            "--force",
            "--feed-id",
            "2",
        ],
        spark,
    )
    cli.main(
        [
            *common_args,
            "import-files",
            "accounts",
            str(tmp_path),
            "--field",
            "pcs=name",
        ],
        spark,
    )

    warehouse = Warehouse(spark, root)
    queued_loads = values(warehouse.read(LOADS), "feed_id", "as_of_date", "created_by")
    assert queued_loads == [(2, day("2024-02-06"), "scheduler")]
    assert values(warehouse.read(STG_ACCOUNTS), "pcs") == [("north",)]
