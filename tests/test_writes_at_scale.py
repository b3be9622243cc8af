"""Tests that date-partitioned writes avoid buffering and sorting rows. The holdings data is synthetic."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from nightbook import session
from nightbook.jobs import holdings, upkeep
from nightbook.operators import sizing
from nightbook.schemas import HOLDINGS
from tests.builders import RUN, day, holding_row, staged_holding_row, values

DAYS = "2024-02-01", "2024-02-02", "2024-02-05"
STORED_ROWS = [holding_row(DAYS[n % 3], "A", n) for n in range(30)]
STAGED_ROWS = [staged_holding_row(n, DAYS[n % 3], "A", str(n % 12)) for n in range(30)]


@pytest.fixture
def sorts(spark, tmp_path, monkeypatch, no_broadcasts):
    """Record the number of Sort nodes in the write plan of each date-partitioned table, keyed by table name."""
    sort_counts = {}
    original_parquet = DataFrameWriter.parquet

    def count_sorts_and_write(writer, path, **options):
        df = writer._df
        if "/changes/" in path:
            partition_column = (
                "created_at_day" if "created_at_day" in df.columns else "as_of_date"
            )
            schema_ddl = df.schema.toNullable().toDDL()
            location = tmp_path / "probe"
            spark.sql(
                f"CREATE TABLE probe ({schema_ddl}) PARTITIONED BY ({partition_column}) LOCATION '{location}'"
            )
            (plan,) = spark.sql(
                "EXPLAIN INSERT INTO probe BY NAME SELECT * FROM {rows}", rows=df
            ).first()
            spark.sql("DROP TABLE probe")
            assert "WriteFiles" in plan
            sort_counts[Path(path).parent.name] = plan.count("Sort [")
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_sorts_and_write)
    return sort_counts


def test_write_limits_input_split_size(spark, warehouse_with, monkeypatch):
    monkeypatch.setattr(session, "_BYTES_PER_WRITE_TASK", 1000, raising=False)
    warehouse = warehouse_with(holdings=STORED_ROWS)
    original_conf = spark.conf.getAll
    df = warehouse.read(HOLDINGS).withColumn("_piece", F.input_file_block_length())
    split_sizes = values(warehouse.overwrite(HOLDINGS, df), "_piece")
    assert len(split_sizes) == len(STORED_ROWS) and (0,) < max(split_sizes) <= (1000,)
    assert spark.conf.getAll == original_conf


def test_no_rows_are_lost_when_partitions_exceed_open_file_limit(
    warehouse_with, monkeypatch
):
    monkeypatch.setattr(session, "_OPEN_DAYS", 2, raising=False)
    warehouse = warehouse_with(holdings=STORED_ROWS)
    expected = values(warehouse.read(HOLDINGS))
    upkeep.compact_table(warehouse, HOLDINGS)
    assert values(warehouse.read(HOLDINGS)) == expected


def test_changing_column_type_does_not_sort(warehouse_with, sorts):
    warehouse = warehouse_with(holdings=STORED_ROWS)
    change = upkeep.ColumnChange("price", "decimal(21,2)", True)
    assert upkeep.alter_columns(warehouse, HOLDINGS, [change]) == {}
    assert warehouse.read(HOLDINGS, [day(DAYS[0])]).count() == 10
    assert sorts == {"holdings": 0}


def test_loading_latest_date_does_not_sort(warehouse_with, sorts):
    load_results = holdings.load_holdings(
        warehouse_with(holdings=STORED_ROWS, stg_holdings=STAGED_ROWS), RUN
    )
    assert load_results == [holdings.DateLoadResult(day(DAYS[-1]), 10, 4, False)]
    assert sorts == {"stg_holdings": 0, "holdings": 0}


def test_restating_date_does_not_sort(warehouse_with, sorts):
    load_results = holdings.load_holdings(
        warehouse_with(holdings=STORED_ROWS, stg_holdings=STAGED_ROWS),
        RUN,
        [day(DAYS[0])],
    )
    assert load_results == [holdings.DateLoadResult(day(DAYS[0]), 10, 4, False)]
    assert sorts == {"stg_holdings": 0, "holdings": 0}


def test_backfill_does_not_sort(warehouse_with, sorts):
    load_results = holdings.backfill_holdings(
        warehouse_with(holdings=STORED_ROWS, stg_holdings=STAGED_ROWS), RUN
    )
    assert load_results == [
        holdings.DateLoadResult(day(date_str), 10, 4, False) for date_str in DAYS
    ]
    assert sorts == {"stg_holdings": 0, "holdings": 0}


def test_adding_computed_column_does_not_sort(warehouse_with, sorts):
    warehouse = warehouse_with(holdings=STORED_ROWS)
    column = upkeep.NewColumn("twice", "bigint", "entity_id * 2")
    assert upkeep.add_columns(warehouse, HOLDINGS, [column]) == {}
    assert values(warehouse.read(HOLDINGS), "entity_id", "twice") == [
        (n, 2 * n) for n in range(30)
    ]
    assert sorts == {"holdings": 0}


def history(num_days):
    return [
        holding_row(str(day(DAYS[0]) - timedelta(n % num_days)), "A", n)
        for n in range(2 * num_days)
    ]


def max_partitions_per_task(warehouse):
    """Return the maximum number of date partitions written by a single task.

    Each task writes one file per partition and includes its task number in the file name.
    """
    files_per_task = Counter(
        Path(file).name.split("-")[1] for file in warehouse.read(HOLDINGS).inputFiles()
    )
    return max(files_per_task.values())


@pytest.mark.parametrize("days, large", [(64, False), (100, True)])
def test_adding_column_to_many_partitions_keeps_tasks_under_open_file_limit(
    spark, warehouse_with, monkeypatch, days, large
):
    if large:
        monkeypatch.setattr(sizing, "_BYTES_PER_CORE", 0)
    warehouse = warehouse_with(holdings=history(days))
    column = upkeep.NewColumn("twice", "bigint", "entity_id * 2")
    expected = [(*row, 2 * row[2]) for row in values(warehouse.read(HOLDINGS))]
    with session.using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        assert upkeep.add_columns(warehouse, HOLDINGS, [column]) == {}
    assert values(warehouse.read(HOLDINGS)) == expected
    assert max_partitions_per_task(warehouse) < session._OPEN_DAYS


def test_compaction_respects_max_concurrent_output_file_writers(spark, warehouse_with):
    warehouse = warehouse_with(holdings=history(20))
    expected = values(warehouse.read(HOLDINGS))
    with session.using_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
    ):
        upkeep.compact_table(warehouse, HOLDINGS)
    assert values(warehouse.read(HOLDINGS)) == expected
    assert max_partitions_per_task(warehouse) < 16
