from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nightbook import Run
from nightbook.jobs import upkeep
from nightbook.jobs.holdings import load_holdings
from nightbook.jobs.upkeep import ColumnChange, NewColumn
from nightbook.operators.constraints import RecordConstraints, check_constraints
from nightbook.plans.upkeep import VALUATION_GAP
from nightbook.schemas import BIGINT, FEEDS, HOLDINGS, TEXT, Table, build_schema
from tests.builders import (
    RUN,
    make_df,
    holding_row,
    reopen_warehouse,
    staged_holding_row,
    values,
)

LATER_RUN = Run(datetime(2024, 3, 1), "analyst")
NOTES = Table("notes", build_schema(note_id=BIGINT, topic=TEXT))
DAY = "2024-02-05"


def test_audit_columns_are_backfilled_once_and_defaulted_on_insert(
    spark, warehouse_with
):
    warehouse = warehouse_with(feeds=[{"feed_id": 1, "active": False}])
    upkeep.add_audit_columns(warehouse, RUN, FEEDS)
    upkeep.add_audit_columns(warehouse, LATER_RUN, FEEDS)
    upkeep.insert_rows(
        warehouse, LATER_RUN, FEEDS, make_df(spark, "feed_id bigint", [(2,)])
    )
    assert values(
        warehouse.read(FEEDS), "feed_id", "created_at", "modified_by", "active"
    ) == [
        (1, RUN.now, "historical", False),
        (2, LATER_RUN.now, "analyst", True),
    ]
    with pytest.raises(PySparkException, match="created_by must not be null"):
        upkeep.insert_rows(
            warehouse,
            LATER_RUN,
            FEEDS,
            make_df(spark, "feed_id int, created_by string", [(3, None)]),
        )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, warehouse_with):
    warehouse = warehouse_with()
    assert upkeep.create_table(
        warehouse, RUN, NOTES, {"TOPIC": "'general'", "priority": "0"}
    )
    warehouse = reopen_warehouse(warehouse)
    upkeep.insert_rows(warehouse, RUN, NOTES, make_df(spark, "note_id int", [(1,)]))
    upkeep.insert_rows(
        warehouse,
        RUN,
        NOTES,
        make_df(spark, "topic string, note_id bigint", [(None, 2)]),
    )
    assert not upkeep.create_table(warehouse, RUN, NOTES, {"topic": "'ignored'"})
    upkeep.set_defaults(warehouse, NOTES, {"topic": "'other'", "active": "false"})
    upkeep.insert_rows(warehouse, RUN, NOTES, make_df(spark, "note_id int", [(3,)]))
    expected = [(1, "general", True), (2, None, True), (3, "other", False)]
    assert values(warehouse.read(NOTES), "note_id", "topic", "active") == expected
    with pytest.raises(ValueError, match="no column priority"):
        upkeep.insert_rows(
            warehouse, RUN, NOTES, make_df(spark, "priority int", [(1,)])
        )


def test_added_column_formulas_and_defaults_apply_to_later_loads(warehouse_with):
    large_value = Decimal("1e17")
    warehouse = warehouse_with(
        holdings=[
            holding_row(
                DAY,
                "A",
                1,
                quantity=Decimal("0.5"),
                price=Decimal("0.000001"),
                notional=Decimal(1),
            ),
            holding_row(
                DAY,
                "A",
                2,
                quantity=large_value,
                price=large_value,
                notional=large_value,
            ),
        ],
        stg_holdings=[
            staged_holding_row(
                1, "2024-02-06", "A", "3", quantity="2", price="3", notional="10"
            )
        ],
    )
    new_columns = [
        NewColumn("gap", "decimal(38,6)", formula=VALUATION_GAP, nullable=True),
        NewColumn("desk", "string", default="'main'"),
        NewColumn("owner", "string"),
        NewColumn("PRICE", "string"),
    ]
    for _ in range(2):
        assert upkeep.add_columns(warehouse, HOLDINGS, new_columns) == {
            "owner": "existing rows would leave it null"
        }
    assert upkeep.alter_columns(
        warehouse, HOLDINGS, [ColumnChange("gap"), ColumnChange("notional")]
    ) == {"gap": "it is computed"}
    warehouse = reopen_warehouse(warehouse)
    load_holdings(warehouse, RUN)
    assert warehouse.read(HOLDINGS).columns == [*HOLDINGS.schema.names, "gap", "desk"]
    expected = [(1, Decimal("0.999999"), "main"), (2, None, "main"), (3, 4, "main")]
    assert values(warehouse.read(HOLDINGS), "entity_id", "gap", "desk") == expected


def test_rejected_column_changes_do_not_block_valid_changes(warehouse_with):
    rows = [
        holding_row(DAY, "A", 1, price=Decimal("-2.675"), cusip="12"),
        holding_row(DAY, "A", 2, cusip="X1"),
    ]
    warehouse = warehouse_with(holdings=rows)
    changes = [
        ColumnChange("PRICE", "decimal(21,2)", nullable=True),
        ColumnChange("cusip", "int", nullable=True),
        ColumnChange("notional"),
        ColumnChange("colour"),
    ]
    assert upkeep.alter_columns(warehouse, HOLDINGS, changes) == {
        "cusip": "1 values cannot be converted",
        "notional": "2 values are null",
        "colour": "there is no such column",
    }
    assert values(warehouse.read(HOLDINGS), "cusip", "price") == [
        ("12", Decimal("-2.68")),
        ("X1", None),
    ]


def test_constraints_follow_sql_null_semantics(spark):
    rows = [(1, "a", 1), (2, "a", -1), (3, None, None), (4, None, 5), (5, "b", 1)]
    constraints = RecordConstraints(
        make_df(spark, "id bigint, code string, size int", rows), "id"
    )
    rules = {
        "not_null": constraints.not_null("size"),
        "check": constraints.check(F.col("size") > 0),
        "unique": constraints.unique(F.col("code")),
        "primary_key": constraints.primary_key(F.col("code"), F.col("size")),
        "foreign_key": constraints.foreign_key(
            ["code"], make_df(spark, "name string", [("a",), ("a",), (None,)])
        ),
    }
    violations_df = (
        check_constraints(rules)
        .groupBy("rule_name")
        .agg(F.sort_array(F.collect_list("record_id")))
    )
    expected = {
        "not_null": [3],
        "check": [2],
        "unique": [1, 2],
        "primary_key": [3, 4],
        "foreign_key": [5],
    }
    assert dict(violations_df.collect()) == expected
