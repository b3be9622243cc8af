"""Plans for table creation and schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightbook.jobs import upkeep
from nightbook.jobs.upkeep import ColumnChange, NewColumn
from nightbook.plans.sandbox import DEFAULT_RUN, create_named_sandbox, create_sandbox
from nightbook.run import Run
from nightbook.schemas import (
    AUDIT_FIELDS,
    FEEDS,
    HOLDING_KEY,
    HOLDINGS,
    SHIFT_REQUESTS,
    Table,
)

VALUATION_GAP = "try_subtract(round(notional, 6), try_multiply(quantity, price))"


def add_audit_columns(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Add any missing audit columns to the shift requests and feeds tables, and return all five for both."""
    warehouse = create_sandbox(spark, data_dir, SHIFT_REQUESTS, FEEDS)

    def add_and_read_audit_columns(table: Table) -> DataFrame:
        upkeep.add_audit_columns(warehouse, run, table)
        record_id = F.col(table.schema.names[0]).alias("record_id")
        return warehouse.read(table).select(
            F.lit(table.name).alias("table_name"), record_id, *AUDIT_FIELDS
        )

    return add_and_read_audit_columns(SHIFT_REQUESTS).union(
        add_and_read_audit_columns(FEEDS)
    )


def create_table_with_defaults(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Create an audited shift requests table and insert rows without ``adjust`` so that its default applies."""
    warehouse = create_sandbox(spark, data_dir, SHIFT_REQUESTS)
    table = Table("audited_shift_requests", SHIFT_REQUESTS.schema)
    upkeep.create_table(
        warehouse, run, table, {"adjust": "-1", "calendar_id": "1", "priority": "0"}
    )
    upkeep.insert_rows(
        warehouse, run, table, warehouse.read(SHIFT_REQUESTS).drop("adjust")
    )
    return warehouse.read(table)


def add_computed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a computed valuation gap and a review note to holdings. ``PRICE`` already exists and is skipped."""
    warehouse = create_sandbox(spark, data_dir, HOLDINGS)
    new_columns = [
        NewColumn(
            "valuation_gap", "decimal(38,6)", formula=VALUATION_GAP, nullable=True
        ),
        NewColumn("review_note", "string", nullable=True),
        NewColumn("PRICE", "string", nullable=True),
    ]
    upkeep.add_columns(warehouse, HOLDINGS, new_columns)
    return warehouse.read(HOLDINGS).select(
        *HOLDING_KEY, "price", "valuation_gap", "review_note"
    )


def add_column_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``review_state`` to the holdings catalog table. Existing rows get the default without a file rewrite."""
    warehouse = create_named_sandbox(spark, data_dir, HOLDINGS)
    warehouse.name_tables(HOLDINGS)
    upkeep.add_columns(
        warehouse,
        HOLDINGS,
        [NewColumn("review_state", "string", default="'unreviewed'")],
    )
    return spark.table(f"{warehouse.database}.{HOLDINGS.name}").select(
        *HOLDING_KEY, "review_state"
    )


def alter_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast prices to two decimals and purchase dates to timestamps; make ``notional`` non-nullable if possible."""
    warehouse = create_sandbox(spark, data_dir, HOLDINGS)
    changes = [
        ColumnChange("price", "decimal(21,2)", nullable=True),
        ColumnChange("purchase_date", "timestamp_ntz", nullable=True),
        ColumnChange("notional", nullable=False),
    ]
    upkeep.alter_columns(warehouse, HOLDINGS, changes)
    return warehouse.read(HOLDINGS).select(
        *HOLDING_KEY, "price", "purchase_date", "notional"
    )
