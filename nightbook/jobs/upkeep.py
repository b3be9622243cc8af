"""Table creation, schema evolution and compaction. These maintenance jobs are safe to rerun."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from nightbook.operators import columns
from nightbook.run import Run
from nightbook.schemas import Table
from nightbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Defaults for external writers that omit the audit columns. Jobs populate them from their run instead.
AUDIT_DEFAULTS = {
    "created_at": "localtimestamp()",
    "created_by": "current_user()",
    "modified_at": "localtimestamp()",
    "modified_by": "current_user()",
    "active": "true",
}


@dataclass(frozen=True)
class NewColumn:
    """A column to add. ``formula`` and ``default`` are SQL expressions."""

    name: str
    dtype: DataType | str
    formula: str | None = None
    default: str | None = None
    nullable: bool = False


@dataclass(frozen=True)
class ColumnChange:
    """A column's new nullability and, optionally, its new type."""

    name: str
    dtype: DataType | str | None = None
    nullable: bool = False


def create_table(
    warehouse: Warehouse,
    run: Run,
    table: Table,
    defaults: Mapping[str, str] | None = None,
) -> bool:
    """Create an empty table with audit columns and SQL ``defaults`` if it does not exist."""
    with warehouse.transaction():
        if warehouse.exists(table):
            return False
        audited_df = _with_required_audit_columns(warehouse.read(table), run)
        warehouse.set_schema(
            table, columns.with_defaults(audited_df.schema, defaults or {})
        )
    return True


def set_defaults(
    warehouse: Warehouse, table: Table, defaults: Mapping[str, str]
) -> None:
    """Set SQL column defaults for future inserts. Existing rows are unchanged.

    For a catalog table they are stored in Spark's catalog, so they apply to every writer, and an expression
    such as ``localtimestamp()`` is evaluated on each insert. Missing tables and columns are ignored.
    """
    if warehouse.exists(table):
        warehouse.set_schema(
            table, columns.with_defaults(warehouse.schema(table), defaults)
        )


def insert_rows(
    warehouse: Warehouse, run: Run, table: Table, df: DataFrame
) -> DataFrame:
    """Append rows and return them as stored.

    Omitted columns get their defaults. Audit columns default to the run's time and user, and ``active`` to true.
    """
    schema = warehouse.schema(table)
    unknown_cols = [
        name for name in df.columns if not columns.find_column(schema, name)
    ]
    if unknown_cols:
        raise ValueError(f"{table.name} has no column {', '.join(unknown_cols)}")
    custom_default_fields = [
        field
        for field in schema
        if field.metadata.get(columns.DEFAULT)
        not in (None, AUDIT_DEFAULTS.get(field.name))
    ]
    audited_df = columns.with_audit_columns(
        columns.apply_defaults(df, StructType(custom_default_fields)), run
    )
    output_cols = [
        name for name in audited_df.columns if columns.find_column(schema, name)
    ]
    return warehouse.append(table, audited_df.select(output_cols))


def add_audit_columns(warehouse: Warehouse, run: Run, table: Table) -> None:
    """Add any missing audit columns to a table and mark its existing rows as historical."""
    df = warehouse.read(table)
    audited_df = _with_required_audit_columns(df, run)
    if audited_df.columns != df.columns:
        warehouse.redefine(table, audited_df)


def _with_required_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    audited_df = columns.with_audit_columns(df, run, backfill=True)
    for name in audited_df.columns[len(df.columns) :]:
        with_default_df = audited_df.withMetadata(
            name, {columns.DEFAULT: AUDIT_DEFAULTS[name]}
        )
        audited_df = columns.alter_column(with_default_df, name, nullable=False)
    return audited_df


def add_columns(
    warehouse: Warehouse, table: Table, new_columns: Sequence[NewColumn]
) -> dict[str, str]:
    """Add columns and return the reason for each rejected column.

    Columns that already exist (case-insensitive) are skipped. A non-nullable column is rejected if it would
    be null in any existing row. Computed columns require one table rewrite. Adding other columns to a catalog
    table is a metadata-only change, since Spark fills in the default when reading files that lack them.
    """
    if not warehouse.exists(table):
        return _log_rejections(
            table, {column.name: "there is no such table" for column in new_columns}
        )
    existing_df = df = warehouse.read(table)
    rejections = {}
    for column in new_columns:
        if columns.find_column(df.schema, column.name):
            continue
        definition = column.name, column.dtype, column.formula, column.default
        candidate_df = columns.add_column(df, *definition, nullable=True)
        if column.nullable or candidate_df.filter(F.isnull(column.name)).isEmpty():
            df = columns.add_column(df, *definition, nullable=column.nullable)
        else:
            rejections[column.name] = "existing rows would leave it null"
    added_fields = df.schema.fields[len(existing_df.columns) :]
    if (
        added_fields
        and warehouse.is_named(table)
        and not any(map(columns.is_computed, added_fields))
    ):
        warehouse.set_schema(
            table, StructType(warehouse.schema(table).fields + added_fields)
        )
    elif added_fields:
        warehouse.redefine(table, df)
    return _log_rejections(table, rejections)


def alter_columns(
    warehouse: Warehouse, table: Table, changes: Sequence[ColumnChange]
) -> dict[str, str]:
    """Alter columns and return the reason for each rejected change.

    Each change is all-or-nothing and independent of the others. All changes are validated in one
    scan of the affected columns, and the valid ones are applied in one rewrite.
    """
    if len({change.name.lower() for change in changes}) < len(changes):
        raise ValueError("a column can be changed only once per call")
    existing_df = df = warehouse.read(table)
    rejections = _validate_column_changes(existing_df, changes)
    for change in changes:
        if change.name not in rejections:
            df = columns.alter_column(df, change.name, change.dtype, change.nullable)
    if df is not existing_df:
        warehouse.redefine(table, df)
    return _log_rejections(table, rejections)


def _validate_column_changes(
    df: DataFrame, changes: Sequence[ColumnChange]
) -> dict[str, str]:
    rejections, checks = {}, {}
    for change in changes:
        field = columns.find_column(df.schema, change.name)
        if field is None or columns.is_computed(field):
            rejections[change.name] = (
                "it is computed" if field else "there is no such column"
            )
            continue
        if not change.nullable:
            checks[change.name, "are null"] = F.isnull(field.name)
        if change.dtype is not None:
            checks[change.name, "cannot be converted"] = columns.is_unconvertible(
                field.name, change.dtype
            )
    counts = df.agg(*map(F.count_if, checks.values())).first() if checks else []
    failed_checks = {
        name: f"{count} values {violation}"
        for (name, violation), count in zip(checks, counts)
        if count
    }
    return rejections | failed_checks


def _log_rejections(table: Table, rejections: dict[str, str]) -> dict[str, str]:
    for name, reason in rejections.items():
        log.warning("%s: refused to change %s: %s", table.name, name, reason)
    return rejections


def compact_table(
    warehouse: Warehouse, table: Table, days: Collection[date] | None = None
) -> None:
    """Compact small files by rewriting a table, or only the partitions for ``days``."""
    df = warehouse.read(table, days)
    if days is None:
        warehouse.overwrite(table, df)
    else:
        warehouse.replace_days(table, days, df)
