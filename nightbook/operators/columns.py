"""Add and alter columns, and enforce column rules on subsequent writes.

A column's default, formula and not-null constraint are kept in its metadata, so they are stored with
the table and applied to every write by ``conform_to_schema``. For catalog tables, the defaults are also
native Spark column defaults and therefore apply to every writer.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from nightbook.run import Run

BACKFILL_USER = "historical"

# Spark catalog metadata keys for a column's default, and for its value in files that lack the column.
DEFAULT = "CURRENT_DEFAULT"
EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"
_FORMULA_KEY = "nightbook.formula"
_NOT_NULL_KEY = "nightbook.not_null"


def find_column(schema: StructType, name: str) -> StructField | None:
    """Return the field with the given name (case-insensitive), or ``None``."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def is_computed(field: StructField) -> bool:
    """Return whether the column is computed from a formula."""
    return _FORMULA_KEY in field.metadata


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to the rows where ``condition`` is true, like a SQL UPDATE."""
    is_matched = F.col("_chosen")
    updated_values = {
        name: F.when(is_matched, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return (
        df.withColumn("_chosen", condition).withColumns(updated_values).drop("_chosen")
    )


def with_audit_columns(df: DataFrame, run: Run, backfill: bool = False) -> DataFrame:
    """Add any of the five audit columns missing from ``df``, leaving existing ones unchanged.

    Use ``backfill`` for rows that predate the audit columns; they are attributed to the ``historical`` user.
    """
    audit_values = (replace(run, user=BACKFILL_USER) if backfill else run).created()
    return df.withColumns(
        {
            name: value
            for name, value in audit_values.items()
            if not find_column(df.schema, name)
        }
    )


def add_column(
    df: DataFrame,
    name: str,
    dtype: DataType | str,
    formula: str | None = None,
    default: str | None = None,
    nullable: bool = False,
) -> DataFrame:
    """Add a column if it does not already exist.

    Its value is the SQL ``formula`` if given, otherwise the SQL ``default``, otherwise null. A formula
    result that cannot be cast to ``dtype`` becomes null. Unless ``nullable``, a null fails the write.
    """
    if find_column(df.schema, name):
        return df
    rules = {_FORMULA_KEY: formula, DEFAULT: default, _NOT_NULL_KEY: not nullable}
    value = (
        F.expr(formula).try_cast(dtype)
        if formula
        else F.expr(default or "NULL").cast(dtype)
    )
    if not nullable:
        value = _require_not_null(value, name)
    metadata = {key: rule for key, rule in rules.items() if rule}
    return df.select("*", value.alias(name, metadata=metadata))


def alter_column(
    df: DataFrame,
    name: str,
    dtype: DataType | str | None = None,
    nullable: bool = False,
) -> DataFrame:
    """Change a column's type or nullability. A value that violates the new definition fails the write."""
    field = find_column(df.schema, name)
    if field is None:
        raise ValueError(f"there is no column {name}")
    value = F.col(field.name) if dtype is None else _cast_or_raise(field.name, dtype)
    if not nullable:
        value = _require_not_null(value, name)
    metadata = {**field.metadata, _NOT_NULL_KEY: not nullable}
    metadata.pop(EXISTS_DEFAULT_KEY, None)
    return df.withColumn(field.name, value).withMetadata(field.name, metadata)


def is_unconvertible(name: str, dtype: DataType | str) -> Column:
    """Return whether the column's value is non-null and cannot be cast to ``dtype``."""
    return F.isnotnull(name) & F.col(name).try_cast(dtype).isNull()


def with_defaults(schema: StructType, defaults: Mapping[str, str]) -> StructType:
    """Return the schema with SQL defaults added to its metadata. Defaults for unknown columns are ignored."""
    metadata_by_column = {
        name.lower(): {DEFAULT: default} for name, default in defaults.items()
    }
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                field.nullable,
                field.metadata | metadata_by_column.get(field.name.lower(), {}),
            )
            for field in schema
        ]
    )


def apply_defaults(df: DataFrame, schema: StructType) -> DataFrame:
    """Add columns missing from ``df``, set to their default or null. Existing nulls are not replaced."""
    return df.withColumns(
        {
            field.name: F.expr(field.metadata.get(DEFAULT, "NULL")).cast(field.dataType)
            for field in schema
            if not find_column(df.schema, field.name)
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the schema's defaults, types, formulas, not-null constraints and column order to ``df``.

    Columns that are not in the schema are placed last.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    extra_fields = [field for field in df.schema if not find_column(schema, field.name)]
    casts = {
        field.name: _cast_or_raise(field.name, field.dataType)
        for field in schema
        if source_types.get(field.name.lower(), field.dataType) != field.dataType
    }
    df = apply_defaults(df, schema).withColumns(casts)
    for field in filter(is_computed, schema):
        df = df.withColumn(
            field.name, F.expr(field.metadata[_FORMULA_KEY]).try_cast(field.dataType)
        )
    for field in schema:
        if field.metadata.get(_NOT_NULL_KEY):
            df = df.withColumn(
                field.name, _require_not_null(F.col(field.name), field.name)
            )
    return df.to(StructType(schema.fields + extra_fields).toNullable())


def _cast_or_raise(name: str, dtype: DataType | str) -> Column:
    message = F.concat(F.lit(f"cannot convert {name}: "), F.col(name).cast("string"))
    cast_error = F.when(is_unconvertible(name, dtype), F.raise_error(message))
    return cast_error.otherwise(F.col(name).try_cast(dtype))


def _require_not_null(value: Column, name: str) -> Column:
    return F.coalesce(value, F.raise_error(f"{name} must not be null"))
