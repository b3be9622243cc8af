"""Standard Parquet tables in the Spark catalog, which any reader can query by name or by path."""

import secrets
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nightbook.operators.columns import (
    DEFAULT,
    EXISTS_DEFAULT_KEY,
    apply_defaults,
    find_column,
)
from nightbook.schemas import DATE, Table
from nightbook.session import using_settings, partitioned_write_settings
from nightbook.sources.folders import Folder

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
_JOB_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


class Database:
    """The catalog database ``name``, with each table stored in its own subdirectory of ``folder``.

    Tables with a date column are partitioned by date. Tables with a bucket key use ``buckets`` buckets.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int):
        self._spark = spark
        self.name = name
        self._folder = folder
        self._buckets = buckets
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(folder)}"
        )
        location = Folder.at_uri(
            spark, spark.catalog.getDatabase(name).locationUri
        ).path
        if location != folder:
            raise ValueError(f"the database {name} lies in {location}, not in {folder}")

    def has(self, table: Table) -> bool:
        return self._spark.catalog.tableExists(self._name(table))

    def schema(self, table: Table) -> StructType:
        """Return the catalog's columns and defaults, including external additions, with ``table``'s metadata."""
        catalog_schema = self._fresh(table).schema
        declared_names = [field.name.lower() for field in table.schema]
        fields = []
        for field in sorted(
            catalog_schema,
            key=lambda f: [*declared_names, f.name.lower()].index(f.name.lower()),
        ):
            metadata = (find_column(table.schema, field.name) or field).metadata
            metadata = {
                key: value
                for key, value in metadata.items()
                if key not in (DEFAULT, EXISTS_DEFAULT_KEY)
            }
            if field.name != table.day_column or field.name == table.dated_by:
                fields.append(
                    StructField(
                        field.name, field.dataType, True, metadata | field.metadata
                    )
                )
        return StructType(fields)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including rows from other writers. A row in the wrong date partition raises an error."""
        df = self._fresh(table)
        partition_col = table.day_column
        if partition_col == table.dated_by:
            return df
        partition_error = F.raise_error(
            f"{table.name}: {partition_col} must be the day of {table.dated_by}"
        )
        return df.filter(
            F.when(F.to_date(table.dated_by) == F.col(partition_col), True).otherwise(
                partition_error
            )
        )

    def check(self, table: Table) -> None:
        """Raise if Spark would reject any of the table's column defaults, without creating the table."""
        fields_with_defaults = [
            field for field in table.schema if DEFAULT in field.metadata
        ]
        if columns := [
            _column_ddl(field, field.metadata[DEFAULT])
            for field in fields_with_defaults
        ]:
            state = self._spark._jsparkSession.sessionState()
            statement = (
                f"CREATE TABLE {self._name(table)} ({', '.join(columns)}) USING parquet"
            )
            skip_execution = (
                self._spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
            )
            state.executePlan(
                state.sqlParser().parsePlan(statement), skip_execution
            ).assertAnalyzed()

    def define(self, table: Table) -> None:
        """Sync the table's columns and defaults to the catalog. Existing files are discovered, not modified."""
        name = self._name(table)
        if self.has(table):
            current_schema = self.schema(table)
            extra_fields = [
                field
                for field in current_schema
                if not find_column(table.schema, field.name)
            ]
            table = replace(
                table, schema=StructType(table.schema.fields + extra_fields)
            )
            if not all(_can_be_altered(field, table) for field in current_schema):
                # The table is external, so dropping it removes only the catalog entry.
                self._spark.sql(f"DROP TABLE {name}")
        if not self.has(table):
            self._create(table)
        catalog_schema = self._spark.table(name).schema
        for field in table.schema:
            existing_field = find_column(catalog_schema, field.name)
            default = field.metadata.get(DEFAULT)
            if existing_field is None:
                self._spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({_column_ddl(field, default)})"
                )
            elif default not in (None, existing_field.metadata.get(DEFAULT)):
                self._spark.sql(
                    f"ALTER TABLE {name} ALTER COLUMN {_quote_identifier(field.name)} SET DEFAULT {default}"
                )

    def append(self, table: Table, df: DataFrame) -> None:
        with partitioned_write_settings(self._spark):
            self._in_stored_order(table, df).write.insertInto(self._name(table))

    def overwrite(self, table: Table, df: DataFrame, arranged: bool) -> None:
        """Overwrite the table, first shuffling ``df`` by date or bucket key unless it is already ``arranged``."""
        if not arranged and table.dated_by:
            df = with_partition_column(table, df).hint("rebalance", table.day_column)
        elif not arranged and table.bucketed_by:
            df = df.repartition(self._buckets, table.bucketed_by)
        self._insert(table, df, "static")

    def overwrite_day(self, table: Table, day: str, df: DataFrame) -> None:
        """Overwrite one date partition. The static partition spec ensures it is cleared if ``df`` is empty."""
        values_df = self._in_stored_order(table, df).drop(table.day_column)
        partition_spec = (
            f"PARTITION ({_quote_identifier(table.day_column)} = DATE '{day}')"
        )
        statement = f"INSERT OVERWRITE {self._name(table)} {partition_spec} SELECT * FROM {{rows}}"
        # With the default attempt ID of 0, the job would also commit task output left by a killed job.
        with using_settings(
            self._spark, {_JOB_ATTEMPT_KEY: str(1 + secrets.randbelow(2**30))}
        ):
            self._spark.sql(statement, rows=values_df)

    def overwrite_days_of(self, table: Table, df: DataFrame) -> None:
        """Overwrite every partition present in ``df`` in one job, using dynamic partition overwrite."""
        self._insert(table, df, "dynamic")

    def _insert(self, table: Table, df: DataFrame, mode: str) -> None:
        with using_settings(
            self._spark, {_OVERWRITE_MODE_KEY: mode}
        ), partitioned_write_settings(self._spark):
            self._in_stored_order(table, df).write.insertInto(
                self._name(table), overwrite=True
            )

    def _in_stored_order(self, table: Table, df: DataFrame) -> DataFrame:
        schema = self._spark.table(self._name(table)).schema
        return apply_defaults(with_partition_column(table, df), schema).select(
            *map(_quote_identifier, schema.names)
        )

    def _create(self, table: Table) -> None:
        def get_initial_default(field: StructField) -> str | None:
            return field.metadata.get(
                DEFAULT if field.name == table.day_column else EXISTS_DEFAULT_KEY
            )

        columns = [
            _column_ddl(field, get_initial_default(field)) for field in table.schema
        ]
        if table.day_column != table.dated_by:
            columns.append(_column_ddl(StructField(table.day_column, DATE), None))
        name = self._name(table)
        location = f"{self._folder}/{table.name}"
        statement = f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet LOCATION {_quote_literal(location)}"
        if table.dated_by:
            statement += f" PARTITIONED BY ({_quote_identifier(table.day_column)})"
        if table.bucketed_by:
            bucket_key = _quote_identifier(table.bucketed_by)
            statement += f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self._buckets} BUCKETS"
        self._spark.sql(statement)
        if table.dated_by and Folder(self._spark, location).names():
            self._spark.catalog.recoverPartitions(name)

    def _fresh(self, table: Table) -> DataFrame:
        """Refresh and read the table, since the session caches its schema and file listing."""
        self._spark.catalog.refreshTable(self._name(table))
        return self._spark.table(self._name(table))

    def _name(self, table: Table) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table.name)}"


def with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    """Add the derived date partition column, unless the table is partitioned by one of its own columns."""
    if table.day_column == table.dated_by:
        return df
    return df.withColumn(table.day_column, F.to_date(table.dated_by))


def date_filter(column: str, days: Collection[str]) -> Column:
    """Build a predicate matching rows whose ``column`` falls on one of ``days``.

    The range check is logically redundant, but for timestamps only a range is pushed down to the Parquet scan.
    """
    if not days:
        return F.lit(False)
    date_expr = f"CAST({_quote_identifier(column)} AS DATE)"
    dates = [f"DATE '{day}'" for day in sorted(days)]
    return F.expr(
        f"{date_expr} >= {dates[0]} AND {date_expr} <= {dates[-1]} AND {date_expr} IN ({', '.join(dates)})"
    )


def _can_be_altered(current: StructField, table: Table) -> bool:
    """Return whether the column can be altered in place to match ``table``.

    Spark cannot alter a Parquet column's type or a partition column's default.
    """
    target = find_column(table.schema, current.name)
    same_default = target.metadata.get(DEFAULT) == current.metadata.get(DEFAULT)
    return target.dataType == current.dataType and (
        same_default or current.name != table.day_column
    )


def _column_ddl(field: StructField, default: str | None) -> str:
    return f"{_quote_identifier(field.name)} {field.dataType.simpleString()}" + (
        f" DEFAULT {default}" if default else ""
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
