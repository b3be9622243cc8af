"""Default run context, sandbox warehouses and helpers shared by the plans."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from nightbook.functions.constants import literal_dataframe
from nightbook.operators import staging
from nightbook.operators.staging import StagingSpec
from nightbook.run import Run
from nightbook.schemas import LOOKUPS, Table, build_schema
from nightbook.session import create_scratch_folder
from nightbook.sources.tables import read_tables, table_path
from nightbook.sources.warehouse import Warehouse

# Run timestamp and user that plans use when no ``run`` is passed.
DEFAULT_RUN = Run(datetime(2024, 2, 6, 19), "loader")


def create_sandbox(
    spark: SparkSession, data_dir: str, *tables: Table, database: str | None = None
) -> Warehouse:
    """Create a warehouse in the shared scratch folder, seeded with ``tables`` from ``data_dir``."""
    source_paths = {table.name: table_path(data_dir, table.name) for table in tables}
    return Warehouse(spark, create_scratch_folder(spark), source_paths, database)


def create_named_sandbox(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a sandbox with a unique database. A persistent catalog retains it after the application exits."""
    return create_sandbox(
        spark, data_dir, *tables, database=f"sandbox_{uuid.uuid4().hex}"
    )


def read_staging(
    spark: SparkSession, data_dir: str, spec: StagingSpec
) -> tuple[DataFrame, int | None]:
    """Read a staging table and its retention period in days."""
    staging_df, lookups_df = read_tables(spark, data_dir, spec.table, LOOKUPS)
    return staging_df, staging.retention_days(lookups_df, spec)


def read_loadable(
    spark: SparkSession, data_dir: str, spec: StagingSpec, run: Run
) -> DataFrame:
    """Read the staging rows that are eligible for loading, cast to their target types."""
    staging_df, retention_days = read_staging(spark, data_dir, spec)
    return staging.loadable_rows(staging_df, spec, retention_days, run)


def results_to_dataframe(
    spark: SparkSession, results: Sequence[object], **column_types: DataType
) -> DataFrame:
    """Convert a job's result dataclasses to a DataFrame."""
    return literal_dataframe(
        spark, [asdict(result) for result in results], build_schema(**column_types)
    )
