"""Readers for Parquet tables stored as ``<name>.parquet`` under one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightbook.schemas import FEED_FILES, Table


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_documents(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the ``feed_files`` rows of the given ``kind``."""
    return read_table(spark, data_dir, FEED_FILES).filter(F.col("kind") == kind)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that processes each existing and new file once."""
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    glob_pattern = table_path(data_dir, "{" + table.name + "}")
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)


def check_schema(table: Table, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` unless ``actual_schema`` has every declared column with its declared type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name.lower(), 'missing')}"
        for field in table.schema
        if actual_types.get(field.name.lower()) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")
