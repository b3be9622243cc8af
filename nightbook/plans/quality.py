"""Data quality checks for landed files and the accounts and holdings tables."""

from pyspark.sql import DataFrame, SparkSession

from nightbook.reports import feed_files, prices, reconciliation, series
from nightbook.schemas import (
    ACCOUNTS,
    CALENDAR_DAYS,
    FEED_FILES,
    FEEDS,
    HOLDINGS,
    LOADS,
    STATUS_UPDATES,
)
from nightbook.sources.tables import read_table, read_tables


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each landed file's contents, whether it parses and whether it is a duplicate."""
    return feed_files.audit_files(read_table(spark, data_dir, FEED_FILES))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each export to detect schema drift: added, removed or malformed fields."""
    return feed_files.detect_schema_drift(read_table(spark, data_dir, FEED_FILES))


def reconcile_import_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each import's reported row count with the record count of its file."""
    table_dfs = read_tables(spark, data_dir, FEED_FILES, LOADS, STATUS_UPDATES)
    return feed_files.reconcile_import_counts(*table_dfs)


def reconcile_account_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's reported value with the sum of its latest holdings."""
    return reconciliation.reconcile_account_values(
        *read_tables(spark, data_dir, ACCOUNTS, HOLDINGS)
    )


def orphan_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings whose account number matches no active account."""
    return reconciliation.orphan_holdings(
        *read_tables(spark, data_dir, HOLDINGS, ACCOUNTS)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that violate a not-null, unique, check, primary key or foreign key constraint."""
    tables = ACCOUNTS, HOLDINGS, LOADS, FEEDS, CALENDAR_DAYS, STATUS_UPDATES
    return reconciliation.find_rule_violations(*read_tables(spark, data_dir, *tables))


def holdings_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which an account's holdings were not loaded."""
    return series.coverage_gaps(*read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS))


def price_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities whose price differs across accounts on the same date."""
    return prices.find_price_discrepancies(read_table(spark, data_dir, HOLDINGS))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities whose price was unchanged for five or more trading days."""
    return prices.stale_price_runs(
        *read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS)
    )
