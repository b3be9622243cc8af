"""Portfolio analytics over accounts and their holdings."""

from pyspark.sql import DataFrame, SparkSession

from nightbook.operators.flatten import ACCOUNT_LAYOUT
from nightbook.reports import (
    account_exports,
    estimates,
    identities,
    portfolio,
    profiles,
    returns,
    series,
)
from nightbook.schemas import ACCOUNTS, CALENDAR_DAYS, HOLDINGS, STG_ACCOUNTS
from nightbook.sources.tables import read_documents, read_table, read_tables


def advisor_assets_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily assets under management at the advisor, market leader and firm levels."""
    return portfolio.assets_by_advisor(
        *read_tables(spark, data_dir, HOLDINGS, ACCOUNTS)
    )


def top_positions_per_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's five largest positions with their portfolio weights."""
    return portfolio.top_positions(*read_tables(spark, data_dir, HOLDINGS, ACCOUNTS))


def month_end_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's allocation by asset class on the last trading day of each month."""
    return portfolio.month_end_allocation(
        *read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS)
    )


def period_to_date_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily value and its change since each prior period end."""
    return series.period_to_date_change(
        *read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS)
    )


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions opened, closed, increased or decreased between consecutive trading days."""
    return series.position_changes(
        *read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS)
    )


def fill_holdings_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings for every trading day, forward-filling gaps from each account's last snapshot."""
    return series.forward_fill_positions(
        *read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS)
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each account's number, advisor, risk profile and mandate."""
    return account_exports.account_history(
        read_documents(spark, data_dir, ACCOUNT_LAYOUT.kind)
    )


def holdings_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily holdings to an account, household and advisor via an as-of join on account number."""
    documents_df = read_documents(spark, data_dir, ACCOUNT_LAYOUT.kind)
    return account_exports.owners_as_of(
        read_table(spark, data_dir, HOLDINGS), documents_df
    )


def monthly_account_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly time-weighted price return and maximum drawdown."""
    return returns.monthly_returns(
        *read_tables(spark, data_dir, HOLDINGS, CALENDAR_DAYS)
    )


def account_export_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and dropped accounts per export to help detect incomplete exports."""
    return account_exports.export_turnover(
        read_documents(spark, data_dir, ACCOUNT_LAYOUT.kind)
    )


def link_security_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group security IDs into instruments by shared CUSIPs and symbols."""
    return identities.link_securities(read_table(spark, data_dir, HOLDINGS))


def link_account_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group account IDs linked by shared or reassigned account numbers."""
    return identities.link_accounts(
        *read_tables(spark, data_dir, ACCOUNTS, STG_ACCOUNTS)
    )


def approx_distinct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account, security and position counts per day, per month and overall."""
    return estimates.distinct_counts(read_table(spark, data_dir, HOLDINGS))


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position value quantiles per date and asset class."""
    return estimates.position_quantiles(read_table(spark, data_dir, HOLDINGS))


def approx_most_held_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the securities that account for at least 0.5% of all positions."""
    return estimates.most_held_securities(read_table(spark, data_dir, HOLDINGS))


def cluster_accounts_by_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four peer groups by their latest asset allocation."""
    return profiles.cluster_accounts(read_table(spark, data_dir, HOLDINGS))


def predict_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict risk profiles from holdings to suggest missing values and cross-check recorded ones."""
    return profiles.predict_risk_profiles(
        *read_tables(spark, data_dir, ACCOUNTS, HOLDINGS)
    )
