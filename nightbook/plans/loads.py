"""Clean the staging tables and load accounts and holdings from them."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightbook.functions.amounts import total
from nightbook.jobs import accounts as account_jobs
from nightbook.jobs import holdings as holding_jobs
from nightbook.jobs.staging import purge_staging
from nightbook.operators import staging
from nightbook.operators.merge import merge_actions
from nightbook.operators.staging import (
    ACCOUNT_STAGING,
    ALL_STAGING,
    HOLDING_STAGING,
    SESSION_STAGING,
)
from nightbook.plans.sandbox import (
    DEFAULT_RUN,
    create_named_sandbox,
    read_loadable,
    read_staging,
    results_to_dataframe,
    create_sandbox,
)
from nightbook.reports import staging as reports
from nightbook.run import Run
from nightbook.schemas import (
    ACCOUNTS,
    BIGINT,
    CALENDAR_DAYS,
    DATE,
    FLAG,
    HOLDING_KEY,
    HOLDINGS,
    LOOKUPS,
    STG_ACCOUNTS,
    STG_HOLDINGS,
    STG_SESSIONS,
    TEXT,
)
from nightbook.sources.tables import read_table, read_tables

HOLDING_LOAD_TABLES = (STG_HOLDINGS, HOLDINGS, LOOKUPS, CALENDAR_DAYS)
_SCRUB_COLUMNS = ("row_id", "row_state", "modified_at", "modified_by")


def scrub_account_staging(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each staged account's row state after cleaning; null means ready to load."""
    staged_df, retention = read_staging(spark, data_dir, ACCOUNT_STAGING)
    return staging.clean_staging(staged_df, ACCOUNT_STAGING, retention, run).select(
        *_SCRUB_COLUMNS
    )


def scrub_session_staging(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each staged market session's row state after cleaning."""
    staged_df, retention = read_staging(spark, data_dir, SESSION_STAGING)
    return staging.clean_staging(staged_df, SESSION_STAGING, retention, run).select(
        *_SCRUB_COLUMNS
    )


def scrub_holding_staging(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each staged position's row state after cleaning, and whether the next load includes it."""
    staged_df, retention = read_staging(spark, data_dir, HOLDING_STAGING)
    latest_date = staging.latest_pending_date(
        staged_df, HOLDING_STAGING, retention, run
    ).scalar()
    in_next_load = staging.is_pending() & (
        HOLDING_STAGING.typed_key("as_of_date") == latest_date
    )
    cleaned_df = staging.clean_staging(staged_df, HOLDING_STAGING, retention, run)
    return cleaned_df.select(*_SCRUB_COLUMNS, in_next_load.alias("loads_next"))


def purge_expired_staging(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Apply the retention policy and count purged and retained rows by staging table and state."""
    warehouse = create_sandbox(
        spark, data_dir, STG_ACCOUNTS, STG_HOLDINGS, STG_SESSIONS, LOOKUPS
    )
    return results_to_dataframe(
        spark,
        purge_staging(warehouse, run),
        table_name=TEXT,
        state_label=TEXT,
        retention_days=BIGINT,
        rows_purged=BIGINT,
        rows_kept=BIGINT,
    )


def typing_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending values in each column that would be cast to null on load."""
    account_failures_df, holding_failures_df = (
        reports.profile_cast_failures(read_table(spark, data_dir, spec.table), spec)
        for spec in (ACCOUNT_STAGING, HOLDING_STAGING)
    )
    return account_failures_df.union(holding_failures_df)


def staging_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending rows that would fail validation, by staging table and reason."""
    rejection_dfs = (
        reports.rejection_reasons(read_table(spark, data_dir, spec.table), spec)
        for spec in ALL_STAGING
    )
    return reduce(DataFrame.union, rejection_dfs)


def holdings_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged holdings per file and date, flagged if they were not the previous close."""
    return reports.holdings_freshness(
        *read_tables(spark, data_dir, STG_HOLDINGS, CALENDAR_DAYS)
    )


def holdings_restatement_diff(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the positions that loading the pending holdings would add, remove or change."""
    pending_df = read_loadable(spark, data_dir, HOLDING_STAGING, run)
    return reports.restatement_diff(read_table(spark, data_dir, HOLDINGS), pending_df)


def account_merge_actions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the account merge's change log. An empty snapshot is rejected and yields no rows."""
    snapshot_df = read_loadable(spark, data_dir, ACCOUNT_STAGING, run).select(
        "entity_id"
    )
    actions_df = merge_actions(
        read_table(spark, data_dir, ACCOUNTS), snapshot_df, ["entity_id"]
    )
    return actions_df.filter(snapshot_df.exists())


def load_accounts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Merge the staged snapshot and return the accounts table."""
    warehouse = create_sandbox(spark, data_dir, STG_ACCOUNTS, ACCOUNTS, LOOKUPS)
    account_jobs.load_accounts(warehouse, run)
    return warehouse.read(ACCOUNTS).select(ACCOUNTS.schema.names)


def load_bucketed_accounts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Merge into the bucketed accounts catalog table and return it. Only the snapshot is shuffled."""
    warehouse = create_named_sandbox(spark, data_dir, STG_ACCOUNTS, ACCOUNTS, LOOKUPS)
    warehouse.name_tables(ACCOUNTS)
    account_jobs.load_accounts(warehouse, run)
    return spark.table(f"{warehouse.database}.{ACCOUNTS.name}").select(
        ACCOUNTS.schema.names
    )


def load_accounts_reactivating(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Merge the snapshot and return all accounts, reactivating and flagging those that reappear."""
    warehouse = create_sandbox(spark, data_dir, STG_ACCOUNTS, ACCOUNTS, LOOKUPS)
    pre_merge_df = warehouse.read(ACCOUNTS).select(
        "entity_id", F.col("active").alias("was_active")
    )
    account_jobs.load_accounts(warehouse, run, reactivate=True)
    output_cols = (
        "entity_id",
        "account_number",
        "account_value",
        "senior_advisor",
        "created_at",
        "active",
    )
    reactivated = F.expr("active AND was_active IS FALSE").alias("reactivated")
    return (
        warehouse.read(ACCOUNTS)
        .join(pre_merge_df, "entity_id", "left")
        .select(*output_cols, reactivated)
    )


def load_holdings(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the latest pending date and return the holdings table."""
    warehouse = create_sandbox(spark, data_dir, *HOLDING_LOAD_TABLES)
    holding_jobs.load_holdings(warehouse, run)
    return warehouse.read(HOLDINGS).select(HOLDINGS.schema.names)


def restate_holdings_date(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    as_of_date: date = date(2024, 1, 31),
) -> DataFrame:
    """Overwrite a past ``as_of_date`` with its corrected snapshot and return the holdings."""
    warehouse = create_sandbox(spark, data_dir, *HOLDING_LOAD_TABLES)
    holding_jobs.load_holdings(warehouse, run, [as_of_date])
    value_cols = "quantity", "price", "notional", "purchase_date", "created_at"
    return warehouse.read(HOLDINGS).select(*HOLDING_KEY, *value_cols)


def backfill_holdings(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load all pending dates and return totals and load metrics for every holdings date."""
    warehouse = create_sandbox(spark, data_dir, *HOLDING_LOAD_TABLES)
    load_metrics_df = results_to_dataframe(
        spark,
        holding_jobs.backfill_holdings(warehouse, run),
        as_of_date=DATE,
        rows_deleted=BIGINT,
        rows_inserted=BIGINT,
        warning=FLAG,
    )
    return (
        warehouse.read(HOLDINGS)
        .groupBy("as_of_date")
        .agg(F.count("*").alias("row_count"), total("notional").alias("total_notional"))
        .join(load_metrics_df, "as_of_date", "left")
        .fillna({"rows_deleted": 0, "rows_inserted": 0, "warning": False})
        .select(
            "as_of_date",
            "rows_deleted",
            "rows_inserted",
            "row_count",
            "total_notional",
            "warning",
        )
    )


def upsert_holdings(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the staged rows as corrections and return the holdings."""
    warehouse = create_sandbox(spark, data_dir, STG_HOLDINGS, HOLDINGS, LOOKUPS)
    holding_jobs.upsert_holdings(warehouse, run)
    return (
        warehouse.read(HOLDINGS)
        .select(HOLDINGS.schema.names)
        .drop("created_by", "modified_by")
    )
