"""Plans for maintaining and monitoring the load ledger and running the jobs it drives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightbook.jobs import daily, feed_steps
from nightbook.jobs import ledger as jobs
from nightbook.jobs.holdings import load_holdings
from nightbook.operators import ledger, statuses
from nightbook.operators.columns import apply_defaults
from nightbook.plans.sandbox import (
    DEFAULT_RUN,
    create_named_sandbox,
    results_to_dataframe,
    create_sandbox,
)
from nightbook.reports import ledger as reports
from nightbook.reports.tables import SECTIONS, section_counts
from nightbook.run import Run
from nightbook.schemas import (
    ACCOUNTS,
    BIGINT,
    CALENDAR_DAYS,
    DOWNLOAD_MATCHES,
    FEED_FILES,
    FEEDS,
    FILE_ARRIVALS,
    HOLDINGS,
    HOURLY_STATUS_COUNTS,
    INT,
    LOADS,
    LOOKUPS,
    STATUS_UPDATES,
    STG_ACCOUNTS,
    STG_HOLDINGS,
    TEXT,
)
from nightbook.sources.tables import read_tables, stream_table
from nightbook.streaming import downloads, feed_cycle, stalls
from nightbook.streaming import statuses as status_streams

_STEP_TABLES = (
    LOADS,
    FEEDS,
    CALENDAR_DAYS,
    LOOKUPS,
    STG_ACCOUNTS,
    STG_HOLDINGS,
    ACCOUNTS,
    HOLDINGS,
)
_QUEUED_COLUMNS = ("feed_id", "load_id", "as_of_date", "status_code", "details")


def queue_due_loads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Queue loads for the feeds that are due and have not run, and return the new ledger rows."""
    warehouse = create_sandbox(spark, data_dir, FEEDS, LOADS, CALENDAR_DAYS)
    return jobs.queue_loads(warehouse, run).rows.select(
        *_QUEUED_COLUMNS, "created_at", "active"
    )


def queue_loads_on_demand(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    day: date = date(2024, 1, 22),
) -> DataFrame:
    """Return the rows queued by two manual calls: an ``override`` for ``day``, then a ``force`` for today."""
    warehouse = create_sandbox(spark, data_dir, FEEDS, LOADS)

    def queue_and_label(call_name: str, **options: date | bool) -> DataFrame:
        queued = jobs.queue_loads(warehouse, run, **options)
        return queued.rows.select(F.lit(call_name).alias("call_name"), *_QUEUED_COLUMNS)

    return queue_and_label("override", as_of_date=day).union(
        queue_and_label("force", force=True)
    )


def list_open_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every open load with its date range, its next step and that step's argument."""
    loads = ledger.open_loads(
        *read_tables(spark, data_dir, LOADS, FEEDS, CALENDAR_DAYS)
    )
    load_columns = (
        "load_id",
        "feed_name",
        "as_of_date",
        "status_name",
        "start_date",
        "end_date",
    )
    return ledger.render_parameters(loads).select(
        *load_columns, "next_step", "argument"
    )


def validate_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every status update with its target status and outcome: accepted, or the rejection reason."""
    validated = statuses.validate_status_updates(
        *read_tables(spark, data_dir, STATUS_UPDATES, LOADS)
    )
    return validated.select("update_id", "load_id", "target_status", "outcome")


def apply_status_updates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Apply the accepted status updates and return the resulting ledger."""
    warehouse = create_sandbox(spark, data_dir, STATUS_UPDATES, LOADS)
    jobs.apply_status_updates(warehouse, run)
    return warehouse.read(LOADS).select(LOADS.schema.names)


def import_downloaded_loads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stage the file of every downloaded load and return the outcome per load."""
    warehouse = create_sandbox(
        spark, data_dir, LOADS, FEEDS, FEED_FILES, STG_ACCOUNTS, STG_HOLDINGS
    )
    outcomes = feed_steps.import_downloaded_loads(warehouse, run)
    return outcomes.select(
        "load_id", "import_step", "file_id", "status_code", "rows_imported"
    )


def complete_imported_loads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load the target table of every imported load and return the outcome per load."""
    outcomes = feed_steps.complete_imported_loads(
        create_sandbox(spark, data_dir, *_STEP_TABLES), run
    )
    return outcomes.select(
        "load_id", "load_step", "target_date", "status_code", "rows_processed"
    )


def run_daily_cycle(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the five daily jobs and return the affected row count and resulting table row count for each."""
    results = daily.run_daily_cycle(create_sandbox(spark, data_dir, *daily.INPUTS), run)
    return results_to_dataframe(
        spark,
        results,
        step_no=INT,
        step_name=TEXT,
        rows_affected=BIGINT,
        table_rows=BIGINT,
    )


def publish_queryable_tables(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    day: date = date(2024, 2, 2),
) -> DataFrame:
    """Run the daily cycle, restate or clear the holdings for ``day``, and query the catalog tables' counts via SQL."""
    warehouse = create_named_sandbox(spark, data_dir, *daily.INPUTS)
    warehouse.name_tables(*(table for table, _ in SECTIONS))
    daily.run_daily_cycle(warehouse, run)
    load_holdings(warehouse, run, [day], allow_empty=True)
    return section_counts(spark, warehouse.database, run.now)


def missing_loads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List the past trade days on which an active feed should have run but did not."""
    return reports.missing_loads(
        *read_tables(spark, data_dir, FEEDS, LOADS, CALENDAR_DAYS), run.today
    )


def load_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long loads take from one status to the next, by day."""
    return reports.step_durations(*read_tables(spark, data_dir, STATUS_UPDATES, LOADS))


def feed_reliability(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report each feed's completed, failed, rerun and overdue loads after applying the status updates."""
    feeds, loads, updates, calendar_days = read_tables(
        spark, data_dir, FEEDS, LOADS, STATUS_UPDATES, CALENDAR_DAYS
    )
    updated_loads = statuses.apply_status_updates(loads, updates, run)
    return reports.feed_reliability(feeds, updated_loads, calendar_days, run.today)


def stream_status_updates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Process the status updates as a stream and return the resulting ledger."""
    warehouse = create_sandbox(spark, data_dir, LOADS)
    updates = stream_table(spark, data_dir, STATUS_UPDATES)
    status_streams.stream_status_updates(
        warehouse, lambda: run, updates
    ).awaitTermination()
    loads = apply_defaults(warehouse.read(LOADS), statuses.UPDATE_TRACKING)
    applied_count = F.zeroifnull("updates_applied").alias("updates_applied")
    return loads.select(
        "load_id", "status_code", "details", "last_update_id", applied_count
    )


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates, rejections, completions and errors per hour from the status update stream."""
    warehouse = create_sandbox(spark, data_dir, LOADS)
    updates = stream_table(spark, data_dir, STATUS_UPDATES)
    status_streams.stream_hourly_status_counts(warehouse, updates).awaitTermination()
    return warehouse.read(HOURLY_STATUS_COUNTS)


def stream_stalled_loads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Detect stalls in the update stream: periods when a load stayed in an open status for more than an hour."""
    warehouse = create_sandbox(spark, data_dir, LOADS)
    updates = stream_table(spark, data_dir, STATUS_UPDATES)
    stalls.stream_stalled_loads(warehouse, updates).awaitTermination()
    return stalls.read_stalls(warehouse, run.now).drop("as_of_date")


def stream_match_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the update and file arrival streams, and return the match result for every reported or landed path."""
    warehouse = create_sandbox(spark, data_dir, LOADS)
    updates, files = (
        stream_table(spark, data_dir, table)
        for table in (STATUS_UPDATES, FILE_ARRIVALS)
    )
    downloads.stream_match_downloads(warehouse, updates, files).awaitTermination()
    return warehouse.read(DOWNLOAD_MATCHES).drop("seen_on")


def stream_ledger_driven_loads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the streaming feed cycle and return the ledger with the imported and loaded row counts per load."""
    warehouse = create_sandbox(spark, data_dir, *_STEP_TABLES)
    updates, files = (
        stream_table(spark, data_dir, table) for table in (STATUS_UPDATES, FEED_FILES)
    )
    feed_cycle.stream_feed_cycle(
        warehouse, lambda: run, updates, files
    ).awaitTermination()
    loads = warehouse.read(LOADS).select(
        "load_id", "feed_id", "as_of_date", "status_code", "details"
    )
    return loads.join(
        feed_cycle.summarize_work_per_load(warehouse), "load_id", "left"
    ).fillna({"steps_run": 0})
