"""Run the end-to-end feed cycle continuously from the streams of status updates and landed files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightbook.functions.times import timestamp_ntz_literal
from nightbook.jobs import feed_steps
from nightbook.jobs.ledger import apply_deduplicated_updates
from nightbook.operators.statuses import COMPLETED, IMPORTED
from nightbook.run import Run
from nightbook.schemas import BIGINT, FEED_FILES, LOAD_STEPS, STATUS_UPDATES
from nightbook.sources.warehouse import Warehouse
from nightbook.streaming.batches import Clock, start_batch_stream


def stream_feed_cycle(
    warehouse: Warehouse,
    clock: Clock,
    updates_df: DataFrame,
    files_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Advance loads from downloaded to completed as their updates and ``feed_files`` rows arrive.

    Each micro-batch runs these steps in order and commits them atomically:

    1. Append the new files and apply the new status updates to the ledger.
    2. Complete the loads that external processes reported as imported, using the rows they staged.
    3. Import the downloaded loads whose file has arrived. The rest stay pending, since a load's update
       and its file may arrive in either order.
    4. Run the load steps for those loads, each for its own target date. Their files are merged into
       their exports, because the files in one micro-batch are not a full snapshot of the firm.
    """
    stream_df = updates_df.dropDuplicates(["update_id"]).unionByName(
        files_df, allowMissingColumns=True
    )
    return start_batch_stream(
        warehouse,
        "feed_cycle",
        stream_df,
        lambda batch_df: _process_cycle_batch(warehouse, clock(), batch_df),
        trigger_interval,
        stateful=True,
    )


def summarize_work_per_load(warehouse: Warehouse) -> DataFrame:
    """Return ``steps_run``, ``rows_imported`` and ``rows_processed`` for each load the cycle handled."""
    status = F.col("status_code")
    row_count = F.col("details").try_cast(BIGINT)
    return (
        warehouse.read(LOAD_STEPS)
        .groupBy("load_id")
        .agg(
            F.count("*").alias("steps_run"),
            F.sum(F.when(status == IMPORTED, row_count)).alias("rows_imported"),
            F.sum(F.when(status == COMPLETED, row_count)).alias("rows_processed"),
        )
    )


def _process_cycle_batch(warehouse: Warehouse, run: Run, batch_df: DataFrame) -> None:
    files_df = batch_df.filter(F.isnotnull("file_id")).select(FEED_FILES.schema.names)
    updates_df = batch_df.filter(F.isnotnull("update_id")).select(
        STATUS_UPDATES.schema.names
    )
    file_count, update_count = batch_df.agg(
        F.count("file_id"), F.count("update_id")
    ).first()
    if file_count:
        warehouse.append(FEED_FILES, files_df)
    if update_count:
        apply_deduplicated_updates(warehouse, run, updates_df)
    reported_df = feed_steps.complete_imported_loads(warehouse, run)
    imported_df = feed_steps.import_downloaded_loads(
        warehouse, run, wait_for_files=True
    )
    merged_df = feed_steps.complete_loads_from_exports(warehouse, run, imported_df)
    columns = (
        "load_id",
        "status_code",
        "details",
        timestamp_ntz_literal(run.now).alias("recorded_at"),
    )
    step_dfs = (
        outcomes_df.select(*columns)
        for outcomes_df in (reported_df, imported_df, merged_df)
    )
    warehouse.append(LOAD_STEPS, reduce(DataFrame.union, step_dfs))
