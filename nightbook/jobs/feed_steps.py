"""Run the pending import and load steps for loads in the ledger.

A load's new status is committed atomically with its data. The status therefore never advances before
the table is written, and a rerun after an interruption picks up exactly the unfinished loads.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.constants import literal_dataframe
from nightbook.jobs.accounts import load_accounts
from nightbook.jobs.exports import load_staged_exports
from nightbook.jobs.holdings import load_holdings
from nightbook.jobs.imports import stage_delivery
from nightbook.jobs.ledger import write_ledger_changes
from nightbook.jobs.staging import StagingArea
from nightbook.operators.flatten import ACCOUNT_LAYOUT, HOLDING_LAYOUT, FeedLayout
from nightbook.operators.joins import join_lookup
from nightbook.operators.ledger import open_loads, with_feed_columns
from nightbook.operators.sizing import repartition_by_size
from nightbook.operators.staging import HOLDING_STAGING, is_candidate
from nightbook.operators.statuses import COMPLETED, DOWNLOADED, ERROR, IMPORTED
from nightbook.run import Run
from nightbook.schemas import (
    BIGINT,
    CALENDAR_DAYS,
    DATE,
    FEED_FILES,
    FEEDS,
    FILE_LOG,
    INT,
    LOADS,
    TEXT,
    build_schema,
)
from nightbook.session import materialize
from nightbook.sources.landing import from_table
from nightbook.sources.warehouse import Warehouse, get_partition_dates

# Step names referenced by the feed configuration.
IMPORT_STEPS = {"import_accounts": ACCOUNT_LAYOUT, "import_holdings": HOLDING_LAYOUT}
LOAD_ACCOUNTS = "load_accounts"
LOAD_HOLDINGS = "load_holdings"
_LOAD_STEP_OF = {ACCOUNT_LAYOUT.kind: LOAD_ACCOUNTS, HOLDING_LAYOUT.kind: LOAD_HOLDINGS}
_NOTHING_TO_LOAD = "Nothing to load"
_COMPLETIONS = build_schema(
    load_id=BIGINT,
    load_step=TEXT,
    target_date=DATE,
    rows_processed=BIGINT,
    status_code=INT,
    details=TEXT,
)


def import_downloaded_loads(
    warehouse: Warehouse,
    run: Run,
    steps: Mapping[str, FeedLayout] = IMPORT_STEPS,
    wait_for_files: bool = False,
) -> DataFrame:
    """Stage the file of each downloaded load, using the layout of its feed's import step.

    A load is marked ``IMPORTED`` with its row count in ``details``, or ``ERROR`` if its file is missing or
    not valid JSON. With ``wait_for_files``, a load whose file is missing stays ``DOWNLOADED``.

    Returns ``load_id``, ``import_step``, ``file_id``, ``rows_imported``, ``status_code`` and
    ``details`` for each processed load.
    """
    with warehouse.transaction():
        loads = _get_downloaded_loads(warehouse, list(steps), wait_for_files)
        file_log = _stage_files(
            warehouse, run, loads.filter(F.isnotnull("file_id")), steps
        )
        counts = file_log.filter("readable").select("load_id", "record_count")
        outcomes = loads.join(counts, "load_id", "left").select(
            "load_id",
            "import_step",
            "file_id",
            F.col("record_count").alias("rows_imported"),
        )
        error_message = F.when(F.isnull("file_id"), "File not found").otherwise(
            "File is not valid JSON"
        )
        return record_outcomes(
            warehouse, run, outcomes, "rows_imported", IMPORTED, error_message
        )


def _get_downloaded_loads(
    warehouse: Warehouse, steps: list[str], require_file: bool
) -> DataFrame:
    loads = warehouse.read(LOADS).filter(
        F.col("active") & (F.col("status_code") == DOWNLOADED)
    )
    loads = loads.select("load_id", "feed_id", F.col("details").alias("file_path"))
    loads = with_feed_columns(loads, warehouse.read(FEEDS), "import_step")
    files = warehouse.read(FEED_FILES).select(
        "file_path", "file_id", "exported_at", "received_at"
    )
    join_type = "inner" if require_file else "left"
    return materialize(
        join_lookup(
            loads.filter(F.col("import_step").isin(steps)),
            files,
            ["file_path"],
            join_type,
        )
    )


def _stage_files(
    warehouse: Warehouse, run: Run, loads: DataFrame, steps: Mapping[str, FeedLayout]
) -> DataFrame:
    """Stage each load's file and return the resulting file log rows."""
    file_log = literal_dataframe(warehouse.spark, [], FILE_LOG.schema)
    for step in sorted(
        step for (step,) in loads.select("import_step").distinct().collect()
    ):
        step_loads = loads.filter(F.col("import_step") == step)
        documents = warehouse.read(
            FEED_FILES, get_partition_dates(FEED_FILES, step_loads)
        )
        delivery = from_table(
            documents,
            step_loads.select("file_id", "load_id", "file_path", "exported_at"),
        )
        # Repartition to avoid skew: files that arrived together are co-located, so a few tasks would parse them all.
        delivery = replace(
            delivery, texts=repartition_by_size(delivery.texts, "file_path")
        )
        staged = stage_delivery(
            warehouse, run, delivery, steps[step], order=("file_id", "load_id")
        )
        file_log = file_log.union(staged.receipts)
    return file_log


def complete_imported_loads(warehouse: Warehouse, run: Run) -> DataFrame:
    """Run the load step for all imported loads: once for accounts and once per holdings date.

    Loads processed in the same batch share its row count and are marked ``COMPLETED``. Loads whose batch
    is rejected as empty, or that have no date, are marked ``ERROR``.

    Returns ``load_id``, ``load_step``, ``target_date``, ``rows_processed``, ``status_code`` and
    ``details`` for each processed load.
    """
    pending_loads = _get_runnable_loads(warehouse, warehouse.read(LOADS))
    outcomes = [literal_dataframe(warehouse.spark, [], _COMPLETIONS)]
    handlers = {LOAD_ACCOUNTS: _run_account_loads, LOAD_HOLDINGS: _run_holding_loads}
    for step in sorted(
        step for (step,) in pending_loads.select("load_step").distinct().collect()
    ):
        with warehouse.transaction():
            load_counts = handlers[step](
                warehouse, run, pending_loads.filter(F.col("load_step") == step)
            )
            outcomes.append(_record_completions(warehouse, run, load_counts))
    return reduce(DataFrame.union, outcomes)


def complete_loads_from_exports(
    warehouse: Warehouse, run: Run, import_results: DataFrame
) -> DataFrame:
    """Like ``complete_imported_loads``, but for the loads just returned by ``import_downloaded_loads``.

    Each load's file is merged into its export rather than treated as a firm-wide snapshot, and its row
    count is its own number of distinct valid records. A holdings load processes only its end date if its
    feed has a load parameter, and otherwise the latest date in its file. A load with no such records is
    marked ``ERROR`` and changes no data. A load whose feed has no load step stays ``IMPORTED``.
    """
    newly_imported = import_results.filter(F.col("status_code") == IMPORTED).select(
        "load_id", "import_step"
    )
    outcomes = [literal_dataframe(warehouse.spark, [], _COMPLETIONS)]
    if newly_imported.isEmpty():
        return outcomes[0]
    pending_loads = _get_runnable_loads(
        warehouse, warehouse.read(LOADS).join(newly_imported, "load_id", "semi")
    )
    pending_loads = pending_loads.join(newly_imported, "load_id")
    step_pairs = {
        tuple(pair)
        for pair in pending_loads.select("import_step", "load_step")
        .distinct()
        .collect()
    }
    for import_step, layout in IMPORT_STEPS.items():
        load_step = _LOAD_STEP_OF[layout.kind]
        if (import_step, load_step) in step_pairs:
            step_pairs.remove((import_step, load_step))
            loads = pending_loads.filter(
                (F.col("import_step") == import_step)
                & (F.col("load_step") == load_step)
            )
            load_counts = materialize(
                _with_staged_key_counts(warehouse, run, loads, layout)
            )
            load_staged_exports(
                warehouse,
                run,
                layout,
                loads=load_counts.filter(F.isnotnull("rows_processed")),
            )
            outcomes.append(_record_completions(warehouse, run, load_counts))
    if step_pairs:
        # The remaining feeds import one record type and load the other, so the load step is unrelated to the file.
        outcomes.append(complete_imported_loads(warehouse, run))
    return reduce(DataFrame.union, outcomes)


def _get_runnable_loads(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    pending_loads = open_loads(
        loads,
        warehouse.read(FEEDS),
        warehouse.read(CALENDAR_DAYS),
        status_code=IMPORTED,
    )
    runnable = pending_loads.filter(
        F.col("load_step").isin(LOAD_ACCOUNTS, LOAD_HOLDINGS)
    )
    return materialize(
        runnable.select("load_id", "load_step", "load_parameter", "end_date")
    )


def _with_staged_key_counts(
    warehouse: Warehouse, run: Run, loads: DataFrame, layout: FeedLayout
) -> DataFrame:
    """Add each load's ``target_date`` and ``rows_processed``, its count of distinct staged keys for that date."""
    spec = layout.staging
    staged = warehouse.read(spec.table, [run.today]).filter(
        is_candidate(spec, None, run)
    )
    key_counts = staged.groupBy("load_id", spec.typed_date().alias("day")).agg(
        F.count_distinct(*spec.typed_keys()).alias("keys")
    )
    has_explicit_date = F.isnotnull("load_parameter") & F.lit(spec is HOLDING_STAGING)
    candidate = F.when(
        ~has_explicit_date | (F.col("day") == F.col("end_date")),
        F.struct("day", "keys"),
    )
    latest_per_load = (
        loads.join(key_counts, "load_id", "left")
        .groupBy(loads.columns)
        .agg(F.max(candidate).alias("latest"))
    )
    target_date = F.when(has_explicit_date, F.col("end_date")).otherwise(
        F.col("latest.day")
    )
    return latest_per_load.withColumns(
        {"target_date": target_date, "rows_processed": F.col("latest.keys")}
    )


def _record_completions(
    warehouse: Warehouse, run: Run, load_counts: DataFrame
) -> DataFrame:
    load_counts = load_counts.select(
        "load_id", "load_step", "target_date", "rows_processed"
    )
    return record_outcomes(
        warehouse,
        run,
        load_counts,
        "rows_processed",
        COMPLETED,
        F.lit(_NOTHING_TO_LOAD),
    )


def _run_account_loads(warehouse: Warehouse, run: Run, loads: DataFrame) -> DataFrame:
    action_count = 0 if loads.isEmpty() else load_accounts(warehouse, run)
    return loads.withColumns(
        {
            "target_date": F.lit(None).cast(DATE),
            "rows_processed": F.lit(action_count or None).cast(BIGINT),
        }
    )


def _run_holding_loads(warehouse: Warehouse, run: Run, loads: DataFrame) -> DataFrame:
    """Load holdings for each load's end date if its feed has a load parameter, else the latest pending date."""
    has_explicit_date = F.isnotnull("load_parameter")
    latest_date = None
    if not loads.filter(~has_explicit_date).isEmpty():
        latest_date = max(
            StagingArea(warehouse, HOLDING_STAGING, run).pending_dates(), default=None
        )
    dated_loads = loads.withColumn(
        "target_date",
        F.when(has_explicit_date, F.col("end_date")).otherwise(latest_date),
    )
    dates = [
        day
        for (day,) in dated_loads.select("target_date").dropna().distinct().collect()
    ]
    insert_counts = [
        {"target_date": load.as_of_date, "rows_processed": load.rows_inserted}
        for load in (load_holdings(warehouse, run, dates) if dates else [])
    ]
    counts = literal_dataframe(
        warehouse.spark,
        insert_counts,
        build_schema(target_date=DATE, rows_processed=BIGINT),
    )
    return join_lookup(dated_loads, counts, ["target_date"])


def record_outcomes(
    warehouse: Warehouse,
    run: Run,
    loads: DataFrame,
    count: str,
    success_status: int,
    error_message: Column,
) -> DataFrame:
    """Set each load to ``success_status`` with its ``count`` column as details, or to ``ERROR`` if that is null."""
    outcomes = loads.withColumns(
        {
            "status_code": F.when(F.isnull(count), ERROR).otherwise(success_status),
            "details": F.coalesce(F.col(count).cast("string"), error_message),
        }
    )
    write_ledger_changes(
        warehouse, run, outcomes.select("load_id", "status_code", "details")
    )
    return outcomes
