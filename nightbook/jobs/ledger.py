"""Queue loads and update their status. Only the affected ledger partitions are rewritten."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.periods import EPOCH
from nightbook.functions.times import epoch_micros
from nightbook.operators import statuses
from nightbook.operators.columns import with_audit_columns
from nightbook.operators.ledger import with_queued_status, due_loads
from nightbook.operators.ordering import with_exclusive_prefix_sum
from nightbook.operators.queue_checks import due_feeds_per_check, check_kind_ordinal
from nightbook.operators.tally import WriteMetrics
from nightbook.run import Run
from nightbook.schemas import (
    APPLIED_UPDATES,
    CALENDAR_DAYS,
    FEEDS,
    LOADS,
    QUEUE_CHECKS,
    REFUSED_UPDATES,
    STATUS_UPDATES,
    Table,
)
from nightbook.session import materialize
from nightbook.sources.warehouse import Warehouse, get_partition_dates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Queued:
    """The newly written ledger rows and their count."""

    rows: DataFrame
    count: int


def queue_loads(
    warehouse: Warehouse,
    run: Run,
    as_of_date: date | None = None,
    force: bool = False,
    feed_id: int | None = None,
    feed_name: str | None = None,
) -> Queued:
    """Append a queued load for each feed returned by ``due_loads``, with ids above the current maximum."""
    with warehouse.transaction():
        input_dfs = (warehouse.read(table) for table in (FEEDS, LOADS, CALENDAR_DAYS))
        return _enqueue_loads(
            warehouse,
            run,
            due_loads(*input_dfs, run, as_of_date, force, feed_id, feed_name),
            {},
        )


def queue_missed_checks(
    warehouse: Warehouse,
    run: Run,
    checks: DataFrame | None = None,
    feed_id: int | None = None,
    feed_name: str | None = None,
) -> Queued:
    """Queue in one run the loads that ``checks`` would have queued if run sequentially.

    Use this to catch up after scheduler downtime. ``checks`` defaults to the ``queue_checks`` table.
    A rerun requeues only the forced loads.
    """
    with warehouse.transaction():
        input_dfs = (warehouse.read(table) for table in (FEEDS, LOADS, CALENDAR_DAYS))
        checks = warehouse.read(QUEUE_CHECKS) if checks is None else checks
        due_df = due_feeds_per_check(*input_dfs, checks, feed_id, feed_name).filter(
            "would_queue"
        )
        sort_keys = {
            "_time": epoch_micros("checked_at"),
            "_kind": check_kind_ordinal(),
            "_day": F.unix_date("as_of_date"),
        }
        return _enqueue_loads(warehouse, run, with_queued_status(due_df), sort_keys)


def apply_status_updates(
    warehouse: Warehouse, run: Run, updates: DataFrame | None = None
) -> int:
    """Apply ``updates`` (default: the ``status_updates`` table) and return the number of loads updated.

    Idempotent: each update is processed once and recorded in ``applied_updates`` with its outcome,
    so a rerun never reverts a load to an earlier status.
    """
    with warehouse.transaction():
        updates_df = _with_sent_week(
            warehouse.read(STATUS_UPDATES) if updates is None else updates
        )
        # A duplicate has the same week and id as its original, so only scan those weeks and that id range.
        update_id = F.col("update_id")
        weeks, *id_range = updates_df.agg(
            F.collect_set("sent_week"), F.min(update_id), F.max(update_id)
        ).first()
        processed_df = (
            warehouse.read(APPLIED_UPDATES, weeks)
            .select(update_id)
            .filter(update_id.between(*id_range))
        )
        validated_df, metrics = _validate_updates(
            warehouse, updates_df.distinct().join(processed_df, "update_id", "anti")
        )
        validated_df = warehouse.append(APPLIED_UPDATES, validated_df, metrics)
        return _apply_validated_updates(
            warehouse, run, validated_df, metrics, APPLIED_UPDATES
        )


def apply_deduplicated_updates(
    warehouse: Warehouse, run: Run, updates: DataFrame
) -> int:
    """Like ``apply_status_updates``, for a stream that has already been deduplicated using its own state.

    ``applied_updates`` is neither read nor written. Rejected updates are recorded in ``refused_updates``.
    """
    with warehouse.transaction():
        validated_df, metrics = _validate_updates(warehouse, _with_sent_week(updates))
        validated_df = materialize(metrics.watch(validated_df))
        if any(metrics[reason] for reason in statuses.REJECTION_REASONS):
            warehouse.append(
                REFUSED_UPDATES, validated_df.filter(~statuses.is_accepted())
            )
        return _apply_validated_updates(
            warehouse, run, validated_df, metrics, REFUSED_UPDATES
        )


def write_ledger_changes(warehouse: Warehouse, run: Run, changes_df: DataFrame) -> None:
    """Update the ledger from ``changes_df``, which has one row of new values per ``load_id``."""
    if days := get_partition_dates(
        LOADS, warehouse.read(LOADS).join(changes_df, "load_id", "semi")
    ):
        warehouse.replace_days(
            LOADS,
            days,
            statuses.apply_changes(warehouse.read(LOADS, days), changes_df, run),
        )


def _enqueue_loads(
    warehouse: Warehouse, run: Run, due_df: DataFrame, sort_keys: dict[str, Column]
) -> Queued:
    """Append ``due_df`` to the ledger, assigning ids in order of the integer ``sort_keys``, then ``feed_id``."""
    first_id = (warehouse.read(LOADS).agg(F.max("load_id")).first()[0] or 0) + 1
    numbered_df = with_exclusive_prefix_sum(
        materialize(due_df.withColumns(sort_keys)),
        [*sort_keys, "feed_id"],
        F.lit(1),
        "_before",
    )
    load_id = (F.col("_before") + first_id).alias("load_id")
    new_loads_df = numbered_df.select(
        load_id, "feed_id", "as_of_date", "status_code", "details"
    )
    metrics = WriteMetrics(rows=F.count("*"))
    written_df = warehouse.append(LOADS, with_audit_columns(new_loads_df, run), metrics)
    log.info("loads: queued %d", metrics["rows"])
    return Queued(written_df, metrics["rows"])


def _with_sent_week(updates: DataFrame) -> DataFrame:
    sent_week = F.next_day(F.coalesce(F.to_date("sent_at"), F.lit(EPOCH)), "Sunday") - 7
    return updates.select(*STATUS_UPDATES.schema.names, sent_week.alias("sent_week"))


def _validate_updates(
    warehouse: Warehouse, updates: DataFrame
) -> tuple[DataFrame, WriteMetrics]:
    """Return the validated updates and their write metrics: rejection counts and affected ledger ``days``."""
    loads_df = warehouse.read(LOADS).select(
        "load_id", F.col("as_of_date").alias("_load_date")
    )
    rejection_counts = {
        reason: F.count_if(F.col("outcome") == reason)
        for reason in statuses.REJECTION_REASONS
    }
    days = F.collect_set(
        F.when(statuses.is_accepted(), F.col("_load_date").cast("string"))
    )
    return statuses.validate_deduplicated_updates(updates, loads_df), WriteMetrics(
        days=days, **rejection_counts
    )


def _apply_validated_updates(
    warehouse: Warehouse,
    run: Run,
    validated_df: DataFrame,
    metrics: WriteMetrics,
    audit_table: Table,
) -> int:
    if rejection_counts := {
        reason: count
        for reason in statuses.REJECTION_REASONS
        if (count := metrics[reason])
    }:
        log.warning(
            "loads: refused updates %s; see %s", rejection_counts, audit_table.name
        )
    days = [date.fromisoformat(day) for day in metrics["days"]]
    if not days:
        return 0
    latest_df = statuses.latest_updates(validated_df.filter(statuses.is_accepted()))
    ledger_metrics = WriteMetrics(updated=F.count_if("_updated"))
    warehouse.replace_days(
        LOADS,
        days,
        statuses.apply_latest_updates(warehouse.read(LOADS, days), latest_df, run),
        ledger_metrics,
    )
    log.info("loads: updated %d", ledger_metrics["updated"])
    return ledger_metrics["updated"]
