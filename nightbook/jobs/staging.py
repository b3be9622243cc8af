"""Consume rows from the staging tables and enforce their retention periods."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.operators import staging
from nightbook.operators.sizing import repartition_if_small
from nightbook.operators.staging import ALL_STAGING, StagingSpec
from nightbook.run import Run
from nightbook.schemas import LOOKUPS
from nightbook.sources.warehouse import Warehouse, get_partition_dates

log = logging.getLogger(__name__)


class StagingArea:
    """A warehouse staging table together with the retention period that applies to a run."""

    def __init__(self, warehouse: Warehouse, spec: StagingSpec, run: Run):
        self._warehouse = warehouse
        self._spec = spec
        self._run = run
        self._retention = staging.retention_days(warehouse.read(LOOKUPS), spec)
        self._unsettled_days: list[date] | None = None

    def pending_dates(self) -> list[date]:
        """Return the dates that have rows to load, oldest first.

        The same scan finds and caches the partitions that the next ``settle`` call will rewrite.
        """
        spec = self._spec
        load_date = F.when(
            staging.is_candidate(spec, self._retention, self._run), spec.typed_date()
        )
        unsettled_df = self._warehouse.read(spec.table).filter(self._is_unsettled())
        date_pairs = (
            unsettled_df.select(F.to_date(spec.table.dated_by), load_date)
            .distinct()
            .collect()
        )
        self._unsettled_days = sorted({day for day, _ in date_pairs})
        return sorted({pending_date for _, pending_date in date_pairs} - {None})

    def loadable(self) -> DataFrame:
        """Return the typed rows that are eligible for loading, without writing anything."""
        staged_df = self._warehouse.read(self._spec.table)
        return staging.loadable_rows(staged_df, self._spec, self._retention, self._run)

    def settle(
        self,
        scope: Column,
        dedup_within: Sequence[str] = (),
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        among: Column | None = None,
    ) -> DataFrame:
        """Clean and deduplicate the table, mark the surviving rows in ``scope`` complete and write it back.

        Only partitions with pending, stale or expired rows are rewritten. Rows supersede each other only
        if they match on the ``dedup_within`` columns and satisfy the ``among`` condition. ``prepare`` may
        add helper columns for these arguments. Returns all surviving rows, read from the new files, with
        ``_taken`` true for those in scope, so a load avoids a second shuffle. Call this inside the
        transaction that writes the target table.
        """
        table = self._spec.table
        run = self._run
        is_unsettled = self._is_unsettled()
        days, self._unsettled_days = self._unsettled_days, None
        if days is None:
            days = get_partition_dates(
                table, self._warehouse.read(table).filter(is_unsettled)
            )
        existing_df = self._warehouse.read(table, days)
        df = prepare(repartition_if_small(existing_df.filter(is_unsettled), "row_id"))
        df = staging.clean_staging(
            df, self._spec, self._retention, run, dedup_within, among
        )
        df = df.withColumn("_taken", staging.is_pending() & scope.eqNullSafe(True))
        df = staging.mark_complete(df, run, F.col("_taken"))
        # Copy rows processed by earlier runs unchanged, bypassing the deduplication shuffle.
        df = df.unionByName(existing_df.filter(~is_unsettled), allowMissingColumns=True)
        return self._warehouse.replace_days(table, days, df).filter(
            F.col("_taken") | staging.is_pending()
        )

    def take(self, scope: Column | None = None) -> DataFrame:
        """Run ``settle`` and return the typed fields of the deduplicated rows in ``scope`` (default: all)."""
        deduplicated_df = self.settle(F.lit(True) if scope is None else scope)
        return staging.typed_fields(deduplicated_df.filter("_taken"), self._spec)

    def _is_unsettled(self) -> Column:
        is_stale = F.col("row_state") == staging.IN_PROGRESS
        return (
            staging.is_pending()
            | is_stale
            | staging.is_expired(self._retention, self._run)
        )


@dataclass(frozen=True)
class PurgeResult:
    """Purged and retained row counts for one table and row state."""

    table_name: str
    state_label: str
    retention_days: int | None
    rows_purged: int
    rows_kept: int


def purge_staging(warehouse: Warehouse, run: Run) -> list[PurgeResult]:
    """Delete expired rows from all staging tables, including rows that were never loaded."""
    with warehouse.transaction():
        return [
            result
            for spec in ALL_STAGING
            for result in _purge_table(warehouse, spec, run)
        ]


def _purge_table(
    warehouse: Warehouse, spec: StagingSpec, run: Run
) -> list[PurgeResult]:
    table = spec.table
    retention = staging.retention_days(warehouse.read(LOOKUPS), spec)
    is_expired = staging.is_expired(retention, run)
    state_stats = (
        warehouse.read(table)
        .groupBy(F.coalesce("row_state", F.lit("pending")).alias("label"))
        .agg(
            F.count_if(is_expired).alias("purged"),
            F.count_if(~is_expired).alias("kept"),
            F.collect_set(F.when(is_expired, F.to_date(table.dated_by))).alias("days"),
        )
        .collect()
    )
    days = {day for row in state_stats for day in row.days}
    if days:
        retained_df = staging.purge_expired(warehouse.read(table, days), retention, run)
        warehouse.replace_days(table, days, retained_df)
    log.info("%s: purged %d rows", table.name, sum(row.purged for row in state_stats))
    return [
        PurgeResult(table.name, row.label, retention, row.purged, row.kept)
        for row in state_stats
    ]
