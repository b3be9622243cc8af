"""Validate and deduplicate staged text rows, and cast the loadable ones to their target types.

A staged row is *pending* while its ``row_state`` is null, and only pending rows are ever loaded.
All three staging tables follow the same rules and differ only in their ``StagingSpec``.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from nightbook import schemas
from nightbook.functions.parsing import parse_as
from nightbook.functions.text import DASH, fold
from nightbook.functions.times import timestamp_ntz_literal
from nightbook.operators.columns import update_where, with_audit_columns
from nightbook.operators.ordering import latest_per_key
from nightbook.operators.settings import get_integer_setting
from nightbook.run import Run
from nightbook.schemas import TEXT, Table

IN_PROGRESS = "I"
INTERRUPTED = "P"
REJECTED = "E"
DUPLICATE = "D"
COMPLETE = "C"
STATE_NAMES = {
    None: "pending",
    COMPLETE: "complete",
    DUPLICATE: "duplicate",
    REJECTED: "rejected",
    INTERRUPTED: "interrupted",
}

RETENTION_PROCESS = "Retention"


@dataclass(frozen=True)
class StagingSpec:
    """Definition of one staging table: its typed ``fields`` and which of them are ``keys``."""

    table: Table
    retention_setting: str
    fields: Mapping[str, DataType]
    keys: Sequence[str]
    max_text_key_length: int = 20
    dash_columns: Sequence[str] = ()

    @property
    def parsed_fields(self) -> dict[str, DataType]:
        """The fields that are staged as text but loaded as another type."""
        staging_schema = self.table.schema
        return {
            name: dtype
            for name, dtype in self.fields.items()
            if staging_schema[name].dataType != dtype
        }

    def typed_key(self, name: str) -> Column:
        """Return a key field normalized for comparison, so that ``7`` equals ``007``; null if it is invalid."""
        if self.fields[name] == TEXT:
            return F.when(
                F.length(F.rtrim(name)) <= self.max_text_key_length, fold(name)
            )
        if name in self.parsed_fields:
            return parse_as(F.col(name), self.fields[name])
        return F.col(name)

    def typed_date(self) -> Column:
        """Return the typed ``as_of_date``, or null if it is not part of the table's key."""
        return (
            self.typed_key("as_of_date")
            if "as_of_date" in self.keys
            else F.lit(None).cast(schemas.DATE)
        )

    def typed_keys(self) -> list[Column]:
        return [self.typed_key(name) for name in self.keys]

    def has_valid_key(self) -> Column:
        return reduce(and_, (key.isNotNull() for key in self.typed_keys()))


ACCOUNT_STAGING = StagingSpec(
    schemas.STG_ACCOUNTS,
    "accounts",
    schemas.ACCOUNT_FIELDS,
    keys=("entity_id",),
    dash_columns=schemas.STAFF_COLUMNS,
)
HOLDING_STAGING = StagingSpec(
    schemas.STG_HOLDINGS,
    "holdings",
    schemas.HOLDING_FIELDS,
    keys=("entity_id", "account_number", "as_of_date"),
)
SESSION_STAGING = StagingSpec(
    schemas.STG_SESSIONS,
    "sessions",
    schemas.SESSION_FIELDS,
    keys=("as_of_date", "calendar_id"),
)
ALL_STAGING = (ACCOUNT_STAGING, HOLDING_STAGING, SESSION_STAGING)


def retention_days(lookups: DataFrame, spec: StagingSpec) -> int | None:
    """Return the table's retention period in days; ``None`` means rows never expire."""
    return get_integer_setting(lookups, RETENTION_PROCESS, spec.retention_setting)


def is_expired(ttl_days: int | None, run: Run) -> Column:
    """Whether a row was created strictly before now minus ``ttl_days``.

    The cutoff is a literal, so the predicate is pushed down to the Parquet scan.
    """
    if ttl_days is None:
        return F.lit(False)
    try:
        return F.col("created_at") < timestamp_ntz_literal(
            run.now - timedelta(days=ttl_days)
        )
    except OverflowError:
        return F.lit(ttl_days < 0)


def is_pending() -> Column:
    return F.isnull("row_state")


def stage_rows(records: DataFrame, row_id: Column, run: Run) -> DataFrame:
    """Convert text records into pending staging rows. A higher ``row_id`` counts as later."""
    pending = records.withColumns(
        {"row_id": row_id, "row_state": F.lit(None).cast(TEXT)}
    )
    return with_audit_columns(pending, run)


def recover_stale(staging: DataFrame) -> DataFrame:
    """Mark rows left in progress by a crashed run as interrupted.

    They are not retried, and their audit columns are unchanged.
    """
    return staging.replace(IN_PROGRESS, INTERRUPTED, subset=["row_state"])


def purge_expired(staging: DataFrame, ttl_days: int | None, run: Run) -> DataFrame:
    """Drop expired rows, regardless of their state."""
    return staging.filter(~is_expired(ttl_days, run))


def reject_inactive(staging: DataFrame, run: Run) -> DataFrame:
    """Reject pending rows that were soft-deleted."""
    return _set_state_of_pending(staging, ~F.col("active"), REJECTED, run)


def reject_bad_keys(staging: DataFrame, spec: StagingSpec, run: Run) -> DataFrame:
    """Reject pending rows whose key is missing, unparseable or too long."""
    return _set_state_of_pending(staging, ~spec.has_valid_key(), REJECTED, run)


def mark_duplicates(
    staging: DataFrame,
    spec: StagingSpec,
    run: Run,
    extra_keys: Sequence[str] = (),
    scope: Column | None = None,
) -> DataFrame:
    """Mark pending rows as duplicates, except the one with the highest ``row_id`` for each typed key.

    With ``extra_keys``, such as the export, rows are deduplicated separately for each of their values,
    keeping the last row of the highest ``file_id``. Rows outside ``scope``, if given, are left unchanged.

    The latest ids are aggregated from keys and ids alone and joined back on the unique ``row_id``,
    so a heavily duplicated key cannot skew a task. The shuffle hash join holds only those ids in memory
    and streams the staged rows without sorting them.
    """
    keys = spec.typed_keys()
    latest_id = F.max("row_id")
    if extra_keys:
        keys = [*keys, *extra_keys]
        latest_id = F.max_by("row_id", F.struct("file_id", "row_id"))
    scope = F.lit(True) if scope is None else scope
    latest_ids = (
        staging.filter(is_pending() & scope)
        .groupBy(*keys)
        .agg(latest_id.alias("_winner"))
    )
    latest_ids = latest_ids.select("_winner").hint("shuffle_hash")
    joined = staging.join(latest_ids, F.col("row_id") == F.col("_winner"), "left")
    return _set_state_of_pending(
        joined, scope & F.isnull("_winner"), DUPLICATE, run
    ).drop("_winner")


def mark_complete(
    staging: DataFrame, run: Run, scope: Column | None = None
) -> DataFrame:
    """Mark the pending rows in ``scope``, by default all of them, as loaded."""
    return _set_state_of_pending(
        staging, F.lit(True) if scope is None else scope, COMPLETE, run
    )


def clean_staging(
    staging: DataFrame,
    spec: StagingSpec,
    ttl_days: int | None,
    run: Run,
    extra_keys: Sequence[str] = (),
    dedup_scope: Column | None = None,
) -> DataFrame:
    """Purge, validate and deduplicate staged rows, leaving one loadable row pending per key.

    ``ttl_days`` is the retention period. Validation runs before deduplication, so an invalid newer row
    never supersedes a valid older one.
    """
    unexpired = purge_expired(recover_stale(staging), ttl_days, run)
    validated = reject_bad_keys(reject_inactive(unexpired, run), spec, run)
    return mark_duplicates(validated, spec, run, extra_keys, dedup_scope)


def coerce_columns(
    df: DataFrame, types: Mapping[str, DataType], fail_on_overflow: bool = True
) -> DataFrame:
    """Parse text columns as ``types``. An unparseable value becomes null and its row is kept."""
    parsed_columns = {
        name: parse_as(F.col(name), dtype, fail_on_overflow)
        for name, dtype in types.items()
    }
    return df.withColumns(parsed_columns)


def null_sentinels(
    df: DataFrame, columns: Collection[str], sentinel: str = DASH
) -> DataFrame:
    """Replace values that equal ``sentinel`` after trimming with null. Other values stay untrimmed."""
    return df.withColumns(
        {name: F.when(F.trim(name) != sentinel, F.col(name)) for name in columns}
    )


def typed_fields(
    df: DataFrame, spec: StagingSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the staged fields converted to the target table's types, plus the ``keep`` columns."""
    typed = coerce_columns(df.select(*spec.fields, *keep), spec.parsed_fields)
    return null_sentinels(typed, spec.dash_columns)


def is_candidate(spec: StagingSpec, ttl_days: int | None, run: Run) -> Column:
    """Whether a row is pending, active, unexpired and has a valid key."""
    return (
        is_pending()
        & F.col("active")
        & ~is_expired(ttl_days, run)
        & spec.has_valid_key()
    )


def loadable_rows(
    staging: DataFrame, spec: StagingSpec, ttl_days: int | None, run: Run
) -> DataFrame:
    """Return the typed rows that ``clean_staging`` would leave pending, for callers that need only those."""
    candidates = staging.filter(is_candidate(spec, ttl_days, run)).select(
        "row_id", *spec.fields
    )
    return typed_fields(latest_per_key(candidates, spec.typed_keys(), "row_id"), spec)


def candidate_rows(
    staging: DataFrame, spec: StagingSpec, ttl_days: int | None, run: Run
) -> DataFrame:
    """Return ``loadable_rows`` without deduplication, which yields the same keys and avoids a shuffle."""
    return typed_fields(staging.filter(is_candidate(spec, ttl_days, run)), spec)


def pending_dates(
    staging: DataFrame, spec: StagingSpec, ttl_days: int | None, run: Run
) -> DataFrame:
    """Return the distinct typed ``as_of_date`` values that have rows to load."""
    candidates = staging.filter(is_candidate(spec, ttl_days, run))
    return candidates.select(
        spec.typed_key("as_of_date").alias("as_of_date")
    ).distinct()


def latest_pending_date(
    staging: DataFrame, spec: StagingSpec, ttl_days: int | None, run: Run
) -> DataFrame:
    """Return one row with the latest ``as_of_date`` that has rows to load, compared as dates rather than text."""
    return pending_dates(staging, spec, ttl_days, run).agg(
        F.max("as_of_date").alias("as_of_date")
    )


def _set_state_of_pending(
    staging: DataFrame, condition: Column, state: str, run: Run
) -> DataFrame:
    return update_where(
        staging, is_pending() & condition, {"row_state": F.lit(state), **run.modified()}
    )
