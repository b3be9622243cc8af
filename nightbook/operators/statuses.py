"""Load status codes, and operators that validate and apply status updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.constants import translate
from nightbook.functions.parsing import to_integer
from nightbook.functions.text import fold
from nightbook.operators.columns import apply_defaults, update_where
from nightbook.operators.joins import join_lookup
from nightbook.run import Run
from nightbook.schemas import BIGINT, build_schema

# Ledger status codes and their names.
QUEUED = 10
POSTED = 20
DOWNLOADED = 30
IMPORTED = 40
COMPLETED = 50
ERROR = 99
STATUS_NAMES = {
    QUEUED: "Queued",
    POSTED: "Posted",
    DOWNLOADED: "Downloaded",
    IMPORTED: "Imported",
    COMPLETED: "Completed",
    ERROR: "Error",
}
OPEN_STATUSES = [QUEUED, POSTED, DOWNLOADED, IMPORTED]
# Statuses whose details must be an integer: the remote job id, or a row count.
NUMBERED_STATUSES = [POSTED, IMPORTED, COMPLETED]

ACCEPTED = "accepted"
REJECTION_REASONS = (
    "no_status",
    "unknown_status",
    "back_to_queued",
    "bad_details",
    "unknown_load",
)

# Columns that track the updates applied to a load. Both are null until an update is accepted.
UPDATE_TRACKING = build_schema(last_update_id=BIGINT, updates_applied=BIGINT)


def with_preliminary_outcome(updates: DataFrame) -> DataFrame:
    """Add ``target_status`` and ``outcome`` based on the update alone, without checking the ledger."""
    code = F.col("status_code")
    name = F.col("status_name")
    target = F.col("target_status")
    code_from_name = translate(
        fold(name), {label.upper(): status for status, label in STATUS_NAMES.items()}
    )
    resolved_status = F.when(name.isNull() & code.isin(list(STATUS_NAMES)), code).when(
        code.isNull() | (code == code_from_name), code_from_name
    )
    outcome = (
        F.when(code.isNull() & name.isNull(), "no_status")
        .when(target.isNull(), "unknown_status")
        .when(target == QUEUED, "back_to_queued")
        .when(
            target.isin(NUMBERED_STATUSES) & to_integer("details", "int").isNull(),
            "bad_details",
        )
        .when(F.isnull("load_id"), "unknown_load")
        .otherwise(ACCEPTED)
    )
    return updates.withColumn("target_status", resolved_status).withColumn(
        "outcome", outcome
    )


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def well_formed_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that are valid provided their load exists, with their ``target_status``.

    Callers aggregate these per load before joining to the ledger, so a busy load does not skew the join.
    """
    return with_preliminary_outcome(updates).filter(is_accepted()).drop("outcome")


def validate_status_updates(updates: DataFrame, loads: DataFrame) -> DataFrame:
    """Deduplicate the updates and add ``target_status`` and ``outcome``.

    The status may be given by code, by name or by both, in which case they must match. The outcome is
    the first of ``no_status``, ``unknown_status``, ``back_to_queued``, ``bad_details`` and
    ``unknown_load`` that applies, otherwise ``accepted``. The load's current status is ignored.
    """
    return validate_deduplicated_updates(updates.distinct(), loads.select("load_id"))


def validate_deduplicated_updates(updates: DataFrame, loads: DataFrame) -> DataFrame:
    """Like ``validate_status_updates``, but expects deduplicated updates and adds the other ``loads`` columns."""
    joined = join_lookup(
        with_preliminary_outcome(updates),
        loads.withColumn("_known", F.lit(True)),
        ["load_id"],
    )
    outcome = F.when(is_accepted() & F.isnull("_known"), "unknown_load").otherwise(
        F.col("outcome")
    )
    load_columns = loads.drop("load_id").columns
    return joined.select(
        *updates.columns, "target_status", outcome.alias("outcome"), *load_columns
    )


def latest_updates(accepted_updates: DataFrame) -> DataFrame:
    """Return the update with the highest id (``_last``) and the update count (``_count``) per ``load_id``."""
    last_update = F.max_by(
        F.struct("update_id", "target_status", "details"), "update_id"
    )
    return accepted_updates.groupBy("load_id").agg(
        last_update.alias("_last"), F.count("*").alias("_count")
    )


def apply_latest_updates(loads: DataFrame, latest: DataFrame, run: Run) -> DataFrame:
    """Apply the output of ``latest_updates`` to the loads and maintain the ``UPDATE_TRACKING`` columns.

    An update that arrives after one with a higher id is counted but changes nothing else. ``_updated``
    flags the loads that received any update.
    """
    tracked_loads = apply_defaults(loads, UPDATE_TRACKING)
    is_newer = F.coalesce(
        F.col("_last.update_id") > F.col("last_update_id"), F.isnotnull("_last")
    )
    assignments = {
        "status_code": F.col("_last.target_status"),
        "details": F.col("_last.details"),
        "last_update_id": F.col("_last.update_id"),
    }
    applied_count = F.nullifzero(
        F.zeroifnull("updates_applied") + F.zeroifnull("_count")
    )
    merged = update_where(
        tracked_loads.join(latest, "load_id", "left"),
        is_newer,
        assignments | run.modified(),
    )
    has_updates = F.isnotnull("_count").alias("_updated")
    return merged.withColumn("updates_applied", applied_count).select(
        *tracked_loads.columns, has_updates
    )


def apply_status_updates(loads: DataFrame, updates: DataFrame, run: Run) -> DataFrame:
    """Return the ledger as if the updates had been applied sequentially in ``update_id`` order."""
    return apply_latest_updates(
        loads, latest_updates(well_formed_updates(updates)), run
    ).select(loads.columns)


def apply_changes(loads: DataFrame, changes: DataFrame, run: Run) -> DataFrame:
    """Update loads with the non-key columns of ``changes``, including nulls. Expects at most one row per load."""
    value_columns = [name for name in changes.columns if name != "load_id"]
    change_structs = changes.select(
        "load_id", F.struct(*value_columns).alias("_change")
    )
    assignments = {
        name: F.col(f"_change.{name}") for name in value_columns
    } | run.modified()
    return update_where(
        loads.join(change_structs, "load_id", "left"),
        F.isnotnull("_change"),
        assignments,
    ).drop("_change")
