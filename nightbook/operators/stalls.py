"""Detect gaps of more than an hour in a load's status updates.

Only the last update of a clock hour can be followed by such a gap, so updates are first aggregated
into *activity*: the ``first_sent_at`` and the last update per load and hour. The min and max aggregates
are unaffected by duplicates and ordering, and even the busiest load produces only one row per hour.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightbook.functions.times import epoch_micros, hour_start, timestamp_ntz_literal
from nightbook.operators.statuses import OPEN_STATUSES, well_formed_updates

STALL_THRESHOLD = timedelta(hours=1)


def hourly_activity(updates: DataFrame, loads: DataFrame) -> DataFrame:
    """Aggregate accepted, timestamped updates by load and hour, and add each load's ``as_of_date``."""
    timestamped = well_formed_updates(updates).filter(F.isnotnull("sent_at"))
    events = timestamped.select(
        "load_id",
        hour_start("sent_at").alias("hour_start"),
        F.col("sent_at").alias("first_sent_at"),
        "sent_at",
        "update_id",
        F.col("target_status").alias("status_code"),
    )
    return _aggregate_activity(events, ["load_id", "hour_start"]).join(
        loads.select("load_id", "as_of_date"), "load_id"
    )


def merge_activity(activity: DataFrame) -> DataFrame:
    """Merge the activity from multiple batches into one row per load and hour."""
    return _aggregate_activity(activity, ["load_id", "as_of_date", "hour_start"])


def find_activity_gaps(activity: DataFrame) -> DataFrame:
    """Return updates to an open status whose next update came over an hour later or has not arrived yet."""
    resumed_at = F.lead("first_sent_at").over(
        Window.partitionBy("load_id").orderBy("hour_start")
    )
    gaps = activity.select(
        "update_id",
        "load_id",
        "status_code",
        F.col("sent_at").alias("stalled_since"),
        resumed_at.alias("resumed_at"),
        "as_of_date",
    )
    gap_micros = epoch_micros("resumed_at") - epoch_micros("stalled_since")
    is_stall_candidate = F.isnull("resumed_at") | (
        gap_micros > STALL_THRESHOLD // timedelta(microseconds=1)
    )
    return gaps.filter(F.col("status_code").isin(OPEN_STATUSES) & is_stall_candidate)


def filter_stalled(gaps: DataFrame, now: datetime) -> DataFrame:
    """Keep the gaps from ``find_activity_gaps`` that have lasted more than an hour as of ``now``."""
    return gaps.filter(
        F.isnotnull("resumed_at")
        | (F.col("stalled_since") < timestamp_ntz_literal(now - STALL_THRESHOLD))
    )


def _aggregate_activity(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    last_update = F.max(F.struct("sent_at", "update_id", "status_code")).alias("_last")
    aggregated = activity.groupBy(*keys).agg(
        F.min("first_sent_at").alias("first_sent_at"), last_update
    )
    return aggregated.select(*keys, "first_sent_at", "_last.*")
