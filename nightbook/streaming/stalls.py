"""Detect loads that remain in an open status for more than an hour."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightbook.operators import stalls
from nightbook.schemas import LOAD_ACTIVITY, LOAD_STALLS, LOADS
from nightbook.session import materialize
from nightbook.sources.warehouse import Warehouse, get_partition_dates
from nightbook.streaming.batches import start_batch_stream


def stream_stalled_loads(
    warehouse: Warehouse, updates_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``load_stalls``. A late update that falls within an activity gap corrects or retracts the stall."""
    return start_batch_stream(
        warehouse,
        "stalls",
        updates_df,
        lambda df: _update_stalls(warehouse, df),
        trigger_interval,
    )


def read_stalls(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return the stalls as of ``now``. An inactive load appears after an hour even if no micro-batch has run."""
    return stalls.filter_stalled(warehouse.read(LOAD_STALLS), now)


def _update_stalls(warehouse: Warehouse, batch_df: DataFrame) -> None:
    incoming_df = materialize(stalls.hourly_activity(batch_df, warehouse.read(LOADS)))
    if days := get_partition_dates(LOAD_ACTIVITY, incoming_df):
        merged_df = stalls.merge_activity(
            warehouse.read(LOAD_ACTIVITY, days).unionByName(incoming_df)
        )
        activity_df = warehouse.replace_days(LOAD_ACTIVITY, days, merged_df)
        warehouse.replace_days(
            LOAD_STALLS, days, stalls.find_activity_gaps(activity_df)
        )
