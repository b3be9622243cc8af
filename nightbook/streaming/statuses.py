"""Update the ledger and hourly status counts from a stream of status updates.

Updates can be duplicated or arrive days late, so they are deduplicated by id in Spark's state store with no
watermark. Each micro-batch looks up loads in the ledger, so loads queued while the stream runs are recognised.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightbook.jobs.ledger import apply_deduplicated_updates
from nightbook.reports.ledger import counts_per_load_and_hour, hourly_status_counts
from nightbook.schemas import HOURLY_STATUS_COUNTS, LOAD_HOURS, LOADS
from nightbook.sources.warehouse import Warehouse, get_partition_dates
from nightbook.streaming.batches import Clock, upsert_by_keys, start_batch_stream


def stream_status_updates(
    warehouse: Warehouse,
    clock: Clock,
    updates: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply the accepted update with the highest id to each load, regardless of arrival order."""

    def process_batch(batch_df: DataFrame) -> None:
        apply_deduplicated_updates(warehouse, clock(), batch_df)

    deduplicated = updates.dropDuplicates(["update_id"])
    return start_batch_stream(
        warehouse,
        "status_updates",
        deduplicated,
        process_batch,
        trigger_interval,
        stateful=True,
    )


def stream_hourly_status_counts(
    warehouse: Warehouse, updates: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_status_counts``, counting each update once in its event-time hour, even if late."""

    def upsert_counts(batch_df: DataFrame) -> None:
        load_hours = upsert_by_keys(
            warehouse, LOAD_HOURS, batch_df, ["hour_start", "load_id"]
        )
        counts = hourly_status_counts(load_hours, warehouse.read(LOADS))
        warehouse.replace_days(
            HOURLY_STATUS_COUNTS, get_partition_dates(LOAD_HOURS, batch_df), counts
        )

    running_counts = counts_per_load_and_hour(updates.dropDuplicates(["update_id"]))
    return start_batch_stream(
        warehouse,
        "hourly_counts",
        running_counts,
        upsert_counts,
        trigger_interval,
        stateful=True,
    )
