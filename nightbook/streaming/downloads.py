"""Reconcile reported downloads with landed files to detect missing and unreported files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightbook.operators import downloads
from nightbook.operators.joins import join_lookup
from nightbook.schemas import DOWNLOAD_MATCHES, DOWNLOAD_SIGHTINGS, LOADS
from nightbook.session import materialize, scratch_scope
from nightbook.sources.warehouse import Warehouse
from nightbook.streaming.batches import upsert_by_keys, start_batch_stream


def stream_match_downloads(
    warehouse: Warehouse,
    updates_df: DataFrame,
    files_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``download_matches`` from the streams of status updates and ``feed_files`` rows.

    Either side may arrive first, with unbounded delay. A stream-stream outer join would require a watermark,
    so both streams feed one stateful aggregation instead, and a path's row is upserted whenever its aggregate
    changes. On the first start, loads already marked as downloaded in the ledger are backfilled as reports.
    """

    def upsert_events_and_matches(events_df: DataFrame) -> None:
        upsert_by_keys(
            warehouse, DOWNLOAD_SIGHTINGS, events_df, downloads.DOWNLOAD_EVENT_KEY
        )
        paths_df = events_df.select("file_path").distinct()
        path_events_df = join_lookup(
            warehouse.read(DOWNLOAD_SIGHTINGS), paths_df, ["file_path"], "semi"
        )
        matches_df = materialize(
            downloads.match_downloads(path_events_df, warehouse.read(LOADS))
        )
        upsert_by_keys(warehouse, DOWNLOAD_MATCHES, matches_df, ["file_path"])

    with scratch_scope(), warehouse.transaction():
        if not warehouse.exists(DOWNLOAD_MATCHES):
            upsert_events_and_matches(
                materialize(downloads.stored_download_events(warehouse.read(LOADS)))
            )
    stream_df = downloads.incoming_download_events(updates_df, files_df)
    return start_batch_stream(
        warehouse,
        "downloads",
        stream_df,
        upsert_events_and_matches,
        trigger_interval,
        stateful=True,
    )
