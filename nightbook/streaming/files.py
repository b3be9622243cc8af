"""Incrementally load accounts and holdings as JSON files land."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightbook.jobs.exports import load_files
from nightbook.operators.flatten import FeedLayout
from nightbook.operators.sizing import pack_small_files
from nightbook.schemas import FILE_LOG
from nightbook.sources.landing import Landing
from nightbook.sources.warehouse import Warehouse
from nightbook.streaming.batches import Clock, start_batch_stream


def incremental_load(
    warehouse: Warehouse,
    clock: Clock,
    folder: str | Landing,
    layout: FeedLayout,
    trigger_interval: str | None = None,
    files_per_batch: int = 100_000,
) -> StreamingQuery:
    """Load each new file in a landing directory once, through staging and into its target table.

    There is no watermark, because late files are always accepted: a late file completes its export, and a
    file from an older export never overwrites a newer one. Empty, malformed and unlisted files are recorded
    as such in the file log and do not fail the stream. Unlisted files are retried in every micro-batch.
    """
    landing = Landing(folder) if isinstance(folder, str) else folder

    def load_batch(batch_df: DataFrame) -> None:
        unlisted_df = (
            warehouse.read(FILE_LOG).filter(F.isnull("file_id")).select("file_path")
        )
        load_files(
            warehouse,
            clock(),
            replace(landing, only=unlisted_df.union(pack_small_files(batch_df))),
            layout,
        )

    stream_df = landing.arrivals(warehouse.spark, files_per_batch)
    return start_batch_stream(
        warehouse, f"{layout.kind}_files", stream_df, load_batch, trigger_interval
    )
