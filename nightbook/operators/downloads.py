"""Reconcile reported downloads with landed files by file path.

Both inputs are first aggregated into download events: one row per path, origin and reporting load. Only count,
min and max are used, so a stream can maintain them incrementally and state stays small even for a hot path key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.periods import EPOCH
from nightbook.operators.columns import apply_defaults
from nightbook.operators.joins import join_lookup
from nightbook.operators.statuses import (
    COMPLETED,
    DOWNLOADED,
    ERROR,
    IMPORTED,
    well_formed_updates,
)
from nightbook.schemas import DOWNLOAD_SIGHTINGS

DOWNLOAD_EVENT_KEY = ["file_path", "origin", "load_id"]


def stored_download_events(loads_df: DataFrame) -> DataFrame:
    """Return download events for ledger loads with status ``DOWNLOADED``, active or not."""
    downloaded_df = loads_df.filter(F.col("status_code") == DOWNLOADED)
    return _aggregate_download_events(
        _to_download_reports(downloaded_df, "ledger", "modified_at")
    )


def incoming_download_events(updates_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return download events from deduplicated status updates and landed files. Both may be streams."""
    downloads_df = well_formed_updates(updates_df).filter(
        F.col("target_status") == DOWNLOADED
    )
    reports_df = _to_download_reports(
        downloads_df.dropDuplicates(["update_id"]), "update", "sent_at"
    )
    file_struct = F.struct("file_id", "received_at", "load_id").alias("file")
    landed_df = files_df.select("file_path", F.lit("file").alias("origin"), file_struct)
    return _aggregate_download_events(
        reports_df.unionByName(landed_df, allowMissingColumns=True)
    )


def match_downloads(events_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return one row per path that has landed or was reported by a known load, with its ``verdict``.

    The verdict is ``no_file`` (reported but not landed), ``matched`` (reported and landed), ``handled`` (not
    reported, but the file's load is past the download stage) or otherwise ``unreported``. Multiple reports
    resolve to the lowest load ID and the earliest time; multiple files resolve to the one with the highest ID.
    """
    keyed_df = events_df.withColumn("_load", F.coalesce("load_id", "file.load_id"))
    load_status_df = loads_df.select(F.col("load_id").alias("_load"), "status_code")
    valid_df = join_lookup(keyed_df, load_status_df, ["_load"]).filter(
        F.isnotnull("file") | F.isnotnull("status_code")
    )
    per_path_df = valid_df.groupBy("file_path").agg(
        F.sum("report_count").alias("report_count"),
        F.min("load_id").alias("load_id"),
        F.min("reported_at").alias("reported_at"),
        F.max(F.col("file").withField("status_code", F.col("status_code"))).alias(
            "file"
        ),
    )
    verdict = (
        F.when(F.isnull("file"), "no_file")
        .when(F.col("report_count") > 0, "matched")
        .when(F.col("file.status_code").isin(IMPORTED, COMPLETED, ERROR), "handled")
        .otherwise("unreported")
    )
    output_columns = (
        *per_path_df.drop("file").columns,
        "file.file_id",
        "file.received_at",
    )
    return per_path_df.select(*output_columns, verdict.alias("verdict"), _event_date())


def _to_download_reports(
    df: DataFrame, origin: str, timestamp_column: str
) -> DataFrame:
    path = F.col("details").alias("file_path")
    reported_at = F.col(timestamp_column).alias("reported_at")
    return df.select(path, F.lit(origin).alias("origin"), "load_id", reported_at)


def _aggregate_download_events(events_df: DataFrame) -> DataFrame:
    valid_df = apply_defaults(events_df, DOWNLOAD_SIGHTINGS.schema).filter(
        F.isnotnull("file_path")
    )
    aggregated_df = valid_df.groupBy(DOWNLOAD_EVENT_KEY).agg(
        F.count("load_id").alias("report_count"),
        F.min("reported_at").alias("reported_at"),
        F.max("file").alias("file"),
    )
    return aggregated_df.select("*", _event_date())


def _event_date() -> Column:
    return F.coalesce(
        F.to_date("file.received_at"), F.to_date("reported_at"), F.lit(EPOCH)
    ).alias("seen_on")
