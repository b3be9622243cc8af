"""Data quality checks on landed files. Each parses a file once, map-side, and shuffles only counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from nightbook.functions.json_values import is_nested
from nightbook.functions.parsing import to_integer
from nightbook.operators import flatten
from nightbook.operators.flatten import LAYOUTS, FeedLayout
from nightbook.operators.joins import join_lookup
from nightbook.operators.sizing import repartition_if_small
from nightbook.operators.statuses import IMPORTED, well_formed_updates
from nightbook.schemas import TEXT, build_schema
from nightbook.session import materialize

_FIELDS_KEY = "columns"


def audit_files(files: DataFrame, layouts: Sequence[FeedLayout] = LAYOUTS) -> DataFrame:
    """Return each file's verdict, record count, invalid key count and the earlier file it duplicates, if any.

    The verdict is ``unreadable``, ``no_records`` or ``ok``. Files are duplicates if they belong to the
    same export and their contents have the same SHA-256 hash.
    """
    audited = materialize(
        reduce(
            DataFrame.union, (_audit_layout_files(files, layout) for layout in layouts)
        )
    )
    dedup_keys = ["digest", "kind", "exported_at"]
    file_groups = audited.groupBy(dedup_keys).agg(
        F.min("file_id").alias("first_id"), F.count("*").alias("files")
    )
    originals = file_groups.filter("files > 1").drop("files")
    verdict = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("record_count") == 0, "no_records")
        .otherwise("ok")
    )
    return join_lookup(audited, originals, dedup_keys).select(
        "file_id",
        verdict.alias("verdict"),
        "record_count",
        "bad_key_count",
        F.nullif("first_id", "file_id").alias("copy_of"),
    )


def _audit_layout_files(files: DataFrame, layout: FeedLayout) -> DataFrame:
    hashed = _filter_files_by_kind(files, layout).withColumn(
        "digest", F.sha2("file_text", 256)
    )
    parsed = flatten.parse_documents(hashed, layout)
    position_column = layout.position_columns[-1]
    records = flatten.extract_text_records(
        parsed, layout.only(layout.staging.keys), keep_empty=True
    )
    has_invalid_key = F.isnotnull(position_column) & ~layout.staging.has_valid_key()
    return records.groupBy("file_id", "kind", "exported_at", "digest", "readable").agg(
        F.count(position_column).alias("record_count"),
        F.count_if(has_invalid_key).alias("bad_key_count"),
    )


def detect_schema_drift(
    files: DataFrame, layouts: Sequence[FeedLayout] = LAYOUTS
) -> DataFrame:
    """Per export and key under ``columns``, count the records where it is present, missing, null or nested.

    ``mapped`` indicates whether a load reads the key, which helps identify added and removed fields.
    """
    return reduce(
        DataFrame.union, (_detect_layout_drift(files, layout) for layout in layouts)
    )


def _detect_layout_drift(files: DataFrame, layout: FeedLayout) -> DataFrame:
    record_schema = build_schema(**{_FIELDS_KEY: MapType(TEXT, VariantType())})
    parsed = flatten.parse_documents(_filter_files_by_kind(files, layout), layout)
    entry = F.posexplode_outer(F.col("record")[_FIELDS_KEY]).alias(
        "place", "field_key", "value"
    )
    entries = flatten.explode_records(parsed, layout, record_schema).select(
        "kind", "exported_at", entry
    )
    # Each record has exactly one entry at position 0 or null, so first_entries sums to the export's record count.
    field_counts = entries.groupBy("kind", "exported_at", "field_key").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.is_variant_null("value")).alias("null_count"),
        F.count_if(is_nested(F.col("value"))).alias("nested_count"),
        F.count_if(F.zeroifnull("place") == 0).alias("first_entries"),
    )
    total_records = F.sum("first_entries").over(
        Window.partitionBy("kind", "exported_at")
    )
    field_path = F.concat(F.lit(f"{_FIELDS_KEY}."), "field_key")
    drift_columns = {
        "missing_count": total_records - F.col("record_count"),
        "mapped": field_path.isin(list(layout.fields.values())),
    }
    return (
        field_counts.withColumns(drift_columns)
        .filter(F.isnotnull("field_key"))
        .drop("first_entries")
    )


def reconcile_import_counts(
    files: DataFrame,
    loads: DataFrame,
    updates: DataFrame,
    layouts: Sequence[FeedLayout] = LAYOUTS,
) -> DataFrame:
    """Compare each file's record count with the count reported for its import.

    The reported count comes from the load's latest accepted ``IMPORTED`` update, falling back to the ledger.
    """
    file_counts = (
        flatten.parse_documents(_filter_files_by_kind(files, layout), layout).select(
            "file_id", "load_id", flatten.record_count(layout).alias("record_count")
        )
        for layout in layouts
    )
    latest_update_counts = (
        well_formed_updates(updates)
        .filter(F.col("target_status") == IMPORTED)
        .groupBy("load_id")
        .agg(F.max_by(to_integer("details"), "update_id").alias("updated_count"))
    )
    stored_count = F.when(F.col("status_code") == IMPORTED, to_integer("details"))
    reported_counts = loads.join(latest_update_counts, "load_id", "left").select(
        "load_id", F.coalesce("updated_count", stored_count).alias("reported_count")
    )
    joined = join_lookup(
        materialize(reduce(DataFrame.union, file_counts)),
        materialize(reported_counts.dropna()),
        ["load_id"],
    )
    verdict = (
        F.when(F.isnull("reported_count"), "unreported")
        .when(F.col("reported_count") == F.col("record_count"), "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "file_id", "load_id", "record_count", "reported_count", verdict.alias("verdict")
    )


def _filter_files_by_kind(files: DataFrame, layout: FeedLayout) -> DataFrame:
    return repartition_if_small(files.filter(F.col("kind") == layout.kind), "file_id")
