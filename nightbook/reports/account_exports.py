"""Reports on account changes between consecutive exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightbook.functions.amounts import total
from nightbook.operators import staging
from nightbook.operators.flatten import ACCOUNT_LAYOUT, FeedLayout, flatten
from nightbook.operators.joins import join_lookup
from nightbook.operators.ordering import latest_per_key, with_next_row
from nightbook.operators.sizing import repartition_if_small
from nightbook.reports.positions import account_key, active_positions
from nightbook.session import materialize

TRACKED_FIELDS = ("account_number", "senior_advisor", "risk_profile", "discretionary")


def account_history(
    documents: DataFrame,
    tracked_fields: Sequence[str] = TRACKED_FIELDS,
    layout: FeedLayout = ACCOUNT_LAYOUT,
) -> DataFrame:
    """Build an SCD Type 2 history of each account's ``tracked_fields`` from all account exports.

    A validity period ends at the first export in which a tracked value changes or the account is missing.
    """
    values = F.struct(*tracked_fields)
    is_unchanged = _was_in_previous_export() & F.equal_null(
        F.lag(values).over(_account_history_window()), values
    )
    return (
        _latest_records_per_export(documents, tracked_fields, layout)
        .withColumn("started", F.when(~is_unchanged, F.col("exported_at")))
        .withColumn("valid_from", F.max("started").over(_account_history_window()))
        .groupBy("entity_id", "valid_from", *tracked_fields)
        .agg(F.max_by("next_export", "exported_at").alias("valid_to"))
        .select("entity_id", "valid_from", "valid_to", *tracked_fields)
    )


def export_turnover(
    documents: DataFrame, layout: FeedLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Count each export's total, new and returning accounts, and those missing from the next export.

    A load permanently deactivates dropped accounts. Many returning accounts suggest a missing file.
    """
    is_new = F.row_number().over(_account_history_window()) == 1
    flags = {
        "new_accounts": is_new,
        "returning_accounts": ~is_new & ~_was_in_previous_export(),
        "dropped_by_next": ~F.equal_null(
            F.lead("exported_at").over(_account_history_window()), "next_export"
        ),
    }
    flagged = _latest_records_per_export(documents, [], layout).withColumns(flags)
    counts = (F.count_if(name).alias(name) for name in flags)
    return flagged.groupBy("exported_at").agg(
        F.count("*").alias("account_count"), *counts
    )


def owners_as_of(
    holdings: DataFrame, documents: DataFrame, layout: FeedLayout = ACCOUNT_LAYOUT
) -> DataFrame:
    """Return position count and value per account number and date, with the owning account as of that date.

    The owner comes from the latest export on or before the date that contains the number; ties go to the
    highest ``entity_id``. Dates before the first export use that export and are flagged ``backdated``.

    Positions are pre-aggregated. The as-of join is then a union and a forward fill in date order, so the
    cost per account number is O(dates + exports) rather than O(dates * exports).
    """
    snapshots = _latest_records_per_export(
        documents, ["account_number", "relationship", "senior_advisor"], layout
    )
    owner = F.struct(
        F.col("entity_id").alias("owner_id"),
        "relationship",
        "senior_advisor",
        "exported_at",
    )
    owners = snapshots.groupBy(account_key(), "exported_at").agg(
        F.max_by(owner, "entity_id").alias("owner")
    )
    is_first_export = (
        F.col("exported_at") == snapshots.agg(F.min("exported_at")).scalar()
    )
    export_date = F.to_date("exported_at")
    valid_from = F.explode(
        F.when(is_first_export, F.array(F.lit(None), export_date)).otherwise(
            F.array(export_date)
        )
    )
    daily = active_positions(holdings).groupBy("as_of_date", "account_key")
    daily = daily.agg(
        F.count("*").alias("position_count"), total("notional").alias("total_value")
    )
    events = daily.unionByName(
        owners.withColumn("as_of_date", valid_from), allowMissingColumns=True
    )
    date_window = Window.partitionBy("account_key").orderBy(
        "as_of_date", F.asc_nulls_last("exported_at")
    )
    fill_window = date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = events.withColumn(
        "owner", F.last("owner", ignorenulls=True).over(fill_window)
    )
    backdated = (F.to_date("owner.exported_at") > F.col("as_of_date")).alias(
        "backdated"
    )
    return filled.filter(F.isnotnull("position_count")).select(
        *daily.columns, "owner.*", backdated
    )


def _latest_records_per_export(
    documents: DataFrame, tracked_fields: Sequence[str], layout: FeedLayout
) -> DataFrame:
    """Return the latest typed record per account and export, with the ``next_export`` timestamp."""
    spec = layout.staging
    fields = ["entity_id", *tracked_fields]
    raw_files = repartition_if_small(
        documents.select("file_id", "exported_at", "file_text"), "file_id"
    )
    records = flatten(raw_files, layout.only(fields)).filter(spec.has_valid_key())
    latest = latest_per_key(
        records, [*spec.typed_keys(), "exported_at"], F.struct("file_id", "record_no")
    )
    typed = staging.coerce_columns(latest, {name: spec.fields[name] for name in fields})
    cleaned = staging.null_sentinels(typed, set(spec.dash_columns).intersection(fields))
    snapshots = materialize(cleaned.select("exported_at", *fields))

    export_times = with_next_row(snapshots.select("exported_at").distinct(), "next")
    exports = export_times.select(
        "exported_at", F.col("next.exported_at").alias("next_export")
    )
    return join_lookup(snapshots, materialize(exports), ["exported_at"])


def _account_history_window() -> WindowSpec:
    return Window.partitionBy("entity_id").orderBy("exported_at")


def _was_in_previous_export() -> Column:
    return F.equal_null(
        F.lag("next_export").over(_account_history_window()), "exported_at"
    )
