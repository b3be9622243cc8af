"""Data quality and dry-run reports on staged rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.functions.constants import literal_dataframe
from nightbook.functions.parsing import parse_as
from nightbook.functions.text import fold
from nightbook.operators.staging import (
    HOLDING_STAGING,
    STATE_NAMES,
    StagingSpec,
    is_pending,
)
from nightbook.operators.trade_dates import Calendar, check_freshness

_AMOUNTS = ("quantity", "price", "notional")


def profile_cast_failures(staging: DataFrame, spec: StagingSpec) -> DataFrame:
    """Count null, parseable and failed pending values per typed field, with the most common failure.

    A failed (``lost``) value would load as null, or is a number that overflows its column.
    """
    cast_checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.isnull(name).alias("is_null"),
            F.when(
                parse_as(F.col(name), dtype, fail_on_overflow=False).isNull(),
                F.col(name),
            ).alias("lost"),
        )
        for name, dtype in spec.parsed_fields.items()
    )
    unpivoted = staging.filter(is_pending()).select(F.inline(F.array(*cast_checks)))
    counts = unpivoted.groupBy("column_name", "is_null", "lost").count()
    zero_counts = [
        {"column_name": name, "is_null": True, "count": 0}
        for name in spec.parsed_fields
    ]
    counts = counts.union(
        literal_dataframe(staging.sparkSession, zero_counts, counts.schema)
    )

    row_count = F.col("count")
    is_null = F.col("is_null")
    is_failed = F.isnotnull("lost")
    conditions = {
        "null_count": is_null,
        "readable_count": ~is_null & ~is_failed,
        "lost_count": is_failed,
    }
    report = counts.groupBy("column_name").agg(
        *(
            F.sum(F.when(cond, row_count).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
        F.min(F.when(is_failed, F.struct(-row_count, "lost")))["lost"].alias(
            "commonest_lost"
        ),
    )
    return report.select(F.lit(spec.table.name).alias("table_name"), "*")


def restatement_diff(
    holdings: DataFrame, positions: DataFrame, amount_columns: Sequence[str] = _AMOUNTS
) -> DataFrame:
    """Return the positions that loading ``positions`` would add, remove or change in ``holdings``."""
    keys = ["as_of_date", "account_key", "entity_id"]
    # Safe to broadcast: at most one row per date. The join also prunes the holdings partitions.
    dates = F.broadcast(positions.select("as_of_date").distinct())
    old = (
        holdings.join(dates, "as_of_date", "semi")
        .withColumn("account_key", fold("account_number"))
        .groupBy(keys)
        .agg(F.min_by(F.struct(*amount_columns), "account_number").alias("old"))
    )
    new = positions.withColumn("account_key", fold("account_number"))
    joined = old.join(
        new.select(*keys, F.struct(*amount_columns).alias("new")), keys, "full"
    )
    is_equal = reduce(
        and_, (F.equal_null(f"old.{name}", f"new.{name}") for name in amount_columns)
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~is_equal, "changed")
    )
    values = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in amount_columns
        for side in ("old", "new")
    )
    return joined.select(*keys, change_kind.alias("change_kind"), *values).dropna(
        subset="change_kind"
    )


def holdings_freshness(staging: DataFrame, calendar: Calendar) -> DataFrame:
    """Check, per file, arrival day and as-of date, whether that date was the previous close on arrival."""
    file_counts = staging.groupBy(
        "source_file",
        F.to_date("created_at").alias("staged_on"),
        HOLDING_STAGING.typed_key("as_of_date").alias("as_of_date"),
    ).agg(F.count("*").alias("row_count"))
    return check_freshness(
        file_counts.dropna(subset="as_of_date"), calendar, F.col("staged_on")
    )


def holdings_progress(holdings: DataFrame, staging: DataFrame) -> DataFrame:
    """Count holdings rows and staged rows in each state per date, for reconciling a load."""
    state = F.col("row_state")
    staged = staging.groupBy(
        HOLDING_STAGING.typed_key("as_of_date").alias("as_of_date")
    ).agg(
        *(
            F.count_if(state.eqNullSafe(code)).alias(f"staged_{name}")
            for code, name in STATE_NAMES.items()
        )
    )
    loaded = holdings.groupBy("as_of_date").agg(F.count("*").alias("holdings_rows"))
    return loaded.join(staged.dropna(subset="as_of_date"), "as_of_date", "full").fillna(
        0
    )


def rejection_reasons(staging: DataFrame, spec: StagingSpec) -> DataFrame:
    """Count the pending rows that a scrub would reject, by reason.

    The reason is ``inactive``, or ``bad_<field>`` for the first invalid key field. Row state E records
    only that a row was rejected, not why. ``first_row_id`` identifies an example row.
    """
    reason = F.when(~F.col("active"), "inactive")
    for name in spec.keys:
        reason = reason.when(spec.typed_key(name).isNull(), f"bad_{name}")
    return (
        staging.filter(is_pending())
        .groupBy(F.lit(spec.table.name).alias("table_name"), reason.alias("reason"))
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        .dropna(subset="reason")
    )
