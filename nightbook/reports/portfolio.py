"""Assets by advisor, household and asset class.

Positions are pre-aggregated before they are joined to accounts, which keeps shuffles small and
avoids skew from large accounts or households.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightbook.functions.amounts import safe_divide, total
from nightbook.operators.calendars import derive_calendar_columns
from nightbook.operators.joins import join_lookup
from nightbook.reports.positions import (
    get_account_attributes,
    active_positions,
    asset_class,
    latest_positions,
)
from nightbook.schemas import HOME_CALENDAR


def assets_by_advisor(holdings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up the assets of active accounts per date to the ``advisor``, ``leader`` and ``firm`` levels."""
    per_account = (
        active_positions(holdings)
        .groupBy("as_of_date", "account_key")
        .agg(F.count("*").alias("positions"), F.sum("notional").alias("value"))
    )
    account_attributes = get_account_attributes(
        accounts, "market_leader", "senior_advisor", "discretionary"
    )
    rollup_keys = ["as_of_date", "market_leader", "senior_advisor"]
    rollup_level = (
        F.when(F.grouping("market_leader") == 1, "firm")
        .when(F.grouping("senior_advisor") == 1, "leader")
        .otherwise("advisor")
    )
    totals = (
        join_lookup(per_account, account_attributes, ["account_key"], "inner")
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(
            rollup_level.alias("rollup_level"),
            F.count("*").alias("account_count"),
            F.sum("positions").alias("position_count"),
            total("value").alias("total_value"),
            total(F.when(F.col("discretionary"), F.col("value"))).alias(
                "discretionary_value"
            ),
        )
    )
    measures = "account_count", "position_count", "total_value", "discretionary_value"
    return totals.select(
        "as_of_date", "rollup_level", "market_leader", "senior_advisor", *measures
    )


def top_positions(
    holdings: DataFrame, accounts: DataFrame, count: int = 5
) -> DataFrame:
    """Return each household's top ``count`` securities by value on the latest date, with their weights.

    Spark pushes the rank filter below the shuffle, so each task emits at most ``count`` rows per household.
    """
    households = get_account_attributes(accounts, "relationship").filter(
        F.isnotnull("relationship")
    )
    positions = latest_positions(holdings).select(
        "account_key", "entity_id", "notional"
    )
    security_totals = (
        join_lookup(positions, households, ["account_key"], "inner")
        .groupBy("relationship", "entity_id")
        .agg(total("notional").alias("total_value"))
    )
    rank_window = Window.partitionBy("relationship").orderBy(
        F.desc("total_value"), "entity_id"
    )
    ranked = security_totals.withColumn(
        "position_rank", F.row_number().over(rank_window)
    )
    household_totals = security_totals.groupBy("relationship").agg(
        F.sum("total_value").alias("assets")
    )
    weight = safe_divide(F.col("total_value"), F.col("assets")).alias("weight")
    top_n = ranked.filter(F.col("position_rank") <= count).join(
        household_totals, "relationship"
    )
    return top_n.select(
        "relationship", "position_rank", "entity_id", "total_value", weight
    )


def month_end_allocation(holdings: DataFrame, days: DataFrame) -> DataFrame:
    """Return each account's value and weight per asset class at the home calendar's month ends."""
    home_calendar = derive_calendar_columns(
        days.filter(F.col("calendar_id") == HOME_CALENDAR)
    )
    # Broadcast the month ends (12 rows a year), which also enables dynamic partition pruning on holdings.
    month_ends = F.broadcast(home_calendar.filter("month_end").select("as_of_date"))
    class_totals = (
        active_positions(holdings)
        .join(month_ends, "as_of_date", "semi")
        .groupBy("as_of_date", "account_key", asset_class().alias("asset_class"))
        .agg(
            F.count("*").alias("position_count"), total("notional").alias("class_value")
        )
    )
    account_value = F.sum("class_value").over(
        Window.partitionBy("account_key", "as_of_date")
    )
    return class_totals.withColumn(
        "weight", safe_divide(F.col("class_value"), account_value)
    )
