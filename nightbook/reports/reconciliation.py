"""Cross-table reconciliation and data quality constraint checks."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.functions.amounts import to_money, total
from nightbook.functions.text import fold
from nightbook.operators.constraints import RecordConstraints, check_constraints
from nightbook.reports.positions import account_key, active_positions, latest_positions


def reconcile_account_values(
    accounts: DataFrame, holdings: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compare each account number's stated value with the sum of its latest holdings.

    Both sides are aggregated before the join, so duplicate account numbers cause no fan-out.
    """
    account_totals = (
        accounts.filter(F.col("active") & F.isnotnull("account_number"))
        .groupBy(account_key())
        .agg(
            F.count("*").alias("account_count"),
            to_money(total("account_value")).alias("stated_value"),
        )
    )
    holding_totals = (
        latest_positions(holdings)
        .groupBy("account_key")
        .agg(
            F.count("*").alias("position_count"),
            to_money(total("notional")).alias("held_value"),
        )
    )
    difference = to_money(F.col("held_value") - F.col("stated_value"))
    verdict = (
        F.when(F.isnull("stated_value"), "no_account")
        .when(F.isnull("held_value"), "no_holdings")
        .when(F.abs(difference) <= tolerance, "match")
        .otherwise("break")
    )
    return account_totals.join(holding_totals, "account_key", "full").select(
        "account_key",
        F.zeroifnull("account_count").alias("account_count"),
        F.zeroifnull("position_count").alias("position_count"),
        "stated_value",
        "held_value",
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def orphan_holdings(holdings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return account numbers in holdings that match no account (``unknown``) or only ``inactive`` accounts."""
    holding_totals = (
        active_positions(holdings)
        .groupBy("account_key", "as_of_date")
        .agg(F.count("*").alias("rows"), total("notional").alias("value"))
        .groupBy("account_key")
        .agg(
            F.min("as_of_date").alias("first_date"),
            F.max("as_of_date").alias("last_date"),
            F.sum("rows").alias("row_count"),
            F.max_by("value", "as_of_date").alias("last_value"),
        )
    )
    known_accounts = accounts.groupBy(account_key()).agg(
        F.bool_or("active").alias("is_open")
    )
    reason = (
        F.when(F.isnull("is_open"), "unknown").otherwise("inactive").alias("reason")
    )
    orphans = holding_totals.join(known_accounts, "account_key", "left").filter(
        "is_open IS NOT TRUE"
    )
    return orphans.select(
        "account_key", reason, "first_date", "last_date", "row_count", "last_value"
    )


def find_rule_violations(
    accounts: DataFrame,
    holdings: DataFrame,
    loads: DataFrame,
    feeds: DataFrame,
    days: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Return the records that violate table constraints, including inactive records."""
    account_constraints = RecordConstraints(accounts, "entity_id")
    return check_constraints(
        {
            "number_not_null": account_constraints.not_null("account_number"),
            "number_unique": account_constraints.unique(fold("account_number")),
            "price_positive": RecordConstraints(holdings, "entity_id").check(
                F.col("price") > 0
            ),
            "update_primary_key": RecordConstraints(updates, "update_id").primary_key(
                F.col("update_id")
            ),
            "load_feed_exists": RecordConstraints(loads, "load_id").foreign_key(
                ["feed_id"], feeds.select("feed_id")
            ),
            "feed_calendar_exists": RecordConstraints(feeds, "feed_id").foreign_key(
                ["calendar_id"], days.select("calendar_id")
            ),
        }
    )
