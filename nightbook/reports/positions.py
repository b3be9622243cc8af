"""Base views of holdings and accounts shared by the portfolio reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.text import fold

UNCLASSIFIED = "UNCLASSIFIED"


def account_key() -> Column:
    """Return the normalized account number, used as the join key between holdings and accounts."""
    return fold("account_number").alias("account_key")


def asset_class() -> Column:
    """Return the normalized asset class, defaulting to ``UNCLASSIFIED`` when null."""
    return F.coalesce(fold("asset_class"), F.lit(UNCLASSIFIED))


def active_positions(holdings: DataFrame) -> DataFrame:
    """Return the active holdings with an ``account_key`` column added."""
    return holdings.filter("active").select("*", account_key())


def latest_positions(holdings: DataFrame) -> DataFrame:
    """Return the ``active_positions`` for the latest date that has any.

    The date is collected first, so every scan can prune partitions and row groups on a literal.
    """
    positions = active_positions(holdings)
    latest_date = positions.agg(F.max("as_of_date")).first()[0]
    return positions.filter(F.col("as_of_date") == F.lit(latest_date))


def get_account_attributes(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the active account with the highest ``entity_id`` for each ``account_key``."""
    active_accounts = accounts.filter(F.col("active") & F.isnotnull("account_number"))
    deduplicated = active_accounts.groupBy(account_key()).agg(
        F.max_by(F.struct(*columns), "entity_id").alias("owner")
    )
    return deduplicated.select("account_key", "owner.*")
