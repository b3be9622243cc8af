"""Reports on stale prices and price discrepancies between accounts.

Rows are pre-aggregated by security, date and price, which reduces a widely held fund to a
few rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightbook.operators.trade_dates import Calendar, filter_trade_days
from nightbook.reports.positions import asset_class

CASH = "CASH"


def find_price_discrepancies(holdings: DataFrame) -> DataFrame:
    """Return securities with multiple prices on a date, with the number of rows that differ from the mode."""
    return (
        _price_counts(holdings)
        .groupBy("as_of_date", "entity_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            _modal_price().alias("usual_price"),
            (F.sum("count") - F.max("count")).alias("deviating_rows"),
        )
        .filter("distinct_prices > 1")
    )


def stale_price_runs(
    holdings: DataFrame, calendar: Calendar, min_days: int = 5
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive trade days in which a security's modal price is unchanged.

    Cash is excluded. A trade day without a price ends a run; non-trading days do not.
    """
    daily_prices = (
        _price_counts(holdings.filter(asset_class() != CASH))
        .groupBy("entity_id", "as_of_date")
        .agg(_modal_price().alias("price"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("entity_id", "price").orderBy("day_number")
    )
    return (
        filter_trade_days(daily_prices, calendar)
        .withColumn("run", F.col("day_number") - row_number)
        .groupBy("entity_id", "price", "run")
        .agg(
            F.min("as_of_date").alias("run_start"),
            F.max("as_of_date").alias("run_end"),
            F.count("*").cast("int").alias("trade_days"),
        )
        .filter(F.col("trade_days") >= min_days)
        .select("entity_id", "run_start", "run_end", "trade_days", "price")
    )


def modal_prices(holdings: DataFrame) -> DataFrame:
    """Return the most frequent ``price`` per security and date among active rows; ties go to the lowest."""
    return (
        _price_counts(holdings)
        .groupBy("entity_id", "as_of_date")
        .agg(_modal_price().alias("price"))
    )


def _price_counts(holdings: DataFrame) -> DataFrame:
    priced_holdings = holdings.filter(F.col("active") & F.isnotnull("price"))
    return priced_holdings.groupBy("as_of_date", "entity_id", "price").count()


def _modal_price() -> Column:
    """Return an aggregate expression for the most frequent price; ties go to the lowest."""
    return F.min(F.struct(-F.col("count"), "price"))["price"]
