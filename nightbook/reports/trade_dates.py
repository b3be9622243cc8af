"""Settlement and reporting dates for requests, positions, orders and loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.functions.amounts import total
from nightbook.functions.parsing import to_integer
from nightbook.operators import trade_dates
from nightbook.operators.calendar_index import CalendarIndex
from nightbook.operators.joins import join_lookup
from nightbook.operators.ledger import with_feed_columns
from nightbook.operators.settings import lookup_value
from nightbook.operators.sizing import with_join_hint, fits_broadcast
from nightbook.operators.sql_functions import (
    register_lookup_value,
    register_trade_date_add,
)
from nightbook.operators.statuses import COMPLETED, ERROR
from nightbook.operators.trade_dates import ROLL_FORWARD, Calendar, Shift
from nightbook.schemas import HOLDING_KEY, HOME_CALENDAR

SETTLEMENT_PROCESS = "SettlementDays"

_REPORTING_DATES_SQL = """
    SELECT load_id,
           previous_close,
           previous_month_end,
           trade_date_add('Day', 2, previous_month_end, calendar_id, 0) AS month_end_settlement,
           lookup_value('CalendarCode', CAST(calendar_id AS STRING)) AS market_code
    FROM (
        SELECT load_id,
               calendar_id,
               trade_date_add('Day', -1, as_of_date, calendar_id, 0) AS previous_close,
               trade_date_add('Month', -1, as_of_date, calendar_id) AS previous_month_end
        FROM {loads}
    )
"""

_WEEKLY_LOADS_SQL = f"""
    WITH daily AS (
        SELECT feed_id, as_of_date, count(*) AS loads, count_if(status_code = {ERROR}) AS failed,
               bool_or(status_code = {COMPLETED}) AS completed
        FROM {{loads}} WHERE active GROUP BY feed_id, as_of_date
    ), dated AS (
        SELECT daily.*, calendar_id, trade_date_add('Week', 0, as_of_date, calendar_id, 0) AS week_close
        FROM daily JOIN {{feeds}} USING (feed_id)
    ), weekly AS (
        SELECT feed_id, week_close, calendar_id, sum(loads) AS load_count, sum(failed) AS failed_count,
               count_if(completed) AS completed_dates
        FROM dated WHERE week_close IS NOT NULL GROUP BY feed_id, week_close, calendar_id
    )
    SELECT feed_id, week_close, calendar_id,
           trade_date_add('Week', -1, week_close, calendar_id, 0) AS previous_close,
           load_count, failed_count, completed_dates
    FROM weekly
"""


def apply_shift_requests(
    requests: DataFrame, calendar: Calendar, output: str = "result_date"
) -> DataFrame:
    """Add the shifted date to each ``shift_requests`` row, using that row's calendar."""
    arg_columns = "shift_unit", "shift_size", "ref_date", "calendar_id", "adjust"
    return trade_dates.trade_date_add(
        requests, calendar, *map(F.col, arg_columns), output=output
    )


def find_changed_shifts(requests: DataFrame, old: Calendar, new: Calendar) -> DataFrame:
    """Return the requests whose result differs between two calendar versions (null-safe comparison)."""
    shifted = apply_shift_requests(
        apply_shift_requests(requests, old, "old_date"), new, "new_date"
    )
    days_moved = F.datediff("new_date", "old_date").alias("days_moved")
    changed = shifted.filter(~F.equal_null("old_date", "new_date"))
    return changed.select(
        "request_id", "calendar_id", "old_date", "new_date", days_moved
    )


def joint_settlement_dates(
    requests: DataFrame,
    calendar_days: DataFrame,
    lag: int = 2,
    home_calendar_id: int = HOME_CALENDAR,
) -> DataFrame:
    """Return the first and the ``lag``-th day after ``ref_date`` on which both markets are open.

    Each market's trade days are intersected with the home market's to form a joint calendar.
    """
    trade_days = calendar_days.filter("trade_day AND active")
    home_days = trade_days.filter(F.col("calendar_id") == home_calendar_id).select(
        "as_of_date"
    )
    joint_index = CalendarIndex(trade_days.join(home_days, "as_of_date", "semi"))
    calendar_id = F.col("calendar_id")
    df = joint_index.locate(requests, F.col("ref_date"), calendar_id, "_at")
    for output, offset in (("next_joint_day", 1), ("settlement_date", lag)):
        df = trade_dates.with_trade_date(
            df, joint_index, F.col("_at.number") + offset, output, calendar_id
        )
    return df.select("request_id", "next_joint_day", "settlement_date")


def purchase_period_ends(holdings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the last trade day of the week, month, quarter and year of each position's purchase."""
    shifts = {
        f"{unit}_end_date": Shift(unit, 0)
        for unit in ("week", "month", "quarter", "year")
    }
    purchases = holdings.select(*HOLDING_KEY, "purchase_date")
    shifted = trade_dates.shift_dates(
        purchases, calendar, F.col("purchase_date"), HOME_CALENDAR, shifts
    )
    return shifted.drop("purchase_date")


def purchase_settlements(
    holdings: DataFrame, lookups: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute each active position's settlement date from its asset class's lag and flag unsettled ones."""
    purchases = holdings.filter(F.col("active") & F.isnotnull("purchase_date"))
    purchases = purchases.select(*HOLDING_KEY, "purchase_date", "asset_class")
    with_lag = lookup_value(
        purchases, lookups, SETTLEMENT_PROCESS, F.col("asset_class")
    )
    with_lag = with_lag.withColumn("settlement_days", to_integer("lookup_value", "int"))
    shifts = {"settlement_date": Shift("Day", F.col("settlement_days"), ROLL_FORWARD)}
    settlements = trade_dates.shift_dates(
        with_lag, calendar, F.col("purchase_date"), HOME_CALENDAR, shifts
    )
    is_unsettled = (F.col("settlement_date") > F.col("as_of_date")).alias("unsettled")
    return settlements.select(
        *HOLDING_KEY, "settlement_days", "settlement_date", is_unsettled
    )


def trade_days_held(holdings: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the home market's trade days from each active position's purchase date to its as-of date."""
    positions = holdings.filter("active").select(*HOLDING_KEY, "purchase_date")
    with_counts = trade_dates.trade_days_between(
        positions,
        calendar,
        F.col("purchase_date"),
        F.col("as_of_date"),
        HOME_CALENDAR,
        "trade_days_held",
    )
    return with_counts.drop("purchase_date")


def settlement_by_month_end(
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    calendar: Calendar,
    lag: int = 2,
) -> DataFrame:
    """Aggregate order count and value by market and the last trade day of the settlement month.

    Each region maps to a market, numbered from 1. Orders are pre-aggregated per nation and day before
    their dates are shifted. Null or non-finite prices count as 0.
    """
    markets = nations.select(
        F.col("n_nationkey").alias("c_nationkey"),
        (F.col("n_regionkey").cast("bigint") + 1).alias("calendar_id"),
    )
    customer_nations = customers.select(
        F.col("c_custkey").alias("o_custkey"), "c_nationkey"
    )
    price = F.col("o_totalprice")
    order_values = orders.select(
        "o_custkey",
        F.to_date("o_orderdate").alias("order_date"),
        F.lit(1).alias("orders"),
        F.when(F.abs(price) < float("inf"), price).alias("value"),
    )
    totals = F.sum("orders").alias("orders"), total("value").alias("value")
    if not fits_broadcast(customer_nations):
        # Pre-aggregate to limit join skew: each customer contributes at most one row per day.
        order_values = order_values.groupBy("o_custkey", "order_date").agg(*totals)
    daily = (
        order_values.join(with_join_hint(customer_nations), "o_custkey")
        .groupBy("c_nationkey", "order_date")
        .agg(*totals)
        .transform(join_lookup, markets, ["c_nationkey"], "inner")
    )
    index = CalendarIndex.of(calendar)
    calendar_id = F.col("calendar_id")
    settled = trade_dates.shift_trade_days(
        daily, index, lag, F.col("order_date"), calendar_id
    )
    month_ends = trade_dates.with_month_end(
        settled, index, F.col("result_date"), calendar_id, "month_end_date"
    )
    return (
        month_ends.filter(F.isnotnull("month_end_date"))
        .groupBy("calendar_id", "month_end_date")
        .agg(F.sum("orders").alias("order_count"), F.sum("value").alias("total_value"))
    )


def load_reporting_dates(
    loads: DataFrame, feeds: DataFrame, calendar: Calendar, lookups: DataFrame
) -> DataFrame:
    """Compute each load's previous close, previous month end, month-end settlement and market code in SQL."""
    register_trade_date_add(calendar)
    register_lookup_value(lookups)
    enriched = with_feed_columns(
        loads.select("load_id", "feed_id", "as_of_date"), feeds, "calendar_id"
    )
    return loads.sparkSession.sql(_REPORTING_DATES_SQL, loads=enriched)


def weekly_feed_report(
    loads: DataFrame, feeds: DataFrame, calendar_days: DataFrame
) -> DataFrame:
    """Count each feed's active loads per trading week in SQL, using its calendar's own week boundaries.

    Loads are pre-aggregated per feed and date before their dates are shifted. Loads of an unknown feed,
    or in a week without a trade day, are excluded.
    """
    register_trade_date_add(CalendarIndex(calendar_days, own_weeks=True))
    return loads.sparkSession.sql(_WEEKLY_LOADS_SQL, loads=loads, feeds=feeds)
