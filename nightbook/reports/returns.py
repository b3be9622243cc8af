"""Time-weighted account returns from price changes only, excluding deposits, withdrawals and trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightbook.functions.amounts import safe_divide, total
from nightbook.operators.joins import find_hot_keys, join_lookup, join_salting_hot_keys
from nightbook.operators.trade_dates import Calendar, filter_trade_days
from nightbook.reports.positions import active_positions
from nightbook.reports.prices import modal_prices
from nightbook.session import materialize

_ACCOUNT_DAY = ["account_key", "as_of_date"]
_SECURITY_DAY = ["entity_id", "as_of_date"]


def monthly_returns(holdings: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute ``step_count``, ``growth_factor`` and ``trough_ratio`` per account and month.

    A step is the sub-period from a trade day on which the account has a positive value to its next trade
    day with positions, and is assigned to the month in which it ends. Its factor is the growth of the
    starting positions at each security's modal price; a security without a price on either day has zero
    return. The trough ratio measures maximum drawdown: the lowest ratio of the month's cumulative growth
    to its running peak.
    """
    positions = filter_trade_days(active_positions(holdings), calendar)
    prices = materialize(modal_prices(positions.filter("price > 0")))
    notionals = positions.filter(F.isnotnull("account_key")).select(
        *_ACCOUNT_DAY, "entity_id", "notional"
    )
    daily = notionals.groupBy(_ACCOUNT_DAY).agg(total("notional").alias("value"))
    end_date = F.lead("as_of_date").over(
        Window.partitionBy("account_key").orderBy("as_of_date")
    )
    steps = materialize(
        daily.withColumn("end_date", end_date).filter(
            "value > 0 AND end_date IS NOT NULL"
        )
    )

    gains = _compute_step_gains(notionals, steps.drop("value"), prices)
    combined = steps.drop("as_of_date").unionByName(gains, allowMissingColumns=True)
    factor = 1 + safe_divide(total("gain"), F.max("value"))
    factors = combined.groupBy("account_key", "end_date").agg(factor.alias("factor"))

    sorted_factors = F.sort_array(F.collect_list(F.struct("end_date", "factor")))[
        "factor"
    ]
    initial = F.struct(
        *(F.lit(1.0).alias(name) for name in ("growth_factor", "peak", "trough_ratio"))
    )
    monthly = factors.groupBy(
        "account_key", F.trunc("end_date", "month").alias("month_start")
    )
    monthly = monthly.agg(
        F.count("*").alias("step_count"),
        F.aggregate(sorted_factors, initial, _accumulate_returns).alias("end"),
    )
    return monthly.select(
        "account_key",
        "month_start",
        "step_count",
        "end.growth_factor",
        "end.trough_ratio",
    )


def _compute_step_gains(
    positions: DataFrame, steps: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return partial ``gain`` rows that sum to each step's gain by ``account_key`` and ``end_date``.

    Positions are shuffled twice regardless of size: to join each security's return up to its next price,
    and to join their step, where they are aggregated. Only positions whose step ends after that next price
    date need another lookup.
    """

    def salted_join(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
        return join_salting_hot_keys(
            df, lookup, keys, "inner", materialize(find_hot_keys(positions, keys))
        )

    window = Window.partitionBy("entity_id").orderBy("as_of_date")
    next_date, next_price = (
        F.lead(name).over(window) for name in ("as_of_date", "price")
    )
    returns = prices.select(
        *_SECURITY_DAY, next_date.alias("next_priced"), _price_return(next_price)
    )
    notional = F.col("notional")
    gain = F.col("notional") * F.col("change")
    joined = salted_join(
        positions.withColumn("notional", notional.cast("double")),
        returns,
        _SECURITY_DAY,
    )
    joined = salted_join(joined, steps, _ACCOUNT_DAY).filter("next_priced <= end_date")

    needs_lookup = F.col("next_priced") < F.col("end_date")
    lookup_entity_id = F.when(needs_lookup, F.col("entity_id")).alias("entity_id")
    sums = joined.groupBy(*_ACCOUNT_DAY, "end_date", lookup_entity_id).agg(
        F.sum(F.when(~needs_lookup, gain)).alias("gain"),
        F.sum(F.when(needs_lookup, notional)).alias("notional"),
    )
    sums = materialize(sums)
    resolved = sums.filter(F.isnull("entity_id"))
    unresolved = sums.filter(F.isnotnull("entity_id"))

    span_keys = [*_SECURITY_DAY, "end_date"]
    spans = unresolved.select(span_keys).distinct().join(prices, _SECURITY_DAY)
    spans = spans.join(
        prices.toDF("entity_id", "end_date", "end_price"), ["entity_id", "end_date"]
    )
    spans = materialize(spans.select(*span_keys, _price_return(F.col("end_price"))))
    span_gains = join_lookup(unresolved, spans, span_keys, "inner").select(
        "account_key", "end_date", gain
    )
    return resolved.select("account_key", "end_date", "gain").union(span_gains)


def _price_return(end_price: Column) -> Column:
    return safe_divide(end_price - F.col("price"), F.col("price")).alias("change")


def _accumulate_returns(so_far: Column, factor: Column) -> Column:
    growth = so_far["growth_factor"] * factor
    peak = F.greatest(so_far["peak"], growth)
    trough = F.least(so_far["trough_ratio"], growth / peak)
    return F.struct(
        growth.alias("growth_factor"), peak.alias("peak"), trough.alias("trough_ratio")
    )
