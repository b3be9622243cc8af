"""Time-series reports on holdings over the home market's trade days.

Every window here runs over rows that are already unique per day, so window partition size is
bounded by the length of the history, regardless of account size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightbook.functions.amounts import to_money, total
from nightbook.functions.periods import UNITS
from nightbook.operators import trade_dates
from nightbook.operators.calendar_index import CalendarIndex
from nightbook.operators.joins import join_lookup
from nightbook.operators.sizing import repartition_by_size
from nightbook.operators.trade_dates import NO_ROLL, Calendar
from nightbook.reports.positions import active_positions
from nightbook.schemas import AMOUNT, HOME_CALENDAR
from nightbook.session import materialize


def period_to_date_change(holdings: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each account's daily value and its day-, week-, month-, quarter- and year-to-date change.

    A change is null unless the account has holdings on exactly the previous period's last trade day.
    """
    daily_values = materialize(
        active_positions(holdings)
        .groupBy("account_key", "as_of_date")
        .agg(to_money(total("notional")).alias("total_value"))
    )
    unit = F.col("unit")
    per_unit = daily_values.withColumn("unit", F.explode(F.lit(list(UNITS))))
    with_base_date = trade_dates.trade_date_add(
        per_unit,
        calendar,
        unit,
        -1,
        F.col("as_of_date"),
        HOME_CALENDAR,
        NO_ROLL,
        "base_date",
    )
    base_values = daily_values.toDF("account_key", "base_date", "base_value")
    change = to_money(F.col("total_value") - F.col("base_value"))
    return (
        with_base_date.join(base_values, ["account_key", "base_date"], "left")
        .groupBy(daily_values.columns)
        .agg(
            *(
                F.max(F.when(unit == name, change)).alias(f"{name.lower()}_change")
                for name in UNITS
            )
        )
    )


def position_changes(holdings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return positions ``opened``, ``closed``, ``increased`` or ``decreased`` since the previous trade day.

    Only accounts with holdings on both days are compared, so a missed load is not reported as a sale.
    """
    index = CalendarIndex.of(calendar)
    df = active_positions(holdings).select(
        "account_key", "entity_id", "as_of_date", "quantity"
    )
    df = trade_dates.filter_trade_days(df.filter(F.isnotnull("account_key")), index)
    changes = materialize(_compare_adjacent_positions(df))
    boundaries = materialize(_coverage_boundaries(df))
    changes = join_lookup(changes, boundaries, boundaries.columns, "anti")
    changes = trade_dates.with_trade_date(
        changes, index, F.col("day_number"), "as_of_date"
    )
    changes = trade_dates.with_trade_date(
        changes, index, F.col("day_number") - 1, "previous_date"
    )
    change_columns = "previous_date", "change_kind", "old_quantity", "new_quantity"
    return changes.select("as_of_date", "account_key", "entity_id", *change_columns)


def _coverage_boundaries(positions: DataFrame) -> DataFrame:
    """Return the days on which an account has rows but had none the previous trade day, or vice versa."""
    day = F.col("day_number")
    account_days = repartition_by_size(
        positions.select("account_key", day).distinct(), "account_key"
    )
    is_first = ~_has_adjacent_day(-1, "account_key")
    is_last = ~_has_adjacent_day(1, "account_key")
    boundaries = account_days.withColumn(
        "edges", F.array(F.when(is_first, day), F.when(is_last, day + 1))
    )
    return boundaries.select(
        "account_key", F.explode("edges").alias("day_number")
    ).filter(day.isNotNull())


def _compare_adjacent_positions(positions: DataFrame) -> DataFrame:
    """Compare each position across adjacent trade days. The aggregation and window share one shuffle."""
    keys = "entity_id", "account_key"
    partitioned = repartition_by_size(positions, *keys)
    quantities = partitioned.groupBy(*keys, "day_number").agg(
        F.sum("quantity").alias("new")
    )
    old = F.col("old")
    new = F.col("new")
    day = F.col("day_number")
    compared = quantities.withColumns(
        {
            "old": F.lag(new).over(Window.partitionBy(*keys).orderBy(day)),
            "was_held": _has_adjacent_day(-1, *keys),
            "stays_held": _has_adjacent_day(1, *keys),
        }
    )

    def build_change(
        day_number: Column, kind: Column, before: Column, after: Column
    ) -> Column:
        fields = {
            "day_number": day_number,
            "change_kind": kind,
            "old_quantity": before,
            "new_quantity": after,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    zero = F.lit(0).cast(AMOUNT)
    is_opened = ~F.col("was_held")
    is_closed = ~F.col("stays_held")
    kind = (
        F.when(is_opened, "opened")
        .when(new > old, "increased")
        .when(new < old, "decreased")
    )
    same_day = build_change(day, kind, F.when(is_opened, zero).otherwise(old), new)
    next_day = build_change(day + 1, F.when(is_closed, "closed"), new, zero)
    changed = compared.filter(is_opened | is_closed | (new != old))
    return changed.select(*keys, F.inline(F.array(same_day, next_day))).filter(
        F.isnotnull("change_kind")
    )


def _has_adjacent_day(offset: int, *keys: str) -> Column:
    """Check whether the same ``keys`` also have a row one trade day earlier (-1) or later (1)."""
    day = F.col("day_number")
    return (
        F.lead(day, offset)
        .over(Window.partitionBy(*keys).orderBy(day))
        .eqNullSafe(day + offset)
    )


def coverage_gaps(holdings: DataFrame, calendar: Calendar) -> DataFrame:
    """Find ranges of consecutive trade days within an account's history on which it has no holdings.

    ``firm_wide_days`` counts the days in a gap on which no account was loaded.
    """
    index = CalendarIndex.of(calendar)
    positions = active_positions(holdings)
    gaps = index.locate(
        _find_date_gaps(positions, index),
        F.col("source_date"),
        HOME_CALENDAR,
        "_source",
    )
    base = F.col("_source.number")
    missing = gaps.withColumn(
        "day_number", F.explode(F.sequence(base + 1, base + F.col("days_missing")))
    )
    missing = trade_dates.with_trade_date(
        missing, index, F.col("day_number"), "as_of_date"
    )
    # Safe to broadcast: at most one row per date.
    loaded_dates = F.broadcast(
        positions.select("as_of_date", F.lit(True).alias("loaded")).distinct()
    )
    missing = missing.join(loaded_dates, "as_of_date", "left")
    row_number = F.row_number().over(
        Window.partitionBy("account_key").orderBy("day_number")
    )
    return (
        missing.withColumn("run", F.col("day_number") - row_number)
        .groupBy("account_key", "run")
        .agg(
            F.min("as_of_date").alias("gap_start"),
            F.max("as_of_date").alias("gap_end"),
            F.count("*").cast("int").alias("trade_days_missing"),
            F.count_if(F.isnull("loaded")).cast("int").alias("firm_wide_days"),
        )
        .drop("run")
    )


def forward_fill_positions(holdings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return positions for every trade day of an account's history, forward-filling gaps.

    Whole snapshots are filled forward, never individual positions: each row is repeated for the
    missing days that follow its account's snapshot date.
    """
    index = CalendarIndex.of(calendar)
    positions = active_positions(holdings)
    snapshot_keys = ["account_key", "source_date"]
    gaps = materialize(
        _find_date_gaps(positions, index).select(*snapshot_keys, "days_missing")
    )
    df = positions.withColumnRenamed("as_of_date", "source_date")
    df = join_lookup(
        df.select(*snapshot_keys, "entity_id", "quantity", "notional"),
        gaps,
        snapshot_keys,
    )
    df = index.locate(df, F.col("source_date"), HOME_CALENDAR, "_source")
    # Rows dated on a non-trade day are only filled forward; they do not appear under their own date.
    first = (~F.col("_source.trade_day")).cast("int")
    last = F.zeroifnull("days_missing")
    df = df.withColumn(
        "days_carried", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    day_number = F.col("_source.number") + F.col("days_carried")
    return (
        trade_dates.with_trade_date(df, index, day_number, "as_of_date")
        .groupBy(
            "as_of_date", "account_key", "entity_id", "source_date", "days_carried"
        )
        .agg(F.sum("quantity").alias("quantity"), F.sum("notional").alias("notional"))
    )


def _find_date_gaps(positions: DataFrame, index: CalendarIndex) -> DataFrame:
    """Return each account's loaded dates that are followed by a gap of ``days_missing`` trade days."""
    next_date = F.lead("source_date").over(
        Window.partitionBy("account_key").orderBy("source_date")
    )
    loaded_dates = positions.select(
        "account_key", F.col("as_of_date").alias("source_date")
    ).distinct()
    spans = loaded_dates.withColumn("last_date", F.date_sub(next_date, 1)).filter(
        "last_date > source_date"
    )
    start = F.col("source_date")
    end = F.col("last_date")
    with_counts = trade_dates.trade_days_between(
        spans, index, start, end, HOME_CALENDAR, "days_missing", inside_only=False
    )
    return with_counts.filter("days_missing > 0")
