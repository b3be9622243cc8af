"""Feed health metrics: missing loads, step durations, status update volume and reliability."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightbook.functions.times import MICROS_PER_SECOND, epoch_micros, hour_start
from nightbook.operators import statuses
from nightbook.operators.joins import join_lookup
from nightbook.operators.ledger import is_valid_run
from nightbook.operators.ordering import with_next_row
from nightbook.operators.trade_dates import Calendar, trade_days_between
from nightbook.schemas import STATUS_COUNT_FIELDS
from nightbook.session import materialize


def missing_loads(
    feeds: DataFrame, loads: DataFrame, days: DataFrame, today: date
) -> DataFrame:
    """Return each active feed's trade days with no valid run, from the first ledger date to the day before ``today``."""
    as_of_date = F.col("as_of_date")
    in_period = (as_of_date >= loads.agg(F.min("as_of_date")).scalar()) & (
        as_of_date < F.lit(today)
    )
    trade_days = days.filter(F.col("trade_day") & in_period).select(
        "calendar_id", "as_of_date"
    )
    active_feeds = feeds.filter("active").select("feed_id", "calendar_id")
    expected = join_lookup(active_feeds, trade_days, ["calendar_id"], "inner")

    failed_at = F.when(F.col("status_code") == statuses.ERROR, F.col("modified_at"))
    attempts = (
        loads.filter("active")
        .groupBy("feed_id", "as_of_date")
        .agg(
            F.bool_or(is_valid_run()).alias("ran"),
            F.count(failed_at).alias("failed_attempts"),
            F.max(failed_at).alias("last_failed_at"),
        )
    )
    return (
        expected.join(attempts, ["feed_id", "as_of_date"], "left")
        .filter("ran IS NOT TRUE")
        .fillna({"failed_attempts": 0})
        .select("feed_id", "as_of_date", "failed_attempts", "last_failed_at")
    )


def feed_reliability(
    feeds: DataFrame, loads: DataFrame, calendar: Calendar, today: date
) -> DataFrame:
    """Summarize each feed's loads by outcome, dates with multiple loads, and oldest open load's age in trade days."""
    status = F.col("status_code")
    as_of_date = F.col("as_of_date")
    counts = {
        "load_count": F.count("*"),
        "completed_count": F.count_if(status == statuses.COMPLETED),
        "failed_count": F.count_if(status == statuses.ERROR),
        "open_count": F.count_if(status.isin(statuses.OPEN_STATUSES)),
    }
    per_feed = (
        loads.filter("active")
        .groupBy("feed_id", "as_of_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("feed_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count_if(F.col("load_count") > 1).alias("repeated_dates"),
            F.max(F.when(F.col("completed_count") > 0, as_of_date)).alias(
                "last_completed_date"
            ),
            F.min(F.when(F.col("open_count") > 0, as_of_date)).alias("oldest_open"),
        )
    )
    feed_metrics = feeds.select("feed_id", "calendar_id").join(
        per_feed, "feed_id", "left"
    )
    with_age = trade_days_between(
        feed_metrics,
        calendar,
        F.col("oldest_open"),
        today,
        F.col("calendar_id"),
        "age",
        inside_only=False,
    )
    return with_age.select(
        "feed_id",
        *(F.zeroifnull(name).alias(name) for name in (*counts, "repeated_dates")),
        "last_completed_date",
        F.when(F.col("age") < 0, 0).otherwise(F.col("age")).alias("overdue_trade_days"),
    )


def step_durations(updates: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum duration per day and status transition.

    Steps are pre-aggregated by duration in whole seconds, so ranking needs one row per distinct duration.
    """
    group_keys = ["step_date", "from_status", "to_status"]
    cumulative_window = Window.partitionBy(group_keys).orderBy("seconds")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        _status_transitions(updates, loads)
        .groupBy(*group_keys, "seconds")
        .count()
        .withColumns(
            {
                "rank": F.sum("count").over(cumulative_window),
                "steps": F.sum("count").over(total_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("steps") * percent, F.col("seconds"))
        )

    return ranked.groupBy(group_keys).agg(
        F.sum("count").alias("step_count"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def _status_transitions(updates: DataFrame, loads: DataFrame) -> DataFrame:
    """Pair each load's consecutive accepted updates in time order. A load with many updates spans multiple tasks."""
    validated = statuses.validate_status_updates(
        updates.filter(F.isnotnull("sent_at")), loads
    )
    timeline = validated.filter(statuses.is_accepted()).select(
        "load_id",
        epoch_micros("sent_at").alias("micros"),
        "update_id",
        "target_status",
        F.unix_date(F.to_date("sent_at")).alias("day"),
    )
    transitions = with_next_row(materialize(timeline), "next").filter(
        "next.load_id = load_id"
    )
    return transitions.select(
        F.date_from_unix_date("next.day").alias("step_date"),
        F.col("target_status").alias("from_status"),
        F.col("next.target_status").alias("to_status"),
        F.expr(f"(next.micros - micros) DIV {MICROS_PER_SECOND}").alias("seconds"),
    )


def counts_per_load_and_hour(updates: DataFrame) -> DataFrame:
    """Compute ``STATUS_COUNT_FIELDS`` over distinct timestamped updates, assuming that each load exists."""
    is_accepted = statuses.is_accepted()
    target_status = F.col("target_status")
    with_outcome = statuses.with_preliminary_outcome(
        updates.filter(F.isnotnull("sent_at"))
    )
    return with_outcome.groupBy(
        hour_start("sent_at").alias("hour_start"), "load_id"
    ).agg(
        F.count("*").alias("update_count"),
        F.count_if(~is_accepted).alias("refused_count"),
        F.count_if(is_accepted & (target_status == statuses.COMPLETED)).alias(
            "completed_count"
        ),
        F.count_if(is_accepted & (target_status == statuses.ERROR)).alias(
            "error_count"
        ),
    )


def hourly_status_counts(per_load_counts: DataFrame, loads: DataFrame) -> DataFrame:
    """Roll up ``counts_per_load_and_hour`` by hour. All updates for an unknown load count as refused."""
    known_loads = loads.select("load_id", F.lit(True).alias("known"))
    unknown_load_counts = dict.fromkeys(
        ("update_count", "refused_count"), F.col("update_count")
    )
    totals = (
        F.sum(
            F.when(F.col("known"), F.col(name)).otherwise(
                unknown_load_counts.get(name, 0)
            )
        ).alias(name)
        for name in STATUS_COUNT_FIELDS
    )
    return (
        per_load_counts.join(known_loads, "load_id", "left")
        .groupBy("hour_start")
        .agg(*totals)
    )
