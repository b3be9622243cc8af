"""Evaluate a whole table of scheduler checks in one query plan.

Feeds are not joined to checks directly. They are first joined to the few distinct check dates, where the calendar
and the ledger filter most of them out once per date. What remains is a range join of start times to check times,
implemented as an equi-join on the hour: a feed is joined only to checks in or after its start hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightbook.functions.times import format_time_of_day
from nightbook.operators.joins import join_lookup
from nightbook.operators.ledger import active_feeds, is_valid_run
from nightbook.session import materialize

# Listed in tie-break order for checks with the same timestamp.
SCHEDULED, OVERRIDE, FORCE = KINDS = ("scheduled", "override", "force")


def due_feeds_per_check(
    feeds: DataFrame,
    loads: DataFrame,
    calendar_days: DataFrame,
    checks: DataFrame,
    feed_id: int | None = None,
    feed_name: str | None = None,
) -> DataFrame:
    """Return one row per check and feed that ``due_loads`` would find, evaluated against the stored ledger.

    ``checks`` has ``checked_at``, ``override_date`` and ``force``. Checks are deduplicated, those without
    a timestamp are dropped, and a null ``force`` is false. The result has ``checked_at``, ``feed_id``,
    ``check_kind``, ``as_of_date`` and ``would_queue``: whether that check would queue the feed if all checks
    ran in order, which is true for forced checks and for the earliest check of each feed and date.
    """
    unique_checks = materialize(_normalize_checks(checks))
    check_hours = unique_checks.groupBy("check_kind", "as_of_date").agg(
        F.collect_set("_hour").alias("_hours")
    )
    feeds = active_feeds(feeds, feed_id, feed_name).select(
        "feed_id", "calendar_id", "start_time"
    )

    trade_days = calendar_days.filter("trade_day").select("calendar_id", "as_of_date")
    trade_day_hours = materialize(
        trade_days.join(check_hours.filter(_is_scheduled()), "as_of_date")
    )
    scheduled_feeds = join_lookup(feeds, trade_day_hours, ["calendar_id"], "inner")
    # Override and forced checks apply to every feed. The list has at most two entries per calendar day.
    manual_checks = (
        check_hours.filter(~_is_scheduled()).agg(F.collect_list(F.struct("*"))).scalar()
    )
    candidates = scheduled_feeds.unionByName(
        feeds.withColumn("_days", manual_checks).select(*feeds, F.inline("_days"))
    )

    prior_runs = (
        loads.filter(is_valid_run())
        .selectExpr("feed_id", "as_of_date", "false AS _forced")
        .distinct()
    )
    candidates = candidates.withColumn("_forced", F.col("check_kind") == FORCE)
    due_hours = F.filter(
        "_hours", lambda hour: _has_started(F.format_string("%02d:59:59.999", hour))
    )
    pending = (
        candidates.join(prior_runs, prior_runs.columns, "anti")
        .withColumn("_hour", F.explode(due_hours))
        .drop("_hours")
    )
    joined = join_lookup(
        pending, unique_checks, ["check_kind", "as_of_date", "_hour"], "inner"
    )

    window = Window.partitionBy("feed_id", "as_of_date").orderBy(
        "checked_at", check_kind_ordinal()
    )
    would_queue = F.col("_forced") | (F.row_number().over(window) == 1)
    due = joined.filter(_has_started(F.col("_time")))
    return due.select(
        "checked_at",
        "feed_id",
        "check_kind",
        "as_of_date",
        would_queue.alias("would_queue"),
    )


def check_kind_ordinal() -> Column:
    """Return the 1-based position of a row's ``check_kind`` in ``KINDS``."""
    return F.array_position(F.lit(list(KINDS)), F.col("check_kind"))


def _normalize_checks(checks: DataFrame) -> DataFrame:
    kind = (
        F.when(F.col("force"), FORCE)
        .when(F.isnotnull("override_date"), OVERRIDE)
        .otherwise(SCHEDULED)
    )
    normalized = checks.filter(F.isnotnull("checked_at")).select(
        "checked_at",
        kind.alias("check_kind"),
        F.coalesce("override_date", F.to_date("checked_at")).alias("as_of_date"),
        F.hour("checked_at").alias("_hour"),
        format_time_of_day("checked_at").alias("_time"),
    )
    return normalized.distinct()


def _is_scheduled() -> Column:
    return F.col("check_kind") == SCHEDULED


def _has_started(check_time: Column) -> Column:
    return ~_is_scheduled() | (F.col("start_time") < check_time)
