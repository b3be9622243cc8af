"""The load ledger: which feeds are due, and the next step of each open load."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.constants import translate
from nightbook.functions.text import fold
from nightbook.operators import statuses
from nightbook.operators.joins import join_lookup
from nightbook.operators.trade_dates import NO_ROLL, Calendar, Shift, shift_dates
from nightbook.run import Run

# Placeholders in a feed's request template, and the initial details of a new load.
START_PLACEHOLDER = "__StartDate__"
END_PLACEHOLDER = "__EndDate__"
QUEUED_DETAILS = "Created"


def is_valid_run() -> Column:
    """Whether a load counts as a run for its feed and date. Failed and soft-deleted loads do not."""
    return F.col("active") & (F.col("status_code") != statuses.ERROR)


def with_feed_columns(loads: DataFrame, feeds: DataFrame, *columns: str) -> DataFrame:
    """Add columns from each load's feed, active or not. They are null for an unknown feed."""
    return join_lookup(loads, feeds.select("feed_id", *columns), ["feed_id"])


def active_feeds(
    feeds: DataFrame, feed_id: int | None = None, feed_name: str | None = None
) -> DataFrame:
    """Return the active feeds, optionally filtered by id and by name (ignoring case and trailing spaces)."""
    filtered = feeds.filter("active")
    if feed_id is not None:
        filtered = filtered.filter(F.col("feed_id") == feed_id)
    if feed_name is not None:
        filtered = filtered.filter(fold("feed_name") == fold(F.lit(feed_name)))
    return filtered


def with_queued_status(df: DataFrame) -> DataFrame:
    """Add the status and details of a newly queued load."""
    return df.withColumns(
        {"status_code": F.lit(statuses.QUEUED), "details": F.lit(QUEUED_DETAILS)}
    )


def due_loads(
    feeds: DataFrame,
    loads: DataFrame,
    calendar_days: DataFrame,
    run: Run,
    as_of_date: date | None = None,
    force: bool = False,
    feed_id: int | None = None,
    feed_name: str | None = None,
) -> DataFrame:
    """Return new ledger rows, without ids, for the active feeds that are due.

    A feed is due once its start time has passed on a trade day of its calendar, unless it already
    has a load for that day. Passing ``as_of_date`` skips the time and calendar checks; ``force`` also
    ignores existing loads. ``queue_checks.due_feeds_per_check`` evaluates many such checks at once.
    """
    on_date = F.col("as_of_date") == F.lit(as_of_date or run.today)
    due_feeds = active_feeds(feeds, feed_id, feed_name)
    if as_of_date is None and not force:
        started_feeds = due_feeds.filter(
            F.col("start_time") < run.now.time().isoformat("milliseconds")
        )
        open_calendars = calendar_days.filter(on_date & F.col("trade_day")).select(
            "calendar_id"
        )
        due_feeds = join_lookup(
            started_feeds.select("feed_id", "calendar_id"),
            open_calendars,
            ["calendar_id"],
            "semi",
        )
    if not force:
        existing_runs = (
            loads.filter(on_date & is_valid_run()).select("feed_id").distinct()
        )
        due_feeds = due_feeds.join(existing_runs, "feed_id", "anti")
    return with_queued_status(
        due_feeds.select("feed_id", F.lit(as_of_date or run.today).alias("as_of_date"))
    )


def open_loads(
    loads: DataFrame,
    feeds: DataFrame,
    calendar: Calendar,
    load_id: int | None = None,
    feed_id: int | None = None,
    status_code: int | None = None,
) -> DataFrame:
    """Return the active loads in an open status, with their feed's columns and their date range.

    ``start_date`` and ``end_date`` are the load's date shifted by the feed's trade-day offsets.
    """
    df = loads.filter(
        F.col("active") & F.col("status_code").isin(statuses.OPEN_STATUSES)
    )
    for name, value in {
        "load_id": load_id,
        "feed_id": feed_id,
        "status_code": status_code,
    }.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    df = df.select("load_id", "feed_id", "as_of_date", "status_code", "details")
    df = with_feed_columns(
        df,
        feeds,
        "feed_name",
        "calendar_id",
        "relative_start",
        "relative_end",
        "request_template",
        "import_step",
        "load_step",
        "load_parameter",
    )
    shifts = {
        "start_date": Shift("Day", F.col("relative_start"), NO_ROLL),
        "end_date": Shift("Day", F.col("relative_end"), NO_ROLL),
    }
    with_dates = shift_dates(
        df, calendar, F.col("as_of_date"), F.col("calendar_id"), shifts
    )
    return with_dates.withColumn(
        "status_name", translate(F.col("status_code"), statuses.STATUS_NAMES)
    )


def render_parameters(loads: DataFrame) -> DataFrame:
    """Add each load's ``next_step`` and its ``argument`` to the output of ``open_loads``.

    The argument is the request for a queued load, the remote job id for a posted one and the file for a
    downloaded one. For an imported load it is the end date, if the feed's load step takes a parameter.
    The whole request is null if either date is missing.
    """
    status = F.col("status_code")
    start = F.col("start_date").cast("string")
    end = F.col("end_date").cast("string")
    request = F.replace("request_template", F.lit(START_PLACEHOLDER), start)
    request = F.replace(request, F.lit(END_PLACEHOLDER), end)
    next_step = F.when(status == statuses.DOWNLOADED, F.col("import_step")).when(
        status == statuses.IMPORTED, F.col("load_step")
    )
    argument = (
        F.when(status == statuses.QUEUED, request)
        .when(status.isin(statuses.POSTED, statuses.DOWNLOADED), F.col("details"))
        .when((status == statuses.IMPORTED) & F.isnotnull("load_parameter"), end)
    )
    return loads.withColumns({"next_step": next_step, "argument": argument})
