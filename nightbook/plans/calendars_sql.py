"""DuckDB SQL equivalents of the plans in ``plans.calendars``."""

from nightbook.plans.sql_parts import (
    PENDING_SESSIONS,
    REFRESHED_CALENDARS,
    TODAY,
    normalize_text,
    integer,
    rebuilt_calendars,
    with_shifted_date,
)


def _with_derived_columns(
    days: str,
    zero_date: str = "DATE '1970-01-01'",
    week_start: str = "DATE '1969-12-28'",
) -> str:
    """Build a subquery that adds the ten derived columns to ``days``.

    ``week_start`` is the first day of the week containing ``zero_date``.
    """
    return f"""(
    WITH counted AS (
        SELECT d.*,
            coalesce(later.as_of_date, max(d.as_of_date) OVER whole) AS next_bus_day,
            (count(*) FILTER (d.trade_day) OVER (whole ORDER BY d.as_of_date)
                - count(*) FILTER (d.trade_day AND d.as_of_date <= {zero_date}) OVER whole)::INT AS day_offset,
            floor((d.as_of_date - {week_start}) / 7)::INT AS week_offset,
            date_diff('month', {zero_date}, d.as_of_date)::INT AS month_offset,
            floor(date_diff('month', {zero_date}, d.as_of_date) / 3)::INT AS quarter_offset,
            date_diff('year', {zero_date}, d.as_of_date)::INT AS year_offset
        FROM {days} d
        ASOF LEFT JOIN (SELECT * FROM {days} WHERE trade_day) later
            ON later.calendar_id = d.calendar_id AND d.as_of_date < later.as_of_date
        WINDOW whole AS (PARTITION BY d.calendar_id))
    SELECT *,
        trade_day AND as_of_date = max(as_of_date) OVER (
            PARTITION BY calendar_id, week_offset, trade_day) AS week_end,
        trade_day AND date_diff('month', as_of_date, next_bus_day) > 0 AS month_end,
        month_end AND month(as_of_date) IN (3, 6, 9, 12) AS quarter_end,
        month_end AND month(as_of_date) = 12 AS year_end
    FROM counted)"""


LIST_CALENDAR_DOWNLOADS = f"""
    SELECT {integer("lookup_name")} AS calendar_id, lookup_value AS market_code,
        {TODAY} - 30 AS start_date, {TODAY} + 730 AS end_date
    FROM lookups WHERE active AND {normalize_text("process_name")} = 'CALENDARCODE' AND calendar_id IS NOT NULL
"""

DERIVE_CALENDAR_COLUMNS = f"""
    SELECT * FROM {_with_derived_columns("(SELECT calendar_id, as_of_date, trade_day FROM calendar_days)")}
"""

CALENDAR_MONTH_SUMMARY = """
    WITH timed AS (
        SELECT *, if(
            regexp_full_match(market_open || market_close, '(([01][0-9]|2[0-3])(:[0-5][0-9]){2}){2}')
                AND length(market_open) = 8,
            date_diff('second', try_cast(market_open AS TIME), try_cast(market_close AS TIME)),
            NULL) AS lasted
        FROM calendar_days)
    SELECT calendar_id, date_trunc('month', as_of_date)::DATE AS month_start,
        count(*)::INT AS stored_days,
        (count(*) FILTER (trade_day))::INT AS trade_days,
        min(as_of_date) FILTER (trade_day) AS first_trade_day,
        max(as_of_date) FILTER (trade_day) AS last_trade_day,
        coalesce(sum(if(lasted < 0, lasted + 86400, lasted)) FILTER (trade_day), 0)::BIGINT
            AS trading_seconds,
        (count(*) FILTER (trade_day AND lasted IS NULL))::INT AS untimed_days
    FROM timed GROUP BY 1, 2
"""

FEED_CALENDAR_COVERAGE = f"""
    WITH used AS (
        SELECT calendar_id, count(*) AS feed_count FROM feeds
        WHERE active AND calendar_id IS NOT NULL GROUP BY 1),
    spaced AS (
        SELECT *, as_of_date - lag(as_of_date) OVER (PARTITION BY calendar_id ORDER BY as_of_date) - 1 AS hole
        FROM calendar_days)
    SELECT calendar_id, feed_count, max(as_of_date) AS last_day,
        coalesce(sum(hole), 0)::BIGINT AS missing_days, count(*) FILTER (NOT active) AS inactive_days,
        count(*) FILTER (trade_day AND as_of_date > {TODAY}) AS trade_days_left,
        count(*) FILTER (as_of_date = {TODAY}) = 1 AS covers_today
    FROM used LEFT JOIN spaced USING (calendar_id) GROUP BY 1, 2
"""

REFRESH_CALENDARS = f"WITH refreshed AS {REFRESHED_CALENDARS} SELECT * FROM {_with_derived_columns('refreshed')}"

STREAM_CALENDAR_REFRESH = f"""
    SELECT * EXCLUDE (inserted_at, modified_at, active) FROM ({REFRESH_CALENDARS})
"""

PREVIEW_CALENDAR_REFRESH = f"""
    WITH rebuilt AS {rebuilt_calendars("DATE '2024-02-01'", "DATE '2024-06-30'")}
    SELECT * FROM {_with_derived_columns("rebuilt", "DATE '2020-01-01'", "DATE '2019-12-26'")}
"""

REFRESH_LISTED_CALENDARS = f"""
    WITH sessions AS {PENDING_SESSIONS},
    rebuilt AS {rebuilt_calendars(f"{TODAY} - 30", f"{TODAY} + 730")},
    windows AS (
        SELECT calendar_id, greatest(min(as_of_date), {TODAY} - 30) AS window_start,
            least(max(as_of_date), {TODAY} + 730) AS window_end
        FROM sessions GROUP BY 1 HAVING window_start <= window_end)
    SELECT calendar_id, window_start, window_end,
        count(s.as_of_date) FILTER (as_of_date BETWEEN window_start AND window_end) AS sessions_loaded,
        count(s.as_of_date) - sessions_loaded AS sessions_left,
        count(r.trade_day) FILTER (c.trade_day IS NULL) AS days_inserted,
        count(*) FILTER (c.trade_day AND NOT r.trade_day) AS days_closed,
        count(*) FILTER (coalesce(r.trade_day, c.trade_day)) AS trade_days
    FROM calendar_days c
    FULL JOIN rebuilt r USING (calendar_id, as_of_date)
    FULL JOIN sessions s USING (calendar_id, as_of_date)
    LEFT JOIN windows USING (calendar_id)
    RIGHT JOIN (SELECT DISTINCT calendar_id FROM ({LIST_CALENDAR_DOWNLOADS})) USING (calendar_id)
    GROUP BY 1, 2, 3
"""

CALENDAR_REFRESH_CHANGES = f"""
    SELECT calendar_id, as_of_date, CASE
            WHEN c.trade_day IS NULL THEN 'added'
            WHEN c.trade_day <> r.trade_day THEN if(r.trade_day, 'opened', 'closed')
            WHEN r.trade_day AND (c.market_open IS DISTINCT FROM r.market_open
                OR c.market_close IS DISTINCT FROM r.market_close) THEN 'hours'
        END AS change_kind,
        r.trade_day, c.market_open AS old_open, c.market_close AS old_close,
        r.market_open AS new_open, r.market_close AS new_close
    FROM {rebuilt_calendars()} r LEFT JOIN calendar_days c USING (calendar_id, as_of_date)
    WHERE change_kind IS NOT NULL
"""

_REQUEST_COLUMNS = "shift_unit", "shift_size", "ref_date", "calendar_id", "adjust"

KEEP_CALENDAR_CONVENTIONS = f"""
    WITH rebuilt AS (SELECT * FROM {REFRESHED_CALENDARS} WHERE calendar_id IN (1, 6, 9)),
    own AS (
        SELECT * FROM (VALUES
            (6, DATE '2020-01-01', DATE '2019-12-27'), (1, DATE '2000-01-03', DATE '1999-12-30')
        ) given(calendar_id, zero, week_start)
        WHERE calendar_id IN (SELECT calendar_id FROM {PENDING_SESSIONS})),
    all_days AS (
        SELECT calendar_id, as_of_date, trade_day, active, coalesce(zero, DATE '1970-01-01') AS zero,
            coalesce(week_start, DATE '1969-12-28') AS week_start
        FROM (FROM rebuilt UNION ALL BY NAME FROM calendar_days WHERE calendar_id NOT IN (1, 6, 9))
        LEFT JOIN own USING (calendar_id))
    SELECT request_id, result_date, week_end, day_offset, week_offset, month_offset
    FROM {with_shifted_date("shift_requests", "result_date", *_REQUEST_COLUMNS, "all_days", "{0}.week_start")} r
    LEFT JOIN {_with_derived_columns("all_days", "d.zero", "d.week_start")} c
        ON c.calendar_id = r.calendar_id AND c.as_of_date = result_date
"""
