"""DuckDB reference queries for ``plans.trade_dates``."""

from nightbook.plans.sql_parts import (
    REFRESHED_CALENDARS,
    integer,
    setting_value,
    with_shifted_date,
)

_REQUEST_COLUMNS = "shift_unit", "shift_size", "ref_date", "calendar_id", "adjust"
_POSITION_KEY = "as_of_date, account_number, entity_id"

STREAM_TRADE_DATE_ADD = f"""
    SELECT request_id, calendar_id, ref_date, result_date
    FROM {with_shifted_date("shift_requests", "result_date", *_REQUEST_COLUMNS)}
"""

TRADE_DATE_ADD = f"SELECT request_id, result_date FROM ({STREAM_TRADE_DATE_ADD})"

ROLL_TO_TRADE_DAYS = """
    WITH usable AS (SELECT * FROM calendar_days WHERE trade_day AND active)
    SELECT request_id, back.as_of_date AS rolled_back, ahead.as_of_date AS rolled_forward
    FROM shift_requests r
    ASOF LEFT JOIN usable back ON back.calendar_id = r.calendar_id AND ref_date >= back.as_of_date
    ASOF LEFT JOIN usable ahead ON ahead.calendar_id = r.calendar_id AND ref_date <= ahead.as_of_date
"""

JOINT_SETTLEMENT_DATES = """
    WITH usable AS (SELECT * FROM calendar_days WHERE trade_day AND active),
    joint AS (
        SELECT calendar_id, as_of_date,
            lead(as_of_date) OVER (PARTITION BY calendar_id ORDER BY as_of_date) AS second_day
        FROM usable WHERE as_of_date IN (SELECT as_of_date FROM usable WHERE calendar_id = 1))
    SELECT request_id, as_of_date AS next_joint_day, second_day AS settlement_date
    FROM shift_requests r
    ASOF LEFT JOIN joint ON joint.calendar_id = r.calendar_id AND ref_date < as_of_date
"""

SHIFTS_MOVED_BY_REFRESH = f"""
    WITH refreshed AS {REFRESHED_CALENDARS},
    earlier AS {with_shifted_date("shift_requests", "old_date", *_REQUEST_COLUMNS)}
    SELECT request_id, calendar_id, old_date, new_date, (new_date - old_date)::INT AS days_moved
    FROM {with_shifted_date("earlier", "new_date", *_REQUEST_COLUMNS, days="refreshed")}
    WHERE old_date IS DISTINCT FROM new_date
"""

TAG_PERIOD_ENDS = f"""
    WITH weeks AS {with_shifted_date("holdings", "week_end_date", "'W'", 0, "purchase_date")},
    months AS {with_shifted_date("weeks", "month_end_date", "'M'", 0, "purchase_date")},
    quarters AS {with_shifted_date("months", "quarter_end_date", "'Q'", 0, "purchase_date")}
    SELECT {_POSITION_KEY}, week_end_date, month_end_date, quarter_end_date, year_end_date
    FROM {with_shifted_date("quarters", "year_end_date", "'Y'", 0, "purchase_date")}
"""

SETTLE_PURCHASES = f"""
    WITH lagged AS (
        SELECT *, {integer(setting_value("SettlementDays", "asset_class"), "INT")} AS settlement_days
        FROM holdings WHERE active AND purchase_date IS NOT NULL)
    SELECT {_POSITION_KEY}, settlement_days, settlement_date, settlement_date > as_of_date AS unsettled
    FROM {with_shifted_date("lagged", "settlement_date", "'D'", "settlement_days", "purchase_date", adjust=1)}
"""

TRADE_DAYS_HELD = f"""
    WITH home AS (SELECT as_of_date AS home_day, trade_day FROM calendar_days WHERE calendar_id = 1)
    SELECT {_POSITION_KEY}, CASE
        WHEN least(purchase_date, as_of_date) >= (SELECT min(home_day) FROM home)
            AND greatest(purchase_date, as_of_date) <= (SELECT max(home_day) FROM home)
            AND purchase_date IS NOT NULL
        THEN (SELECT count(*) FROM home WHERE trade_day AND home_day <= as_of_date)
            - (SELECT count(*) FROM home WHERE trade_day AND home_day <= purchase_date)
        END::INT AS trade_days_held
    FROM holdings WHERE active
"""

ORDER_SETTLEMENT_BY_MONTH_END = f"""
    WITH placed AS (
        SELECT n_regionkey::BIGINT + 1 AS calendar_id, o_orderdate, o_totalprice
        FROM orders JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey),
    settled AS {with_shifted_date("placed", "settled_on", "'D'", 2, "o_orderdate", "calendar_id")}
    SELECT calendar_id, month_end_date, count(*) AS order_count,
        sum(if(isfinite(o_totalprice), o_totalprice, 0)) AS total_value
    FROM {with_shifted_date("settled", "month_end_date", "'M'", 0, "settled_on", "calendar_id")}
    WHERE month_end_date IS NOT NULL GROUP BY 1, 2
"""

TRADE_DATES_FROM_SQL = f"""
    WITH dated AS (SELECT load_id, as_of_date, calendar_id FROM loads LEFT JOIN feeds USING (feed_id)),
    closes AS {with_shifted_date("dated", "previous_close", "'D'", -1, "as_of_date", "calendar_id", 0)},
    months AS {with_shifted_date("closes", "previous_month_end", "'M'", -1, "as_of_date", "calendar_id")}
    SELECT load_id, previous_close, previous_month_end, month_end_settlement,
        {setting_value("CalendarCode", "calendar_id::VARCHAR")} AS market_code
    FROM {with_shifted_date("months", "month_end_settlement", "'D'", 2, "previous_month_end", "calendar_id", 0)}
"""

LOOKUP_SETTING = f"""
    SELECT {_POSITION_KEY}, {setting_value("ReportGroup", "asset_class")} AS report_group,
        {setting_value("SettlementDays", "asset_class")} AS settlement_text
    FROM holdings
"""

# Weeks start on Thursday for calendar 1, Friday for calendar 6 and Sunday for all others.
_WEEK_START = (
    "(DATE '1899-12-31' - CASE {0}.calendar_id WHEN 1 THEN 3 WHEN 6 THEN 2 ELSE 0 END)"
)


def _shift_by_calendar_weeks(
    relation: str, output: str, offset: int, start: str
) -> str:
    return with_shifted_date(
        relation, output, "'W'", offset, start, "calendar_id", 0, week_start=_WEEK_START
    )


WEEKLY_FEED_REPORT_FROM_SQL = f"""
    WITH runs AS (SELECT l.*, calendar_id FROM loads l JOIN feeds USING (feed_id) WHERE l.active),
    weekly AS (
        SELECT feed_id, week_close, calendar_id, count(*) AS load_count,
            count(*) FILTER (status_code = 99) AS failed_count,
            count(DISTINCT as_of_date) FILTER (status_code = 50) AS completed_dates
        FROM {_shift_by_calendar_weeks("runs", "week_close", 0, "as_of_date")}
        WHERE week_close IS NOT NULL GROUP BY 1, 2, 3)
    SELECT * FROM {_shift_by_calendar_weeks("weekly", "previous_close", -1, "week_close")}
"""
