"""DuckDB reference queries for ``plans.steps``."""

from nightbook.plans.loads_sql import SCRUB_ACCOUNT_STAGING
from nightbook.plans.sql_parts import (
    ACCOUNT_KEY,
    ACCOUNT_READERS,
    ACCOUNT_TEXTS,
    HOLDING_READERS,
    HOLDING_TEXTS,
    NOW,
    PENDING_HOLDINGS,
    PENDING_SESSIONS,
    TYPED_ACCOUNT,
    TYPED_HOLDING,
    VALID_HOLDING_KEY,
    rebuilt_calendars,
)

_TYPED_ROWS = f"(SELECT row_id, row_state, modified_at, modified_by, {TYPED_HOLDING} FROM stg_holdings s)"


def _with_row_state(relation: str, condition: str, state: str) -> str:
    return f"""
    SELECT row_id, if(marked, '{state}', row_state) AS row_state,
        if(marked, {NOW}, modified_at) AS modified_at, if(marked, 'loader', modified_by) AS modified_by
    FROM (SELECT *, row_state IS NULL AND {condition} AS marked FROM {relation})"""


FLATTEN_ACCOUNTS = (
    f"SELECT file_id, record_no, {', '.join(ACCOUNT_READERS)} FROM {ACCOUNT_TEXTS}"
)

FLATTEN_HOLDINGS = f"""
    SELECT file_id, parent_no, child_no, {", ".join(HOLDING_READERS)}
    FROM {HOLDING_TEXTS}
"""

RECOVER_STALE = """
    SELECT row_id, if(row_state = 'I', 'P', row_state) AS row_state, modified_at, modified_by
    FROM stg_holdings
"""

REJECT_INACTIVE = _with_row_state("stg_holdings", "NOT active", "E")

REJECT_BAD_KEYS = _with_row_state(_TYPED_ROWS, f"NOT ({VALID_HOLDING_KEY})", "E")

MARK_DUPLICATES = _with_row_state(
    f"(SELECT * FROM {_TYPED_ROWS} WHERE {VALID_HOLDING_KEY})",
    f"row_id < max(row_id) OVER (PARTITION BY row_state, as_of_date, {ACCOUNT_KEY}, entity_id)",
    "D",
)

MARK_COMPLETE = _with_row_state(f"({SCRUB_ACCOUNT_STAGING})", "true", "C")

COERCE_COLUMNS = f"""
    SELECT row_id, as_of_date, entity_id, quantity, price, notional, purchase_date FROM {_TYPED_ROWS}
"""

NULL_SENTINELS = f"""
    SELECT row_id, senior_advisor, senior_manager_1, senior_manager_2, market_leader, pcs
    FROM (SELECT row_id, {TYPED_ACCOUNT} FROM stg_accounts s)
"""

LATEST_PENDING_DATE = f"SELECT max(as_of_date) AS as_of_date FROM {PENDING_HOLDINGS}"

REPLACE_DATE = f"""
    SELECT {", ".join(HOLDING_READERS)} FROM holdings WHERE as_of_date <> DATE '2024-02-05'
    UNION ALL
    SELECT * FROM {PENDING_HOLDINGS} WHERE as_of_date = DATE '2024-02-05'
"""

CLAMP_WINDOW = f"""
    SELECT calendar_id, min(as_of_date) AS window_start, max(as_of_date) AS window_end
    FROM {PENDING_SESSIONS} GROUP BY 1
"""

FLAG_TRADE_DAYS = f"SELECT * FROM {rebuilt_calendars()}"

DATE_SPINE = f"SELECT calendar_id, as_of_date FROM {rebuilt_calendars()}"

OVERLAY_SESSIONS = (
    f"SELECT * EXCLUDE (trade_day) FROM {rebuilt_calendars()} WHERE trade_day"
)
