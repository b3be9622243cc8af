"""DuckDB SQL equivalents of the queries in ``plans.loads``."""

from nightbook.plans import sql_parts
from nightbook.plans.sql_parts import (
    ACCOUNT_KEY,
    ACCOUNT_READERS,
    ACCOUNT_SNAPSHOT,
    HOLDING_READERS,
    NOW,
    PENDING_HOLDINGS,
    TODAY,
    day,
    format_each,
    is_expired,
    normalize_text,
    integer,
    retention,
    with_shifted_date,
)


def _cleaned_staging(name: str, *keys: str) -> str:
    """Build a subquery that validates and deduplicates a staging table, adding ``new_state``.

    Each expression in ``keys`` must evaluate to null for invalid values.
    """
    has_valid_keys = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""(
    WITH kept AS (
        SELECT *, row_state IS NULL AND active AND {has_valid_keys} AS good
        FROM stg_{name} WHERE NOT {is_expired(name)})
    SELECT *, CASE
        WHEN row_state IS NOT NULL THEN if(row_state = 'I', 'P', row_state)
        WHEN NOT good THEN 'E'
        WHEN row_id < max(row_id) OVER (PARTITION BY good, {", ".join(keys)}) THEN 'D'
        END AS new_state, row_state IS NULL AND new_state IS NOT NULL AS marked
    FROM kept)"""


_STATE_AND_AUDIT_COLUMNS = f"""row_id, new_state AS row_state, if(marked, {NOW}, modified_at) AS modified_at,
    if(marked, 'loader', modified_by) AS modified_by"""

CLEANED_ACCOUNTS = _cleaned_staging("accounts", integer("entity_id"))
CLEANED_SESSIONS = _cleaned_staging("sessions", "calendar_id", day("as_of_date"))
CLEANED_HOLDINGS = _cleaned_staging(
    "holdings",
    day("as_of_date"),
    f"if(length(rtrim(account_number, ' ')) <= 20, {ACCOUNT_KEY}, NULL)",
    integer("entity_id"),
)

SCRUB_ACCOUNT_STAGING = f"""
    SELECT {_STATE_AND_AUDIT_COLUMNS} FROM {CLEANED_ACCOUNTS}
"""

SCRUB_SESSION_STAGING = f"""
    SELECT {_STATE_AND_AUDIT_COLUMNS} FROM {CLEANED_SESSIONS}
"""

SCRUB_HOLDING_STAGING = f"""
    SELECT {_STATE_AND_AUDIT_COLUMNS}, new_state IS NULL
        AND {day("as_of_date")} = (SELECT max(as_of_date) FROM {PENDING_HOLDINGS}) AS loads_next
    FROM {CLEANED_HOLDINGS}
"""

PURGE_EXPIRED_STAGING = " UNION ALL ".join(f"""
    SELECT 'stg_{name}' AS table_name, coalesce(row_state, 'pending') AS state_label,
        {retention(name)} AS retention_days,
        count(*) FILTER (is_expired) AS rows_purged, count(*) FILTER (NOT is_expired) AS rows_kept
    FROM (SELECT row_state, {is_expired(name)} AS is_expired FROM stg_{name}) GROUP BY 2
    """ for name in ("accounts", "holdings", "sessions"))

TYPING_LOSS_REPORT = " UNION ALL ".join(
    f"""(
    WITH cells AS (SELECT {column} AS cell, {parser(column)} AS typed FROM {table} WHERE row_state IS NULL)
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(cell) AS null_count,
        count(typed) AS readable_count, count(cell) - count(typed) AS lost_count,
        (SELECT cell FROM cells WHERE cell IS NOT NULL AND typed IS NULL
         GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 1) AS commonest_lost
    FROM cells)"""
    for table, parsers in (
        ("stg_accounts", ACCOUNT_READERS),
        ("stg_holdings", HOLDING_READERS),
    )
    for column, parser in parsers.items()
    if parser not in (str, sql_parts.staff)
)

STAGING_REJECTION_REASONS = f"""
    WITH checked(table_name, row_id, row_state, active, fault) AS (
        SELECT 'stg_accounts', row_id, row_state, active,
            if({integer("entity_id")} IS NULL, 'bad_entity_id', NULL)
        FROM stg_accounts
        UNION ALL
        SELECT 'stg_sessions', row_id, row_state, active,
            if({day("as_of_date")} IS NULL, 'bad_as_of_date', NULL)
        FROM stg_sessions
        UNION ALL
        SELECT 'stg_holdings', row_id, row_state, active, CASE
            WHEN {integer("entity_id")} IS NULL THEN 'bad_entity_id'
            WHEN coalesce(length(rtrim(account_number, ' ')) > 20, true) THEN 'bad_account_number'
            WHEN {day("as_of_date")} IS NULL THEN 'bad_as_of_date' END
        FROM stg_holdings)
    SELECT table_name, if(active, fault, 'inactive') AS reason, count(*) AS row_count,
        min(row_id) AS first_row_id
    FROM checked WHERE row_state IS NULL AND reason IS NOT NULL GROUP BY 1, 2
"""

HOLDINGS_FRESHNESS_CHECK = f"""
    WITH counted AS (
        SELECT source_file, created_at::DATE AS staged_on, {day("s.as_of_date")} AS as_of_date,
            count(*) AS row_count
        FROM stg_holdings s GROUP BY 1, 2, 3)
    SELECT *, coalesce(as_of_date <> expected_date, false) AS warning
    FROM {with_shifted_date("counted", "expected_date", "'D'", -1, "staged_on", adjust=0)}
    WHERE as_of_date IS NOT NULL
"""

HOLDINGS_RESTATEMENT_DIFF = f"""
    WITH n AS (SELECT *, {ACCOUNT_KEY} AS account_key FROM {PENDING_HOLDINGS}),
    o AS (
        SELECT *, {ACCOUNT_KEY} AS account_key FROM holdings SEMI JOIN n USING (as_of_date)
        QUALIFY row_number() OVER (
            PARTITION BY as_of_date, {ACCOUNT_KEY}, entity_id ORDER BY account_number) = 1)
    SELECT as_of_date, account_key, entity_id, CASE
            WHEN o.account_number IS NULL THEN 'added'
            WHEN n.account_number IS NULL THEN 'removed'
            WHEN o.quantity IS DISTINCT FROM n.quantity OR o.price IS DISTINCT FROM n.price
                OR o.notional IS DISTINCT FROM n.notional THEN 'changed'
        END AS change_kind,
        {format_each("o.{0} AS old_{0}, n.{0} AS new_{0}", ["quantity", "price", "notional"])}
    FROM o FULL JOIN n USING (as_of_date, account_key, entity_id)
    WHERE change_kind IS NOT NULL
"""

ACCOUNT_MERGE_ACTIONS = f"""
    WITH s AS {ACCOUNT_SNAPSHOT}
    SELECT entity_id, if(a.entity_id IS NULL, 'INSERT', 'UPDATE') AS merge_action,
        a.entity_id AS old_entity_id, s.entity_id IS NULL AS soft_delete
    FROM accounts a FULL JOIN s USING (entity_id) WHERE EXISTS (SELECT 1 FROM s)
"""

LOAD_ACCOUNTS = f"""
    WITH s AS {ACCOUNT_SNAPSHOT}
    SELECT s.*, coalesce(created_at, {NOW}) AS created_at, coalesce(created_by, 'loader') AS created_by,
        {NOW} AS modified_at, 'loader' AS modified_by, coalesce(active, true) AS active
    FROM s LEFT JOIN accounts USING (entity_id)
    UNION ALL BY NAME
    SELECT * REPLACE ({NOW} AS modified_at, 'loader' AS modified_by, false AS active)
    FROM accounts ANTI JOIN s USING (entity_id) WHERE EXISTS (SELECT 1 FROM s)
    UNION ALL BY NAME
    SELECT * FROM accounts WHERE NOT EXISTS (SELECT 1 FROM s)
"""

LOAD_BUCKETED_ACCOUNTS = LOAD_ACCOUNTS

LOAD_ACCOUNTS_REACTIVATING = f"""
    SELECT entity_id, account_number, account_value, senior_advisor, created_at,
        m.active OR listed AS active, listed AND NOT m.active AS reactivated
    FROM (SELECT *, entity_id IN (SELECT entity_id FROM {ACCOUNT_SNAPSHOT}) AS listed
          FROM ({LOAD_ACCOUNTS})) m
"""


def _holdings_with_dates_replaced(date_predicate: str) -> str:
    """Build a query for the holdings after overwriting the pending dates matching ``date_predicate``."""
    return f"""
    WITH pending AS {PENDING_HOLDINGS}, loaded AS (SELECT * FROM pending WHERE {date_predicate})
    SELECT * FROM holdings ANTI JOIN loaded USING (as_of_date)
    UNION ALL
    SELECT *, {NOW}, 'loader', {NOW}, 'loader', true FROM loaded"""


LOAD_HOLDINGS = _holdings_with_dates_replaced(
    "as_of_date = (SELECT max(as_of_date) FROM pending)"
)

RESTATE_HOLDINGS_DATE = f"""
    SELECT as_of_date, account_number, entity_id, quantity, price, notional, purchase_date, created_at
    FROM ({_holdings_with_dates_replaced("as_of_date = DATE '2024-01-31'")})
"""

BACKFILL_HOLDINGS = f"""
    WITH totals AS (
        SELECT as_of_date, as_of_date IN (SELECT as_of_date FROM {PENDING_HOLDINGS}) AS replaced,
            count(*) AS row_count, coalesce(sum(notional), 0) AS total_notional
        FROM ({_holdings_with_dates_replaced("true")}) GROUP BY 1),
    expected AS {with_shifted_date("(SELECT 1)", "previous_close", "'D'", -1, TODAY, adjust=0)}
    SELECT as_of_date,
        (SELECT count(*) FROM holdings h WHERE replaced AND h.as_of_date = t.as_of_date) AS rows_deleted,
        if(replaced, row_count, 0) AS rows_inserted, row_count, total_notional,
        coalesce(replaced AND as_of_date <> (SELECT previous_close FROM expected), false) AS warning
    FROM totals t
"""

UPSERT_HOLDINGS = f"""
    SELECT {format_each("coalesce(h.{0}, p.{0}) AS {0}", list(HOLDING_READERS)[:3])},
        {format_each("if(p.entity_id IS NULL, h.{0}, p.{0}) AS {0}", list(HOLDING_READERS)[3:])},
        coalesce(h.created_at, {NOW}) AS created_at,
        if(p.entity_id IS NULL, h.modified_at, {NOW}) AS modified_at,
        coalesce(h.active, true) AS active
    FROM holdings h FULL JOIN {PENDING_HOLDINGS} p
        ON h.as_of_date = p.as_of_date AND h.entity_id = p.entity_id
        AND {normalize_text("h.account_number")} = {normalize_text("p.account_number")}
"""
