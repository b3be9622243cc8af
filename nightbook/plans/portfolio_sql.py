"""DuckDB SQL equivalents of the ``plans.portfolio`` queries that have exact results."""

from nightbook.plans.sql_parts import (
    ACCOUNT_KEY,
    ACCOUNT_TEXTS,
    HOME_TRADE_DAYS,
    LATEST_POSITIONS,
    POSITIONS,
    TYPED_ACCOUNT,
    format_each,
    normalize_text,
    integer,
    with_shifted_date,
)

_OWNERS = f"""(
    SELECT * RENAME (entity_id AS account_id), {ACCOUNT_KEY} AS account_key FROM accounts WHERE active
    QUALIFY entity_id = max(entity_id) OVER (PARTITION BY {ACCOUNT_KEY}))"""

_SUMMED_POSITIONS = f"""(
    SELECT as_of_date, account_key, entity_id, sum(quantity) AS quantity, sum(notional) AS notional
    FROM {POSITIONS} GROUP BY 1, 2, 3)"""

# Typed account records, deduplicated to the last record per account and export.
EXPORTED_ACCOUNTS = f"""(
    SELECT * EXCLUDE (file_id, record_no)
    FROM (SELECT {TYPED_ACCOUNT}, exported_at, file_id, record_no FROM {ACCOUNT_TEXTS} s)
    WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY exported_at, entity_id ORDER BY file_id DESC, record_no DESC) = 1)"""

ADVISOR_ASSETS_ROLLUP = f"""
    SELECT as_of_date,
        CASE grouping(market_leader, senior_advisor) WHEN 0 THEN 'advisor' WHEN 1 THEN 'leader'
            ELSE 'firm' END AS rollup_level,
        market_leader, senior_advisor, count(DISTINCT account_id) AS account_count,
        count(*) AS position_count, coalesce(sum(notional), 0) AS total_value,
        coalesce(sum(notional) FILTER (discretionary), 0) AS discretionary_value
    FROM {POSITIONS} JOIN {_OWNERS} USING (account_key)
    GROUP BY as_of_date, ROLLUP (market_leader, senior_advisor)
"""

TOP_POSITIONS_PER_RELATIONSHIP = f"""
    WITH held AS (
        SELECT relationship, entity_id, coalesce(sum(notional), 0) AS total_value
        FROM {LATEST_POSITIONS} JOIN {_OWNERS} USING (account_key)
        WHERE relationship IS NOT NULL GROUP BY 1, 2)
    SELECT relationship,
        (row_number() OVER (household ORDER BY total_value DESC, entity_id))::INT AS position_rank,
        entity_id, total_value, total_value / nullif(sum(total_value) OVER household, 0) AS weight
    FROM held WINDOW household AS (PARTITION BY relationship) QUALIFY position_rank <= 5
"""

MONTH_END_ALLOCATION = f"""
    WITH month_ends AS (
        SELECT max(as_of_date) AS as_of_date FROM {HOME_TRADE_DAYS} t GROUP BY last_day(t.as_of_date)
        HAVING last_day(t.as_of_date) < (SELECT max(as_of_date) FROM calendar_days WHERE calendar_id = 1)),
    classes AS (
        SELECT as_of_date, account_key, coalesce({normalize_text("asset_class")}, 'UNCLASSIFIED') AS asset_class,
            count(*) AS position_count, coalesce(sum(notional), 0) AS class_value
        FROM {POSITIONS} SEMI JOIN month_ends USING (as_of_date) GROUP BY 1, 2, 3)
    SELECT *, class_value / nullif(sum(class_value) OVER account, 0) AS weight
    FROM classes WINDOW account AS (PARTITION BY as_of_date, account_key)
"""

_VALUE_CHANGE = """total_value - (SELECT b.total_value FROM totals b
    WHERE b.account_key = t.account_key AND b.as_of_date = t.{0}_base) AS {0}_change"""

PERIOD_TO_DATE_CHANGE = f"""
    WITH totals AS (
        SELECT account_key, as_of_date, round(coalesce(sum(notional), 0), 4) AS total_value
        FROM {POSITIONS} GROUP BY 1, 2),
    closes AS {with_shifted_date("totals", "day_base", "'D'", -1, "as_of_date", adjust=0)},
    weeks AS {with_shifted_date("closes", "week_base", "'W'", -1, "as_of_date", adjust=0)},
    months AS {with_shifted_date("weeks", "month_base", "'M'", -1, "as_of_date", adjust=0)},
    quarters AS {with_shifted_date("months", "quarter_base", "'Q'", -1, "as_of_date", adjust=0)}
    SELECT account_key, as_of_date, total_value,
        {format_each(_VALUE_CHANGE, ["day", "week", "month", "quarter", "year"])}
    FROM {with_shifted_date("quarters", "year_base", "'Y'", -1, "as_of_date", adjust=0)} t
"""

POSITION_CHANGES = f"""
    WITH held AS (SELECT * FROM {_SUMMED_POSITIONS} JOIN {HOME_TRADE_DAYS} USING (as_of_date)),
    loaded AS (SELECT DISTINCT account_key, as_of_date, n FROM held),
    pairs AS (
        SELECT a.*, b.as_of_date AS previous_date
        FROM loaded a JOIN loaded b ON b.account_key = a.account_key AND b.n = a.n - 1)
    SELECT pairs.as_of_date, account_key, entity_id, previous_date, CASE
            WHEN earlier.as_of_date IS NULL THEN 'opened' WHEN later.as_of_date IS NULL THEN 'closed'
            WHEN later.quantity > earlier.quantity THEN 'increased'
            WHEN later.quantity < earlier.quantity THEN 'decreased' END AS change_kind,
        if(change_kind = 'opened', 0, earlier.quantity) AS old_quantity,
        if(change_kind = 'closed', 0, later.quantity) AS new_quantity
    FROM held later
    FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM held) earlier USING (account_key, entity_id, n)
    JOIN pairs USING (account_key, n)
    WHERE change_kind IS NOT NULL
"""

FILL_HOLDINGS_FORWARD = f"""
    WITH held AS (SELECT * RENAME (as_of_date AS source_date) FROM {_SUMMED_POSITIONS}),
    trade_days AS {HOME_TRADE_DAYS},
    loaded AS (
        SELECT DISTINCT account_key, source_date, max(source_date) OVER (PARTITION BY account_key) AS hi
        FROM held),
    sourced AS (
        SELECT as_of_date, account_key, max(source_date) AS source_date
        FROM loaded JOIN trade_days ON as_of_date BETWEEN source_date AND hi GROUP BY 1, 2)
    SELECT as_of_date, account_key, entity_id, source_date, (
            SELECT count(*)::INT FROM trade_days t
            WHERE t.as_of_date > s.source_date AND t.as_of_date <= s.as_of_date) AS days_carried,
        quantity, notional
    FROM sourced s JOIN held USING (account_key, source_date)
"""

ACCOUNT_HISTORY = f"""
    WITH listed AS (
        SELECT entity_id, exported_at, account_number, senior_advisor, risk_profile, discretionary,
            dense_rank() OVER (ORDER BY exported_at) AS export_no
        FROM {EXPORTED_ACCOUNTS}),
    numbered AS (
        SELECT *, export_no - row_number() OVER (
            PARTITION BY entity_id, account_number, senior_advisor, risk_profile, discretionary
            ORDER BY export_no) AS run
        FROM listed),
    runs AS (
        SELECT * EXCLUDE (exported_at, export_no), min(exported_at) AS valid_from,
            max(exported_at) AS last_seen
        FROM numbered GROUP BY ALL)
    SELECT entity_id, valid_from,
        (SELECT min(exported_at) FROM listed WHERE exported_at > last_seen) AS valid_to,
        account_number, senior_advisor, risk_profile, discretionary
    FROM runs
"""

ACCOUNT_EXPORT_TURNOVER = f"""
    WITH listed AS (
        SELECT entity_id, exported_at, dense_rank() OVER (ORDER BY exported_at) AS n,
            exported_at = min(exported_at) OVER (PARTITION BY entity_id) AS is_new
        FROM {EXPORTED_ACCOUNTS})
    SELECT a.exported_at, count(*) AS account_count, count(*) FILTER (a.is_new) AS new_accounts,
        count(*) FILTER (earlier.n IS NULL AND NOT a.is_new) AS returning_accounts,
        count(*) FILTER (later.n IS NULL AND a.n < (SELECT max(n) FROM listed)) AS dropped_by_next
    FROM listed a
    LEFT JOIN listed earlier ON earlier.entity_id = a.entity_id AND earlier.n = a.n - 1
    LEFT JOIN listed later ON later.entity_id = a.entity_id AND later.n = a.n + 1
    GROUP BY 1
"""


def _connected_components(identifiers_sql: str) -> str:
    """Build a recursive query grouping IDs that are transitively linked by shared codes.

    ``identifiers_sql`` must be a subquery returning (entity_id, kind, code).
    """
    return f"""
    WITH RECURSIVE named AS {identifiers_sql},
    codes AS (
        SELECT DISTINCT entity_id, kind, {normalize_text("code")} AS code FROM named
        WHERE trim(code, ' ') NOT IN ('', '-')),
    reached(entity_id, other) AS (
        SELECT entity_id, entity_id FROM named
        UNION
        SELECT reached.entity_id, b.entity_id
        FROM reached JOIN codes a ON a.entity_id = other JOIN codes b USING (kind, code))
    SELECT reached.entity_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
        count(DISTINCT code) AS number_count
    FROM reached LEFT JOIN codes ON codes.entity_id = other GROUP BY 1"""


_SECURITY_CODES = """(
    SELECT entity_id, 'cusip' AS kind, cusip AS code FROM holdings
    UNION SELECT entity_id, 'symbol', symbol FROM holdings)"""

_ACCOUNT_NUMBERS = f"""(
    SELECT entity_id, 'number' AS kind, account_number AS code FROM accounts
    UNION SELECT {integer("entity_id")} AS id, 'number', account_number FROM stg_accounts
    WHERE id IS NOT NULL)"""

LINK_SECURITY_IDENTIFIERS = (
    f"SELECT * EXCLUDE (number_count) FROM ({_connected_components(_SECURITY_CODES)})"
)

LINK_ACCOUNT_IDENTITIES = _connected_components(_ACCOUNT_NUMBERS)

APPROX_MOST_HELD_SECURITIES = """
    SELECT entity_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM holdings WHERE active GROUP BY 1 QUALIFY estimated_rows >= 0.005 * total_rows
"""

HOLDINGS_OWNER_AS_OF = f"""
    WITH listed AS (SELECT *, {ACCOUNT_KEY} AS account_key, min(exported_at) OVER () AS oldest
        FROM {EXPORTED_ACCOUNTS}),
    daily AS (
        SELECT as_of_date, account_key, count(*) AS position_count, coalesce(sum(notional), 0) AS total_value
        FROM {POSITIONS} GROUP BY ALL)
    SELECT d.*, entity_id AS owner_id, relationship, senior_advisor, exported_at,
        exported_at::DATE > as_of_date AS backdated
    FROM daily d LEFT JOIN listed l
        ON l.account_key = d.account_key AND (exported_at::DATE <= as_of_date OR exported_at = oldest)
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, d.account_key ORDER BY exported_at DESC, entity_id DESC) = 1
"""

MONTHLY_ACCOUNT_RETURNS = f"""
    WITH held AS (SELECT * FROM {POSITIONS} SEMI JOIN {HOME_TRADE_DAYS} USING (as_of_date)),
    prices AS (
        SELECT entity_id, as_of_date, price FROM held WHERE price > 0 GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY entity_id, as_of_date ORDER BY count(*) DESC, price) = 1),
    steps AS (
        SELECT account_key, as_of_date, sum(notional) AS worth,
            lead(as_of_date) OVER (PARTITION BY account_key ORDER BY as_of_date) AS end_date
        FROM held GROUP BY 1, 2 QUALIFY worth > 0 AND end_date IS NOT NULL),
    factors AS (
        SELECT account_key, end_date, date_trunc('month', end_date)::DATE AS month_start,
            1 + coalesce(sum(notional::DOUBLE * (later.price - early.price)::DOUBLE / early.price), 0)
                / any_value(worth) AS factor
        FROM steps JOIN held USING (account_key, as_of_date)
        LEFT JOIN prices early USING (entity_id, as_of_date)
        LEFT JOIN prices later ON later.entity_id = held.entity_id AND later.as_of_date = end_date
        GROUP BY 1, 2),
    grown AS (
        SELECT *, product(factor) OVER (PARTITION BY account_key, month_start ORDER BY end_date) AS growth
        FROM factors)
    SELECT account_key, month_start, count(*) AS step_count, product(factor) AS growth_factor,
        min(growth / greatest(peak, 1)) AS trough_ratio
    FROM (SELECT *, max(growth) OVER (PARTITION BY account_key, month_start ORDER BY end_date) AS peak
          FROM grown)
    GROUP BY 1, 2
"""
